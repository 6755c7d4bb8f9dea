WITH c AS (
  SELECT trim(VAR_ID, ' ' || chr(9) || chr(13) || chr(10)) AS VAR_ID,
    trim(VAR_UNIT, ' ' || chr(9) || chr(13) || chr(10)) AS VAR_UNIT,
    CASE WHEN trim(ANYREGION, ' ' || chr(9) || chr(13) || chr(10)) = 'World' THEN 'WLD' ELSE trim(ANYREGION, ' ' || chr(9) || chr(13) || chr(10)) END AS ANYREGION,
    trim(ITEM_AG, ' ' || chr(9) || chr(13) || chr(10)) AS ITEM_AG,
    trim(ALLSCEN1, ' ' || chr(9) || chr(13) || chr(10)) AS ALLSCEN1,
    trim(ALLSCEN2, ' ' || chr(9) || chr(13) || chr(10)) AS ALLSCEN2,
    trim(ALLSCEN3, ' ' || chr(9) || chr(13) || chr(10)) AS ALLSCEN3,
    CASE WHEN regexp_full_match(trim(ScenYear, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(ScenYear, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)) AS INTEGER) END AS Year,
    CAST(value AS DOUBLE) AS Value
  FROM output_ag
),
m AS (SELECT VAR_ID, VAR_UNIT, coalesce((VAR_ID IN ('YILD', 'YIRF', 'YIIR', 'YEXO', 'food', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'Prod', 'CONS', 'NETT') AND VAR_UNIT IN ('1000 t dm', 'dm t/ha'))
    OR (VAR_ID IN ('POPT', 'GDPT', 'Area', 'ARRF', 'ARIR', 'YILD', 'YIRF', 'YIIR', 'YEXO', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'WATR', 'CALO', 'CALI', 'Prod', 'CONS', 'NETT', 'EMIS', 'ECH4', 'EN2O', 'ECO2', 'CTAX', 'NBAL', 'FRTIN', 'FRTON', 'FRTIP', 'FRTOP', 'PBAL', 'LYLD', 'LYXO', 'YEXO_I', 'YEXO_R', 'XPRP', 'XPRX', 'ABII') AND VAR_UNIT IN ('Mln pers', 'Bn USD 2005', 'USD 2000 per ton', '1000 ha', 't/ha', '1000 t', 'km3', 'kcal/cap/d', 'Mt CO2eq/yr', 'USD/tCO2e', 'kg protein/ha'))
    OR VAR_ID IN ('CH4', 'N2O')
    OR (VAR_ID IN ('NUTR', 'NTRI') AND VAR_UNIT = 'gprot/cap/d')
    OR (VAR_ID = 'LAND2' AND ITEM_AG IN ('0.TotLand', '3.Forest', '1.2.2.PlantationEnerCrp', '2.Grassland', '5.OthLand', '4.OthNatLand', '1.1.AnnualCrp', '1.2.1.PlantationFoodCrp', '1.3.OthCrpLnd'))
    OR (VAR_ID IN ('food', 'WAST', 'FRTIN', 'FRTON', 'FRTIP', 'FRTOP') AND VAR_UNIT = '1000 t'), false) AS matched FROM c)
SELECT VAR_ID, VAR_UNIT,
  CAST(sum(CASE WHEN matched THEN 0 ELSE 1 END) AS BIGINT) AS unmatched_rows,
  CAST(sum(CASE WHEN matched THEN 1 ELSE 0 END) AS BIGINT) AS matched_rows
FROM m GROUP BY VAR_ID, VAR_UNIT
HAVING sum(CASE WHEN matched THEN 0 ELSE 1 END) > 0
