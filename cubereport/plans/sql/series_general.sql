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
)
SELECT CASE VAR_ID WHEN 'ECH4' THEN 'ECH4_eq' WHEN 'EN2O' THEN 'EN2O_eq' ELSE VAR_ID END AS VAR_ID, CASE VAR_UNIT WHEN 'Mln pers' THEN 'Million' WHEN 'Bn USD 2005' THEN 'bn USD 2005 MER' WHEN 'USD 2000 per ton' THEN 'USD/t' WHEN 'Mt CO2eq/yr' THEN 'MtCO2e' WHEN 'kg protein/ha' THEN 'kg prt/ha' ELSE VAR_UNIT END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('POPT', 'GDPT', 'Area', 'ARRF', 'ARIR', 'YILD', 'YIRF', 'YIIR', 'YEXO', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'WATR', 'CALO', 'CALI', 'Prod', 'CONS', 'NETT', 'EMIS', 'ECH4', 'EN2O', 'ECO2', 'CTAX', 'NBAL', 'FRTIN', 'FRTON', 'FRTIP', 'FRTOP', 'PBAL', 'LYLD', 'LYXO', 'YEXO_I', 'YEXO_R', 'XPRP', 'XPRX', 'ABII') AND VAR_UNIT IN ('Mln pers', 'Bn USD 2005', 'USD 2000 per ton', '1000 ha', 't/ha', '1000 t', 'km3', 'kcal/cap/d', 'Mt CO2eq/yr', 'USD/tCO2e', 'kg protein/ha')
