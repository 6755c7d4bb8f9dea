WITH report AS (
SELECT * FROM (
WITH c AS (
  SELECT trim(ALLRUN, ' ' || chr(9) || chr(13) || chr(10)) AS ALLRUN, trim(VAR_ID, ' ' || chr(9) || chr(13) || chr(10)) AS VAR_ID,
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
u AS (
  (SELECT CASE VAR_ID WHEN 'YILD' THEN 'YILD_dm' WHEN 'YIRF' THEN 'YIRF_dm' WHEN 'YIIR' THEN 'YIIR_dm' WHEN 'YEXO' THEN 'YEXO_dm' WHEN 'food' THEN 'FOOD_dm' WHEN 'Feed' THEN 'FEED_dm' WHEN 'OTHU' THEN 'OTHU_dm' WHEN 'IMPO' THEN 'IMPO_dm' WHEN 'EXPO' THEN 'EXPO_dm' WHEN 'Prod' THEN 'PROD_dm' WHEN 'CONS' THEN 'CONS_dm' WHEN 'NETT' THEN 'NETT_dm' END AS VAR_ID, CASE VAR_UNIT WHEN '1000 t dm' THEN '1000 t' WHEN 'dm t/ha' THEN 't/ha' END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('YILD', 'YIRF', 'YIIR', 'YEXO', 'food', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'Prod', 'CONS', 'NETT') AND VAR_UNIT IN ('1000 t dm', 'dm t/ha'))
  UNION ALL
  (SELECT CASE VAR_ID WHEN 'ECH4' THEN 'ECH4_eq' WHEN 'EN2O' THEN 'EN2O_eq' ELSE VAR_ID END AS VAR_ID, CASE VAR_UNIT WHEN 'Mln pers' THEN 'Million' WHEN 'Bn USD 2005' THEN 'bn USD 2005 MER' WHEN 'USD 2000 per ton' THEN 'USD/t' WHEN 'Mt CO2eq/yr' THEN 'MtCO2e' WHEN 'kg protein/ha' THEN 'kg prt/ha' ELSE VAR_UNIT END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('POPT', 'GDPT', 'Area', 'ARRF', 'ARIR', 'YILD', 'YIRF', 'YIIR', 'YEXO', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'WATR', 'CALO', 'CALI', 'Prod', 'CONS', 'NETT', 'EMIS', 'ECH4', 'EN2O', 'ECO2', 'CTAX', 'NBAL', 'FRTIN', 'FRTON', 'FRTIP', 'FRTOP', 'PBAL', 'LYLD', 'LYXO', 'YEXO_I', 'YEXO_R', 'XPRP', 'XPRX', 'ABII') AND VAR_UNIT IN ('Mln pers', 'Bn USD 2005', 'USD 2000 per ton', '1000 ha', 't/ha', '1000 t', 'km3', 'kcal/cap/d', 'Mt CO2eq/yr', 'USD/tCO2e', 'kg protein/ha'))
  UNION ALL
  (SELECT CASE VAR_ID WHEN 'CH4' THEN 'ECH4' WHEN 'N2O' THEN 'EN2O' END AS VAR_ID,
    CASE VAR_UNIT WHEN 'Mt CH4/yr' THEN 'ktCH4' WHEN 'Mt N2O/yr' THEN 'ktN2O' END AS VAR_UNIT,
    ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value / 1000.0 AS Value
  FROM c WHERE VAR_ID IN ('CH4', 'N2O'))
  UNION ALL
  (SELECT 'PROTO' AS VAR_ID, 'gprt/cap/day' AS VAR_UNIT, ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'NUTR' AND VAR_UNIT = 'gprot/cap/d')
  UNION ALL
  (SELECT 'PROTI' AS VAR_ID, 'gprt/cap/day' AS VAR_UNIT, ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'NTRI' AND VAR_UNIT = 'gprot/cap/d')
  UNION ALL
  (SELECT 'LAND' AS VAR_ID, VAR_UNIT, ANYREGION, CASE ITEM_AG WHEN '0.TotLand' THEN 'TOT' WHEN '3.Forest' THEN 'FOR' WHEN '1.2.2.PlantationEnerCrp' THEN 'ECP' WHEN '2.Grassland' THEN 'GRS' WHEN '5.OthLand' THEN 'NLD' WHEN '4.OthNatLand' THEN 'ONV' END AS ITEM_AG,
    ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'LAND2' AND ITEM_AG IN ('0.TotLand', '3.Forest', '1.2.2.PlantationEnerCrp', '2.Grassland', '5.OthLand', '4.OthNatLand'))
  UNION ALL
  (SELECT 'LAND' AS VAR_ID, VAR_UNIT, ANYREGION, 'CRP' AS ITEM_AG,
    ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID = 'LAND2' AND ITEM_AG IN ('1.1.AnnualCrp', '1.2.1.PlantationFoodCrp', '1.3.OthCrpLnd')
  GROUP BY VAR_UNIT, ANYREGION, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT 'FOOD' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('food', 'WAST') AND VAR_UNIT = '1000 t'
  GROUP BY VAR_UNIT, ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT 'FRTN' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('FRTIN', 'FRTON') AND VAR_UNIT = '1000 t'
  GROUP BY VAR_UNIT, ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT 'FRTP' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('FRTIP', 'FRTOP') AND VAR_UNIT = '1000 t'
  GROUP BY VAR_UNIT, ANYREGION, ITEM_AG, ALLRUN, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
)
SELECT ALLRUN, 'GLOBIOM' AS Model, concat_ws('-', coalesce(ALLSCEN1, 'NA'), coalesce(ALLSCEN2, 'NA'), coalesce(ALLSCEN3, 'NA')) AS Scenario, ANYREGION AS Region, ITEM_AG AS Item,
    VAR_ID AS Variable, Year, VAR_UNIT AS Unit, Value FROM u
) r
WHERE Year IN (2000, 2010, 2020, 2030, 2040, 2050, 2060, 2070, 2080, 2090, 2100)
  AND (Item IS NULL OR Item NOT IN ('Meat', 'ALL', 'CER', 'SRP', 'PULP', 'MEAL', 'BIOM', 'LUC', 'LUCF', 'LUCC', 'LUCR', 'LUCR2', 'LUCG', 'LUCE', 'LUCS', 'SOC', 'SOCE', 'SOCC', 'SOCG', 'SOCB', 'PEAT', 'IP_Biomass', 'EW_Biomass'))
  AND (Region IS NULL OR Region NOT IN ('ROW', 'CHE'))
), cells AS (
  -- A decade with several distinct values is a conflict and has none.
  SELECT ALLRUN, Scenario, Region, Item, Variable, Unit, Year,
    CASE WHEN count(*) = count(Value) AND min(Value) = max(Value) THEN max(Value) END AS Value
  FROM report GROUP BY ALL
), sides AS (
  SELECT ALLRUN, Scenario, Region, Item, Year,
    max(Value) FILTER (Variable = 'Prod') AS production, max(Value) FILTER (Variable = 'IMPO') AS imports,
    max(Value) FILTER (Variable = 'CONS') AS consumption, max(Value) FILTER (Variable = 'EXPO') AS exports
  FROM cells WHERE Unit = '1000 t' AND Variable IN ('Prod', 'IMPO', 'CONS', 'EXPO') AND Value IS NOT NULL
  GROUP BY ALL
)
SELECT *, production + imports - consumption - exports AS gap,
  CASE WHEN production + imports <> 0 THEN 100 * (production + imports - consumption - exports) / (production + imports) END AS gap_percent
FROM sides
