WITH unf AS (
WITH c AS (
  SELECT i AS ALLRUN, k AS VAR_ID, l AS VAR_UNIT, replace(m, 'World', 'WLD') AS ANYREGION,
    n AS ITEM_AG, o AS ALLSCEN1, p AS ALLSCEN2, q AS ALLSCEN3, r AS Year, CAST(value AS DOUBLE) AS Value
  FROM output_ag_legacy
),
u AS (
  (SELECT ALLRUN, CASE VAR_ID WHEN 'YILD' THEN 'YILD_dm' WHEN 'YIRF' THEN 'YIRF_dm' WHEN 'YIIR' THEN 'YIIR_dm' WHEN 'YEXO' THEN 'YEXO_dm' WHEN 'food' THEN 'FOOD_dm' WHEN 'Feed' THEN 'FEED_dm' WHEN 'OTHU' THEN 'OTHU_dm' WHEN 'IMPO' THEN 'IMPO_dm' WHEN 'EXPO' THEN 'EXPO_dm' WHEN 'Prod' THEN 'PROD_dm' WHEN 'CONS' THEN 'CONS_dm' WHEN 'NETT' THEN 'NETT_dm' END AS VAR_ID, CASE VAR_UNIT WHEN '1000 t dm' THEN '1000 t' WHEN 'dm t/ha' THEN 't/ha' END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('YILD', 'YIRF', 'YIIR', 'YEXO', 'food', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'Prod', 'CONS', 'NETT') AND VAR_UNIT IN ('1000 t dm', 'dm t/ha'))
  UNION ALL
  (SELECT ALLRUN, CASE VAR_ID WHEN 'ECH4' THEN 'ECH4_eq' WHEN 'EN2O' THEN 'EN2O_eq' ELSE VAR_ID END AS VAR_ID, CASE VAR_UNIT WHEN 'Mln pers' THEN 'Million' WHEN 'Bn USD 2005' THEN 'bn USD 2005 MER' WHEN 'USD 2000 per ton' THEN 'USD/t' WHEN 'Mt CO2eq/yr' THEN 'MtCO2e' WHEN 'kg protein/ha' THEN 'kg prt/ha' ELSE VAR_UNIT END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('POPT', 'GDPT', 'Area', 'ARRF', 'ARIR', 'YILD', 'YIRF', 'YIIR', 'YEXO', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'WATR', 'CALO', 'CALI', 'Prod', 'CONS', 'NETT', 'EMIS', 'ECH4', 'EN2O', 'ECO2', 'CTAX', 'NBAL', 'FRTIN', 'FRTON', 'FRTIP', 'FRTOP', 'PBAL', 'LYLD', 'LYXO', 'YEXO_I', 'YEXO_R', 'XPRP', 'XPRX') AND VAR_UNIT IN ('Mln pers', 'Bn USD 2005', 'USD 2000 per ton', '1000 ha', 't/ha', '1000 t', 'km3', 'kcal/cap/d', 'Mt CO2eq/yr', 'USD/tCO2e', 'kg protein/ha'))
  UNION ALL
  (SELECT ALLRUN, CASE VAR_ID WHEN 'CH4' THEN 'ECH4' WHEN 'N2O' THEN 'EN2O' END AS VAR_ID,
    CASE VAR_UNIT WHEN 'Mt CH4/yr' THEN 'ktCH4' WHEN 'Mt N2O/yr' THEN 'ktN2O' END AS VAR_UNIT,
    ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value / 1000.0 AS Value
  FROM c WHERE VAR_ID IN ('CH4', 'N2O'))
  UNION ALL
  (SELECT ALLRUN, 'PROTO' AS VAR_ID, 'gprt/cap/day' AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'NUTR' AND VAR_UNIT = 'gprot/cap/d')
  UNION ALL
  (SELECT ALLRUN, 'PROTI' AS VAR_ID, 'gprt/cap/day' AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'NTRI' AND VAR_UNIT = 'gprot/cap/d')
  UNION ALL
  (SELECT ALLRUN, 'LAND' AS VAR_ID, VAR_UNIT, ANYREGION, CASE ITEM_AG WHEN '0.TotLand' THEN 'TOT' WHEN '3.Forest' THEN 'FOR' WHEN '1.2.2.PlantationEnerCrp' THEN 'ECP' WHEN '2.Grassland' THEN 'GRS' WHEN '5.OthLand' THEN 'NLD' WHEN '4.OthNatLand' THEN 'ONV' END AS ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'LAND2' AND ITEM_AG IN ('0.TotLand', '3.Forest', '1.2.2.PlantationEnerCrp', '2.Grassland', '5.OthLand', '4.OthNatLand'))
  UNION ALL
  (SELECT ALLRUN, 'LAND' AS VAR_ID, VAR_UNIT, ANYREGION, 'CRP' AS ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID = 'LAND2' AND ITEM_AG IN ('1.1.AnnualCrp', '1.2.1.PlantationFoodCrp', '1.3.OthCrpLnd')
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT ALLRUN, 'FOOD' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('food', 'WAST') AND VAR_UNIT = '1000 t'
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT ALLRUN, 'FRTN' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('FRTIN', 'FRTON') AND VAR_UNIT = '1000 t'
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT ALLRUN, 'FRTP' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('FRTIP', 'FRTOP') AND VAR_UNIT = '1000 t'
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
)
SELECT 'GLOBIOM' AS Model, concat_ws('-', coalesce(ALLRUN, 'NA'), coalesce(ALLSCEN1, 'NA'), coalesce(ALLSCEN2, 'NA'), coalesce(ALLSCEN3, 'NA')) AS Scenario,
    ANYREGION AS Region, ITEM_AG AS Item, VAR_ID AS Variable, Year, VAR_UNIT AS Unit, Value FROM u
),
rep AS (
SELECT Model, Scenario, Region, Item, Variable, CAST(Year AS INTEGER) AS Year, Unit, Value FROM (
WITH c AS (
  SELECT i AS ALLRUN, k AS VAR_ID, l AS VAR_UNIT, replace(m, 'World', 'WLD') AS ANYREGION,
    n AS ITEM_AG, o AS ALLSCEN1, p AS ALLSCEN2, q AS ALLSCEN3, r AS Year, CAST(value AS DOUBLE) AS Value
  FROM output_ag_legacy
),
u AS (
  (SELECT ALLRUN, CASE VAR_ID WHEN 'YILD' THEN 'YILD_dm' WHEN 'YIRF' THEN 'YIRF_dm' WHEN 'YIIR' THEN 'YIIR_dm' WHEN 'YEXO' THEN 'YEXO_dm' WHEN 'food' THEN 'FOOD_dm' WHEN 'Feed' THEN 'FEED_dm' WHEN 'OTHU' THEN 'OTHU_dm' WHEN 'IMPO' THEN 'IMPO_dm' WHEN 'EXPO' THEN 'EXPO_dm' WHEN 'Prod' THEN 'PROD_dm' WHEN 'CONS' THEN 'CONS_dm' WHEN 'NETT' THEN 'NETT_dm' END AS VAR_ID, CASE VAR_UNIT WHEN '1000 t dm' THEN '1000 t' WHEN 'dm t/ha' THEN 't/ha' END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('YILD', 'YIRF', 'YIIR', 'YEXO', 'food', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'Prod', 'CONS', 'NETT') AND VAR_UNIT IN ('1000 t dm', 'dm t/ha'))
  UNION ALL
  (SELECT ALLRUN, CASE VAR_ID WHEN 'ECH4' THEN 'ECH4_eq' WHEN 'EN2O' THEN 'EN2O_eq' ELSE VAR_ID END AS VAR_ID, CASE VAR_UNIT WHEN 'Mln pers' THEN 'Million' WHEN 'Bn USD 2005' THEN 'bn USD 2005 MER' WHEN 'USD 2000 per ton' THEN 'USD/t' WHEN 'Mt CO2eq/yr' THEN 'MtCO2e' WHEN 'kg protein/ha' THEN 'kg prt/ha' ELSE VAR_UNIT END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('POPT', 'GDPT', 'Area', 'ARRF', 'ARIR', 'YILD', 'YIRF', 'YIIR', 'YEXO', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'WATR', 'CALO', 'CALI', 'Prod', 'CONS', 'NETT', 'EMIS', 'ECH4', 'EN2O', 'ECO2', 'CTAX', 'NBAL', 'FRTIN', 'FRTON', 'FRTIP', 'FRTOP', 'PBAL', 'LYLD', 'LYXO', 'YEXO_I', 'YEXO_R', 'XPRP', 'XPRX') AND VAR_UNIT IN ('Mln pers', 'Bn USD 2005', 'USD 2000 per ton', '1000 ha', 't/ha', '1000 t', 'km3', 'kcal/cap/d', 'Mt CO2eq/yr', 'USD/tCO2e', 'kg protein/ha'))
  UNION ALL
  (SELECT ALLRUN, CASE VAR_ID WHEN 'CH4' THEN 'ECH4' WHEN 'N2O' THEN 'EN2O' END AS VAR_ID,
    CASE VAR_UNIT WHEN 'Mt CH4/yr' THEN 'ktCH4' WHEN 'Mt N2O/yr' THEN 'ktN2O' END AS VAR_UNIT,
    ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value / 1000.0 AS Value
  FROM c WHERE VAR_ID IN ('CH4', 'N2O'))
  UNION ALL
  (SELECT ALLRUN, 'PROTO' AS VAR_ID, 'gprt/cap/day' AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'NUTR' AND VAR_UNIT = 'gprot/cap/d')
  UNION ALL
  (SELECT ALLRUN, 'PROTI' AS VAR_ID, 'gprt/cap/day' AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'NTRI' AND VAR_UNIT = 'gprot/cap/d')
  UNION ALL
  (SELECT ALLRUN, 'LAND' AS VAR_ID, VAR_UNIT, ANYREGION, CASE ITEM_AG WHEN '0.TotLand' THEN 'TOT' WHEN '3.Forest' THEN 'FOR' WHEN '1.2.2.PlantationEnerCrp' THEN 'ECP' WHEN '2.Grassland' THEN 'GRS' WHEN '5.OthLand' THEN 'NLD' WHEN '4.OthNatLand' THEN 'ONV' END AS ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID = 'LAND2' AND ITEM_AG IN ('0.TotLand', '3.Forest', '1.2.2.PlantationEnerCrp', '2.Grassland', '5.OthLand', '4.OthNatLand'))
  UNION ALL
  (SELECT ALLRUN, 'LAND' AS VAR_ID, VAR_UNIT, ANYREGION, 'CRP' AS ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID = 'LAND2' AND ITEM_AG IN ('1.1.AnnualCrp', '1.2.1.PlantationFoodCrp', '1.3.OthCrpLnd')
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT ALLRUN, 'FOOD' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('food', 'WAST') AND VAR_UNIT = '1000 t'
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT ALLRUN, 'FRTN' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('FRTIN', 'FRTON') AND VAR_UNIT = '1000 t'
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
  UNION ALL
  (SELECT ALLRUN, 'FRTP' AS VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG,
    ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, CASE WHEN count(*) = count(Value) THEN sum(Value) END AS Value
  FROM c WHERE VAR_ID IN ('FRTIP', 'FRTOP') AND VAR_UNIT = '1000 t'
  GROUP BY ALLRUN, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year)
)
SELECT 'GLOBIOM' AS Model, concat_ws('-', coalesce(ALLRUN, 'NA'), coalesce(ALLSCEN1, 'NA'), coalesce(ALLSCEN2, 'NA'), coalesce(ALLSCEN3, 'NA')) AS Scenario,
    ANYREGION AS Region, ITEM_AG AS Item, VAR_ID AS Variable, Year, VAR_UNIT AS Unit, Value FROM u
) r
WHERE Year IN ('2000', '2010', '2020', '2030', '2040', '2050', '2060', '2070', '2080', '2090', '2100')
  AND (Region IS NULL OR Region <> 'ROW')
  AND (Item IS NULL OR Item NOT IN ('Meat', 'ALL', 'CER', 'SRP', 'PULP', 'MEAL', 'BIOM', 'LUC', 'LUCF', 'LUCC', 'LUCG', 'LUCE', 'LUCS', 'SOC', 'SOCE', 'SOCC', 'SOCG', 'SOCB', 'PEAT'))
)
SELECT l.Scenario, './' || l.Scenario || '_for_accelerator.csv' AS file_name,
  CAST(coalesce(n.rows, 0) AS BIGINT) AS rows
FROM (SELECT DISTINCT Scenario FROM unf) l
LEFT JOIN (SELECT Scenario, count(*) AS rows FROM rep GROUP BY Scenario) n ON l.Scenario = n.Scenario
