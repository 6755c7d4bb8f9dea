WITH known AS (
  SELECT unnest(['YILD_dm', 'YIRF_dm', 'YIIR_dm', 'YEXO_dm', 'FOOD_dm', 'FEED_dm', 'OTHU_dm', 'IMPO_dm', 'EXPO_dm', 'PROD_dm', 'CONS_dm', 'NETT_dm']) AS variable, ['1000 t', 't/ha'] AS units
  UNION ALL
  SELECT unnest(['POPT', 'GDPT', 'Area', 'ARRF', 'ARIR', 'YILD', 'YIRF', 'YIIR', 'YEXO', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'WATR', 'CALO', 'CALI', 'Prod', 'CONS', 'NETT', 'EMIS', 'ECH4_eq', 'EN2O_eq', 'ECO2', 'CTAX', 'NBAL', 'FRTIN', 'FRTON', 'FRTIP', 'FRTOP', 'PBAL', 'LYLD', 'LYXO', 'YEXO_I', 'YEXO_R', 'XPRP', 'XPRX', 'ABII']),
    ['Million', 'bn USD 2005 MER', 'USD/t', '1000 ha', 't/ha', '1000 t', 'km3', 'kcal/cap/d', 'MtCO2e', 'USD/tCO2e', 'kg prt/ha']
  UNION ALL
  SELECT unnest(['ECH4', 'EN2O']), ['ktCH4', 'ktN2O']
  UNION ALL
  SELECT unnest(['PROTO', 'PROTI']), ['gprt/cap/day']
  UNION ALL
  SELECT unnest(['FOOD', 'FRTN', 'FRTP']), ['1000 t']
  UNION ALL
  SELECT 'LAND', NULL
),
r AS (
  SELECT *, count(DISTINCT coalesce(CAST(Value + 0.0 AS VARCHAR), 'none')) OVER (PARTITION BY Model, Scenario, Region, Item, Variable, Year, Unit) AS contents
  FROM published_report
),
f AS (
  SELECT Model, Scenario, Region, Item, r.Variable, Year, Unit, Value, [x FOR x IN [
    CASE WHEN contents > 1 THEN 'conflict' END,
    CASE WHEN Item IN ('Meat', 'ALL', 'CER', 'SRP', 'PULP', 'MEAL', 'BIOM', 'LUC', 'LUCF', 'LUCC', 'LUCR', 'LUCR2', 'LUCG', 'LUCE', 'LUCS', 'SOC', 'SOCE', 'SOCC', 'SOCG', 'SOCB', 'PEAT', 'IP_Biomass', 'EW_Biomass') THEN 'item' END,
    CASE WHEN Region IS NULL OR Item IS NULL OR Unit IS NULL OR Value IS NULL OR NOT isfinite(Value) THEN 'missing' END,
    CASE WHEN Region IN ('ROW', 'CHE') THEN 'region' END,
    CASE WHEN NOT list_contains(units, Unit) THEN 'unit' END,
    CASE WHEN variable_known IS NULL THEN 'variable' END,
    CASE WHEN Year IS NULL OR Year NOT IN (2000, 2010, 2020, 2030, 2040, 2050, 2060, 2070, 2080, 2090, 2100) THEN 'year' END
  ] IF x IS NOT NULL] AS faults
  FROM r LEFT JOIN (SELECT variable AS variable_known, units FROM known) ON variable_known = r.Variable
)
SELECT * FROM f WHERE len(faults) > 0
