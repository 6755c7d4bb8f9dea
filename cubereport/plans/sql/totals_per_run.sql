WITH c AS (
  SELECT i AS ALLRUN, k AS VAR_ID, l AS VAR_UNIT, replace(m, 'World', 'WLD') AS ANYREGION,
    n AS ITEM_AG, o AS ALLSCEN1, p AS ALLSCEN2, q AS ALLSCEN3, r AS Year, CAST(value AS DOUBLE) AS Value
  FROM output_ag_legacy
)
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
