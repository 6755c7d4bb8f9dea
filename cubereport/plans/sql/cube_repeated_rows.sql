SELECT ALLRUN, VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, ScenYear, value, count(*) AS copies FROM output_ag
GROUP BY ALLRUN, VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, ScenYear, value
HAVING count(*) >= 2
