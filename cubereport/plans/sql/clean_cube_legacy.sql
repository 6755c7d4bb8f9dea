SELECT i AS ALLRUN, k AS VAR_ID, l AS VAR_UNIT, replace(m, 'World', 'WLD') AS ANYREGION,
    n AS ITEM_AG, o AS ALLSCEN1, p AS ALLSCEN2, q AS ALLSCEN3, r AS Year, CAST(value AS DOUBLE) AS Value
  FROM output_ag_legacy
