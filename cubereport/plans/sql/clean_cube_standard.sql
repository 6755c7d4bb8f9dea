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
