SELECT * FROM (
  SELECT ALLRUN, VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, ScenYear, value,
    CASE WHEN VAR_ID IS NULL OR VAR_UNIT IS NULL OR ANYREGION IS NULL OR ITEM_AG IS NULL OR ALLSCEN1 IS NULL OR ALLSCEN2 IS NULL OR ALLSCEN3 IS NULL THEN 'null_label'
    WHEN (CASE WHEN regexp_full_match(trim(ScenYear, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(ScenYear, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)) AS INTEGER) END) IS NULL THEN 'bad_year' END AS reason
  FROM output_ag
) r WHERE reason IS NOT NULL
