SELECT trim(uni_2, ' ' || chr(9) || chr(13) || chr(10)) AS VAR_ID,
    trim(uni_3, ' ' || chr(9) || chr(13) || chr(10)) AS VAR_UNIT,
    CASE WHEN trim(uni_4, ' ' || chr(9) || chr(13) || chr(10)) = 'World' THEN 'WLD' ELSE trim(uni_4, ' ' || chr(9) || chr(13) || chr(10)) END AS ANYREGION,
    trim(uni_5, ' ' || chr(9) || chr(13) || chr(10)) AS ITEM_AG,
    trim(uni_6, ' ' || chr(9) || chr(13) || chr(10)) AS ALLSCEN1,
    trim(uni_7, ' ' || chr(9) || chr(13) || chr(10)) AS ALLSCEN2,
    trim(uni_8, ' ' || chr(9) || chr(13) || chr(10)) AS ALLSCEN3,
    CASE WHEN regexp_full_match(trim(uni_9, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(trim(uni_9, ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)) AS INTEGER) END AS Year,
    CAST(value AS DOUBLE) AS Value
  FROM output_ag_uni
