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
SELECT CASE VAR_ID WHEN 'YILD' THEN 'YILD_dm' WHEN 'YIRF' THEN 'YIRF_dm' WHEN 'YIIR' THEN 'YIIR_dm' WHEN 'YEXO' THEN 'YEXO_dm' WHEN 'food' THEN 'FOOD_dm' WHEN 'Feed' THEN 'FEED_dm' WHEN 'OTHU' THEN 'OTHU_dm' WHEN 'IMPO' THEN 'IMPO_dm' WHEN 'EXPO' THEN 'EXPO_dm' WHEN 'Prod' THEN 'PROD_dm' WHEN 'CONS' THEN 'CONS_dm' WHEN 'NETT' THEN 'NETT_dm' END AS VAR_ID, CASE VAR_UNIT WHEN '1000 t dm' THEN '1000 t' WHEN 'dm t/ha' THEN 't/ha' END AS VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, Year, Value FROM c
  WHERE VAR_ID IN ('YILD', 'YIRF', 'YIIR', 'YEXO', 'food', 'Feed', 'OTHU', 'IMPO', 'EXPO', 'Prod', 'CONS', 'NETT') AND VAR_UNIT IN ('1000 t dm', 'dm t/ha')
