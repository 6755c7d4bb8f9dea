SELECT column_name, raw_label, trim(raw_label, ' ' || chr(9) || chr(13) || chr(10)) AS trimmed_ascii,
  trim(raw_label, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS trimmed_unicode, count(*) AS rows
FROM (
  SELECT 'ALLRUN' AS column_name, ALLRUN AS raw_label FROM output_ag
  UNION ALL
  SELECT 'VAR_ID' AS column_name, VAR_ID AS raw_label FROM output_ag
  UNION ALL
  SELECT 'VAR_UNIT' AS column_name, VAR_UNIT AS raw_label FROM output_ag
  UNION ALL
  SELECT 'ANYREGION' AS column_name, ANYREGION AS raw_label FROM output_ag
  UNION ALL
  SELECT 'ITEM_AG' AS column_name, ITEM_AG AS raw_label FROM output_ag
  UNION ALL
  SELECT 'ALLSCEN1' AS column_name, ALLSCEN1 AS raw_label FROM output_ag
  UNION ALL
  SELECT 'ALLSCEN2' AS column_name, ALLSCEN2 AS raw_label FROM output_ag
  UNION ALL
  SELECT 'ALLSCEN3' AS column_name, ALLSCEN3 AS raw_label FROM output_ag
  UNION ALL
  SELECT 'ScenYear' AS column_name, ScenYear AS raw_label FROM output_ag
) l
WHERE raw_label IS NOT NULL
  AND (trim(raw_label, ' ' || chr(9) || chr(13) || chr(10)) <> raw_label OR trim(raw_label, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> raw_label)
GROUP BY column_name, raw_label
