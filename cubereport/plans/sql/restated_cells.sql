WITH b AS (SELECT DISTINCT batch_id, ALLRUN, delivered_at FROM output_ag_batches),
pairs AS (
  SELECT * FROM (
    SELECT ALLRUN, batch_id,
      lag(batch_id) OVER (PARTITION BY ALLRUN ORDER BY delivered_at, batch_id) AS previous_batch_id
    FROM b) x WHERE previous_batch_id IS NOT NULL
),
sets AS (
  SELECT batch_id, VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, ScenYear,
    list_sort(list(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>'))) AS vals
  FROM output_ag_batches GROUP BY batch_id, VAR_ID, VAR_UNIT, ANYREGION, ITEM_AG, ALLSCEN1, ALLSCEN2, ALLSCEN3, ScenYear
),
l AS (SELECT p.batch_id AS pair, s.* EXCLUDE (batch_id) FROM pairs p JOIN sets s ON s.batch_id = p.batch_id),
e AS (SELECT p.batch_id AS pair, s.* EXCLUDE (batch_id) FROM pairs p JOIN sets s ON s.batch_id = p.previous_batch_id),
cmp AS (
  SELECT coalesce(l.pair, e.pair) AS pair,
    CASE WHEN e.pair IS NULL THEN 'added' WHEN l.pair IS NULL THEN 'dropped'
         WHEN l.vals = e.vals THEN 'same' ELSE 'changed' END AS kind
  FROM l FULL OUTER JOIN e ON l.pair = e.pair AND l.VAR_ID IS NOT DISTINCT FROM e.VAR_ID AND l.VAR_UNIT IS NOT DISTINCT FROM e.VAR_UNIT AND l.ANYREGION IS NOT DISTINCT FROM e.ANYREGION AND l.ITEM_AG IS NOT DISTINCT FROM e.ITEM_AG AND l.ALLSCEN1 IS NOT DISTINCT FROM e.ALLSCEN1 AND l.ALLSCEN2 IS NOT DISTINCT FROM e.ALLSCEN2 AND l.ALLSCEN3 IS NOT DISTINCT FROM e.ALLSCEN3 AND l.ScenYear IS NOT DISTINCT FROM e.ScenYear
)
SELECT p.ALLRUN, p.batch_id, p.previous_batch_id,
  CAST(count(*) FILTER (WHERE kind = 'added') AS BIGINT) AS cells_added,
  CAST(count(*) FILTER (WHERE kind = 'dropped') AS BIGINT) AS cells_dropped,
  CAST(count(*) FILTER (WHERE kind = 'changed') AS BIGINT) AS cells_changed,
  CAST(count(*) FILTER (WHERE kind = 'same') AS BIGINT) AS cells_same
FROM pairs p LEFT JOIN cmp ON cmp.pair = p.batch_id
GROUP BY p.ALLRUN, p.batch_id, p.previous_batch_id
