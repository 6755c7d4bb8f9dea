WITH t AS (
  SELECT *, trim(ScenYear, ' ' || chr(9) || chr(13) || chr(10)) AS y FROM output_ag_batches
),
d AS (
  SELECT ALLRUN, batch_id, max(delivered_at) AS delivered_at, count(*) FILTER (
    WHERE VAR_ID IS NULL OR VAR_UNIT IS NULL OR ANYREGION IS NULL OR ITEM_AG IS NULL OR ALLSCEN1 IS NULL OR ALLSCEN2 IS NULL OR ALLSCEN3 IS NULL
      OR y IS NULL OR NOT regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      OR TRY_CAST(trunc(TRY_CAST(y AS DOUBLE)) AS INTEGER) IS NULL) AS rejected_rows
  FROM t GROUP BY ALLRUN, batch_id
)
SELECT ALLRUN, batch_id, delivered_at, rejected_rows, delivered_at + INTERVAL 336 HOUR AS due_at,
  (SELECT min(o.delivered_at) FROM d o WHERE o.ALLRUN = d.ALLRUN AND o.delivered_at > d.delivered_at + INTERVAL 336 HOUR) AS corrected_at
FROM d
WHERE rejected_rows > 0 AND delivered_at + INTERVAL 336 HOUR < (SELECT max(delivered_at) FROM d)
  AND NOT EXISTS (SELECT 1 FROM d o WHERE o.ALLRUN = d.ALLRUN AND o.delivered_at > d.delivered_at AND o.delivered_at <= d.delivered_at + INTERVAL 336 HOUR)
