SELECT batch_id, ALLRUN, delivered_at, newest_seen_at, rows FROM (
  SELECT batch_id, ALLRUN, delivered_at, rows,
    max(delivered_at) OVER (PARTITION BY ALLRUN ORDER BY batch_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen_at
  FROM (SELECT batch_id, ALLRUN, delivered_at, count(*) AS rows FROM output_ag_batches
        GROUP BY batch_id, ALLRUN, delivered_at) b
) w
WHERE newest_seen_at > delivered_at
