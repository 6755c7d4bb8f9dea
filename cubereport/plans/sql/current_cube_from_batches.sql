SELECT x.* FROM output_ag_batches x
  JOIN (
    SELECT batch_id FROM (
      SELECT batch_id, row_number() OVER (PARTITION BY ALLRUN ORDER BY delivered_at DESC, batch_id DESC) AS rn
      FROM (SELECT DISTINCT batch_id, ALLRUN, delivered_at FROM output_ag_batches) b
    ) ranked WHERE rn = 1
  ) cur ON x.batch_id = cur.batch_id
