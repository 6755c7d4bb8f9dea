SELECT DATE '1970-01-01' + CAST(epoch_us(delivered_at) // 86400000000 AS INTEGER) AS day,
  count(DISTINCT batch_id) AS batches, count(DISTINCT ALLRUN) AS runs, count(*) AS rows
FROM output_ag_batches GROUP BY day
