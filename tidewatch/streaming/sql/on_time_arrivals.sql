-- needs: arrivals
-- Timed arrivals with the watermark of their batch: latest event time of earlier batches.
SELECT a.*, w.batch_watermark_base
FROM arrivals a JOIN (
  SELECT load_date, max(batch_max) OVER (ORDER BY load_date ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS batch_watermark_base
  FROM (SELECT load_date, max(transaction_timestamp) AS batch_max FROM arrivals GROUP BY load_date) b
) w ON w.load_date IS NOT DISTINCT FROM a.load_date
WHERE a.transaction_timestamp IS NOT NULL
