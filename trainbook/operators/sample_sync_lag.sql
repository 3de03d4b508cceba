-- Sync delay buckets.
WITH s AS (
  SELECT source, floor((epoch_us(synced_at) - epoch_us(greatest(start_ts, end_ts))) / 3600000000.0) AS h,
         synced_at > min(synced_at) OVER (PARTITION BY sample_id) AS resent
  FROM device_samples
)
SELECT source, CASE WHEN h < 1 THEN '<1h' WHEN h < 24 THEN '1-24h' WHEN h < 168 THEN '1-7d' WHEN h < 720 THEN '7-30d' ELSE '>=30d' END AS bucket,
       count(*) AS rows, count(*) FILTER (WHERE resent) AS resent
FROM s GROUP BY ALL
