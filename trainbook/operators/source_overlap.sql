-- Days with band and phone steps.
WITH s AS (
  SELECT * FROM device_samples WHERE type = 'steps'
  QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY synced_at) = 1
), j AS (SELECT s.*, CAST(s.end_ts AS DATE) AS date, u.watch_source FROM s JOIN subjects u ON u.subject_id = s.subject_id)
SELECT subject_id, date, sum(value) FILTER (WHERE source = watch_source) AS band_steps,
       sum(value) FILTER (WHERE source = 'Phone') AS phone_steps
FROM j GROUP BY subject_id, date
HAVING count(*) FILTER (WHERE source = watch_source) > 0 AND count(*) FILTER (WHERE source = 'Phone') > 0
