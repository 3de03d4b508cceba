-- Samples from each person's own band, one row per sample id.
WITH own AS (
SELECT s.* FROM device_samples s JOIN subjects u ON u.subject_id = s.subject_id AND s.source = u.watch_source
)
SELECT * FROM own QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY synced_at) = 1
