-- Sleep episodes.
-- needs: band_samples
WITH s AS (SELECT subject_id, start_ts, end_ts FROM band_samples WHERE type = 'sleep' AND end_ts >= start_ts),
m AS (
  SELECT *, max(end_ts) OVER (PARTITION BY subject_id ORDER BY start_ts, end_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s
), g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_ts > reach + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY subject_id ORDER BY start_ts, end_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM m
)
SELECT subject_id, min(start_ts) AS episode_start, max(end_ts) AS episode_end, CAST(max(end_ts) AS DATE) AS night_date, count(*) AS samples
FROM g GROUP BY subject_id, island
