-- Weekly nights and spread of bedtimes (minutes after 18:00 the evening before) and wake times (minutes after midnight).
-- needs: sleep_episodes
WITH n AS (
  SELECT subject_id, CAST(date_trunc('week', night_date) AS DATE) AS week_start,
         (epoch_us(episode_start) - epoch_us(CAST(night_date AS TIMESTAMP) - INTERVAL 6 HOUR)) / 60000000.0 AS bed,
         (epoch_us(episode_end) - epoch_us(CAST(night_date AS TIMESTAMP))) / 60000000.0 AS wake
  FROM sleep_episodes
  WHERE epoch_us(episode_end) - epoch_us(episode_start) >= 10800000000
  QUALIFY row_number() OVER (PARTITION BY subject_id, night_date ORDER BY episode_end - episode_start DESC, episode_start) = 1
)
SELECT subject_id, week_start, count(*) AS nights, avg(bed) AS bedtime_mean_min, stddev_samp(bed) AS bedtime_sd_min,
       avg(wake) AS wake_mean_min, stddev_samp(wake) AS wake_sd_min
FROM n GROUP BY subject_id, week_start
