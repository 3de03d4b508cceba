-- Versioned plan history.
WITH obs AS (
  SELECT DISTINCT subject_id, observed_at, monday, tuesday, wednesday, thursday, friday, saturday, sunday FROM plan_observations
), flagged AS (
  SELECT *, (row_number() OVER w = 1) OR (lag(monday) OVER w IS DISTINCT FROM monday) OR (lag(tuesday) OVER w IS DISTINCT FROM tuesday) OR (lag(wednesday) OVER w IS DISTINCT FROM wednesday) OR (lag(thursday) OVER w IS DISTINCT FROM thursday) OR (lag(friday) OVER w IS DISTINCT FROM friday) OR (lag(saturday) OVER w IS DISTINCT FROM saturday) OR (lag(sunday) OVER w IS DISTINCT FROM sunday) AS opens
  FROM obs WINDOW w AS (PARTITION BY subject_id ORDER BY observed_at)
)
SELECT subject_id, observed_at AS version_from,
       lead(observed_at) OVER (PARTITION BY subject_id ORDER BY observed_at) AS version_to, monday, tuesday, wednesday, thursday, friday, saturday, sunday
FROM flagged WHERE opens
