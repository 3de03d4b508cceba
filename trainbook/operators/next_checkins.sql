-- Tomorrow's ratings keyed by today (one check-in per day, first file).
-- needs: stage_checkins
SELECT subject_id, date - 1 AS date, energy AS next_energy, mood AS next_mood, gut AS next_gut
FROM stage_checkins
WHERE date <= DATE '2026-12-31'
QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY file) = 1
