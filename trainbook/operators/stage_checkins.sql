-- Typed check-ins.
-- needs: raw_checkins
SELECT subject_id, date, file, CASE WHEN regexp_matches(energy, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(energy AS DOUBLE) END AS energy, CASE WHEN regexp_matches(mood, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(mood AS DOUBLE) END AS mood, CASE WHEN regexp_matches(gut, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(gut AS DOUBLE) END AS gut,
       CASE WHEN regexp_matches(sleep_h, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(sleep_h AS DOUBLE) END AS sleep_h_manual
FROM raw_checkins
