-- Typed text lost in conversion.
-- needs: raw_checkins, raw_health, goal_ranges
SELECT 'checkins' AS table_name, 'energy' AS column_name, subject_id, file, date AS row_date, energy AS raw_value FROM raw_checkins WHERE energy IS NOT NULL AND (CASE WHEN regexp_matches(energy, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(energy AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'checkins' AS table_name, 'mood' AS column_name, subject_id, file, date AS row_date, mood AS raw_value FROM raw_checkins WHERE mood IS NOT NULL AND (CASE WHEN regexp_matches(mood, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(mood AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'checkins' AS table_name, 'gut' AS column_name, subject_id, file, date AS row_date, gut AS raw_value FROM raw_checkins WHERE gut IS NOT NULL AND (CASE WHEN regexp_matches(gut, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(gut AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'checkins' AS table_name, 'sleep_h_manual' AS column_name, subject_id, file, date AS row_date, sleep_h AS raw_value FROM raw_checkins WHERE sleep_h IS NOT NULL AND (CASE WHEN regexp_matches(sleep_h, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(sleep_h AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'health' AS table_name, 'sleep_h' AS column_name, subject_id, file, date AS row_date, sleep_h AS raw_value FROM raw_health WHERE sleep_h IS NOT NULL AND (CASE WHEN regexp_matches(replace(sleep_h, ',', '.'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(replace(sleep_h, ',', '.') AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'health' AS table_name, 'resting_hr' AS column_name, subject_id, file, date AS row_date, resting_hr AS raw_value FROM raw_health WHERE resting_hr IS NOT NULL AND (CASE WHEN regexp_matches(replace(resting_hr, ',', '.'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(replace(resting_hr, ',', '.') AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'health' AS table_name, 'steps' AS column_name, subject_id, file, date AS row_date, steps AS raw_value FROM raw_health WHERE steps IS NOT NULL AND (TRY_CAST(nullif(regexp_replace(steps, '[^0-9]', '', 'g'), '') AS INTEGER)) IS NULL
UNION ALL
SELECT 'goals', 'kcal_training', subject_id, CAST(NULL AS VARCHAR), valid_from, kcal_training FROM goal_ranges WHERE kcal_training IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(kcal_training, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(kcal_training, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,6))) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'goals', 'protein_training', subject_id, CAST(NULL AS VARCHAR), valid_from, protein_training FROM goal_ranges WHERE protein_training IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(protein_training, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(protein_training, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,6))) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'goals', 'kcal_rest', subject_id, CAST(NULL AS VARCHAR), valid_from, kcal_rest FROM goal_ranges WHERE kcal_rest IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(kcal_rest, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(kcal_rest, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,6))) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'goals', 'protein_rest', subject_id, CAST(NULL AS VARCHAR), valid_from, protein_rest FROM goal_ranges WHERE protein_rest IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(protein_rest, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(round(TRY_CAST(regexp_replace(protein_rest, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,6))) AS INTEGER) END) IS NULL
