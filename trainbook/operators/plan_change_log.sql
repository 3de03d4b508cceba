-- Weekday edits.
-- needs: plan_history
WITH c AS (
  SELECT *, row_number() OVER w AS rn, lag(monday) OVER w AS o_monday, lag(tuesday) OVER w AS o_tuesday, lag(wednesday) OVER w AS o_wednesday, lag(thursday) OVER w AS o_thursday, lag(friday) OVER w AS o_friday, lag(saturday) OVER w AS o_saturday, lag(sunday) OVER w AS o_sunday
  FROM plan_history WINDOW w AS (PARTITION BY subject_id ORDER BY version_from)
), c2 AS (SELECT * FROM c WHERE rn > 1)
SELECT * FROM (SELECT subject_id, version_from AS changed_at, 'monday' AS weekday, o_monday AS old_session, monday AS new_session FROM c2 WHERE o_monday IS DISTINCT FROM monday UNION ALL SELECT subject_id, version_from AS changed_at, 'tuesday' AS weekday, o_tuesday AS old_session, tuesday AS new_session FROM c2 WHERE o_tuesday IS DISTINCT FROM tuesday UNION ALL SELECT subject_id, version_from AS changed_at, 'wednesday' AS weekday, o_wednesday AS old_session, wednesday AS new_session FROM c2 WHERE o_wednesday IS DISTINCT FROM wednesday UNION ALL SELECT subject_id, version_from AS changed_at, 'thursday' AS weekday, o_thursday AS old_session, thursday AS new_session FROM c2 WHERE o_thursday IS DISTINCT FROM thursday UNION ALL SELECT subject_id, version_from AS changed_at, 'friday' AS weekday, o_friday AS old_session, friday AS new_session FROM c2 WHERE o_friday IS DISTINCT FROM friday UNION ALL SELECT subject_id, version_from AS changed_at, 'saturday' AS weekday, o_saturday AS old_session, saturday AS new_session FROM c2 WHERE o_saturday IS DISTINCT FROM saturday UNION ALL SELECT subject_id, version_from AS changed_at, 'sunday' AS weekday, o_sunday AS old_session, sunday AS new_session FROM c2 WHERE o_sunday IS DISTINCT FROM sunday)
