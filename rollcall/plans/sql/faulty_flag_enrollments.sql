-- Enrollments with presence flags other than 0 and 1, or missing, among their distinct rows.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     p AS (SELECT enrollment_id, count(*) AS rows,
                  count(*) FILTER (WHERE is_present IS NOT NULL AND is_present NOT IN (0, 1)) AS bad_flags,
                  count(*) FILTER (WHERE is_present IS NULL) AS null_flags
           FROM a GROUP BY 1)
SELECT *, (bad_flags + null_flags) / rows AS share FROM p WHERE bad_flags > 0 OR null_flags > 0
