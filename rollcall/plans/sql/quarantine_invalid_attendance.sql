-- Distinct attendance rows with the reasons each fails.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     v AS (SELECT attendance_id, count(*) AS n FROM a GROUP BY 1)
SELECT a.*, list_filter([
         CASE WHEN week_id IS NULL THEN 'null_week' END,
         CASE WHEN semester_id IS NULL THEN 'null_semester' END,
         CASE WHEN is_present IS NULL THEN 'null_flag' END,
         CASE WHEN is_present NOT IN (0, 1) THEN 'bad_flag' END,
         CASE WHEN NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.enrollment_id = a.enrollment_id) THEN 'orphan' END,
         CASE WHEN v.n > 1 THEN 'conflicting_id' END], lambda r: r IS NOT NULL) AS reasons
FROM a JOIN v ON a.attendance_id = v.attendance_id
