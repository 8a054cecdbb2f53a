-- Enrollments per ten-point bucket of their own attendance rate.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     r AS (SELECT enrollment_id, count(*) FILTER (WHERE coalesce(is_present <> 0, true)) AS p, count(*) AS n
           FROM a GROUP BY 1)
SELECT CAST(least((10 * p) // n, 9) * 10 AS INTEGER) AS bucket, count(*) AS enrollments FROM r GROUP BY 1
