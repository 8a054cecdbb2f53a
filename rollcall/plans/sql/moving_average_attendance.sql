-- Three-week moving average of weekly percentages.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     c AS (SELECT DISTINCT course_id, course_name FROM courses),
     j AS (SELECT coalesce(a.semester_id, 0) AS semester_id, coalesce(a.week_id, 0) AS week_id,
                  c.course_name, c.course_id, e.student_id, a.enrollment_id,
                  coalesce(a.is_present <> 0, true) AS present
           FROM a JOIN e ON a.enrollment_id = e.enrollment_id JOIN c ON e.course_id = c.course_id
           WHERE c.course_name IS NOT NULL),
     r AS (SELECT semester_id, week_id, course_name, round_even(CAST(100 * count(*) FILTER (WHERE present) AS DOUBLE) / count(*) * 100, 0) / 100 AS attendance_pct FROM j GROUP BY 1, 2, 3)
SELECT semester_id, course_name, week_id, avg(attendance_pct) OVER w AS avg_3w,
       CAST(count(attendance_pct) OVER w AS INTEGER) AS weeks_used
FROM r WINDOW w AS (PARTITION BY semester_id, course_name ORDER BY week_id RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
