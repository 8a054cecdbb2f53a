-- Each student's attendance rate in semester 1 and 2, and the change.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     j AS (SELECT e.student_id, coalesce(a.semester_id, 0) AS semester_id, coalesce(a.is_present <> 0, true) AS present
           FROM a JOIN e ON a.enrollment_id = e.enrollment_id WHERE e.student_id IS NOT NULL),
     r AS (SELECT student_id, semester_id,
                  round_even(CAST(100 * count(*) FILTER (WHERE present) AS DOUBLE) / count(*) * 100, 0) / 100 AS pct
           FROM j GROUP BY 1, 2)
SELECT student_id, max(pct) FILTER (WHERE semester_id = 1) AS pct_s1, max(pct) FILTER (WHERE semester_id = 2) AS pct_s2,
       max(pct) FILTER (WHERE semester_id = 2) - max(pct) FILTER (WHERE semester_id = 1) AS change
FROM r WHERE semester_id IN (1, 2) GROUP BY 1
