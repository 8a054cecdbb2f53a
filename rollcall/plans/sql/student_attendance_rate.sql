-- Attendance rate of each student per semester, with the student's single known name.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     s AS (SELECT student_id, CASE WHEN count(DISTINCT student_name) = 1 THEN min(student_name) END AS student_name
           FROM (SELECT DISTINCT student_id, student_name FROM students WHERE student_name IS NOT NULL) GROUP BY 1),
     j AS (SELECT e.student_id, coalesce(a.semester_id, 0) AS semester_id, coalesce(a.is_present <> 0, true) AS present
           FROM a JOIN e ON a.enrollment_id = e.enrollment_id WHERE e.student_id IS NOT NULL)
SELECT j.student_id, j.semester_id, any_value(s.student_name) AS student_name, count(*) AS rows,
       count(*) FILTER (WHERE present) AS present_rows,
       round_even(CAST(100 * count(*) FILTER (WHERE present) AS DOUBLE) / count(*) * 100, 0) / 100 AS attendance_pct
FROM j LEFT JOIN s ON j.student_id = s.student_id GROUP BY 1, 2
