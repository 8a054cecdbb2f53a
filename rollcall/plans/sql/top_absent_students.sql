-- The ten students with most absent rows.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     s AS (SELECT e.student_id, count(*) AS absences FROM a JOIN e ON a.enrollment_id = e.enrollment_id
           WHERE e.student_id IS NOT NULL AND a.is_present = 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY absences DESC, student_id) AS INTEGER) AS position, student_id, absences
FROM s ORDER BY absences DESC, student_id LIMIT 10
