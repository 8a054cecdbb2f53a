-- Distinct attendance joined to distinct enrollments.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments)
SELECT a.attendance_id, a.enrollment_id, a.week_id, a.semester_id, a.is_present, e.student_id, e.course_id
FROM a JOIN e ON a.enrollment_id = e.enrollment_id
