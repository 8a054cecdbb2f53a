-- Attendance joined to enrollments and then to distinct courses.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     c AS (SELECT DISTINCT course_id, course_name FROM courses)
SELECT a.attendance_id, a.enrollment_id, a.week_id, a.semester_id, a.is_present, e.student_id, e.course_id,
       c.course_name
FROM a JOIN e ON a.enrollment_id = e.enrollment_id JOIN c ON e.course_id = c.course_id
