-- Enrollments and students per course id, including courses nobody attends.
WITH n AS (SELECT course_id, count(DISTINCT course_name) AS names FROM courses GROUP BY 1),
     e AS (SELECT course_id, count(DISTINCT enrollment_id) AS enrollments, count(DISTINCT student_id) AS students
           FROM enrollments WHERE course_id IS NOT NULL GROUP BY 1)
SELECT n.course_id, n.names, coalesce(e.enrollments, 0) AS enrollments, coalesce(e.students, 0) AS students
FROM n LEFT JOIN e ON n.course_id = e.course_id
