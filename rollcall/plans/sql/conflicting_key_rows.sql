-- Keys carried by two or more distinct rows, per entity.
WITH sv AS (SELECT student_id AS k, count(*) AS c FROM students GROUP BY student_id, student_name),
     cv AS (SELECT course_id AS k, count(*) AS c FROM courses GROUP BY course_id, course_name),
     ev AS (SELECT enrollment_id AS k, count(*) AS c FROM enrollments GROUP BY enrollment_id, student_id, course_id),
     av AS (SELECT attendance_id AS k, count(*) AS c FROM attendance
            GROUP BY attendance_id, enrollment_id, week_id, semester_id, is_present),
     allv AS (SELECT 'students' AS entity, * FROM sv UNION ALL SELECT 'courses', * FROM cv
              UNION ALL SELECT 'enrollments', * FROM ev UNION ALL SELECT 'attendance', * FROM av)
SELECT entity, k AS key_value, count(*) AS versions, sum(c)::BIGINT AS raw_rows
FROM allv WHERE k IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
