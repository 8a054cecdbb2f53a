-- Exact repeats per entity.
SELECT 'students' AS entity, (SELECT count(*) FROM students) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM students)) AS distinct_rows,
       (SELECT count(*) FROM students) - (SELECT count(*) FROM (SELECT DISTINCT * FROM students)) AS removed,
       (SELECT count(DISTINCT student_id) FROM students) AS distinct_keys
UNION ALL SELECT 'courses', (SELECT count(*) FROM courses), (SELECT count(*) FROM (SELECT DISTINCT * FROM courses)),
       (SELECT count(*) FROM courses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM courses)),
       (SELECT count(DISTINCT course_id) FROM courses)
UNION ALL SELECT 'enrollments', (SELECT count(*) FROM enrollments), (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments)),
       (SELECT count(*) FROM enrollments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments)),
       (SELECT count(DISTINCT enrollment_id) FROM enrollments)
UNION ALL SELECT 'attendance', (SELECT count(*) FROM attendance), (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance)),
       (SELECT count(*) FROM attendance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance)),
       (SELECT count(DISTINCT attendance_id) FROM attendance)
