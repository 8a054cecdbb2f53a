-- Row count per entity and whether it is above zero.
SELECT 'students' AS entity, count(*) AS rows, count(*) > 0 AS passed FROM students
UNION ALL SELECT 'courses', count(*), count(*) > 0 FROM courses
UNION ALL SELECT 'enrollments', count(*), count(*) > 0 FROM enrollments
UNION ALL SELECT 'attendance', count(*), count(*) > 0 FROM attendance
