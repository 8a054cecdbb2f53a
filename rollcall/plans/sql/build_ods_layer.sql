-- Rows stored in each ODS table: the distinct rows.
SELECT 'students' AS entity, count(*) AS rows FROM (SELECT DISTINCT * FROM students)
UNION ALL SELECT 'courses', count(*) FROM (SELECT DISTINCT * FROM courses)
UNION ALL SELECT 'enrollments', count(*) FROM (SELECT DISTINCT * FROM enrollments)
UNION ALL SELECT 'attendance', count(*) FROM (SELECT DISTINCT * FROM attendance)
