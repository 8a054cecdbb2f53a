-- Rows stored in each raw table: every input row.
SELECT 'students' AS entity, count(*) AS rows FROM students
UNION ALL SELECT 'courses', count(*) FROM courses
UNION ALL SELECT 'enrollments', count(*) FROM enrollments
UNION ALL SELECT 'attendance', count(*) FROM attendance
