-- Registered students with no enrollment.
SELECT student_id, count(*) AS rows FROM students
WHERE student_id NOT IN (SELECT student_id FROM enrollments WHERE student_id IS NOT NULL)
GROUP BY 1
