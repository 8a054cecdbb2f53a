-- Distinct enrollment rows whose id appears in no attendance row.
SELECT * FROM (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments) e
WHERE NOT EXISTS (SELECT 1 FROM attendance a WHERE a.enrollment_id = e.enrollment_id)
