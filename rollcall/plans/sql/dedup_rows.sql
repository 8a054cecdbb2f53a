-- Distinct enrollment rows.
SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments
