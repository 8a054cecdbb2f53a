-- Distinct attendance rows whose enrollment does not exist.
SELECT * FROM (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance) a
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.enrollment_id = a.enrollment_id)
