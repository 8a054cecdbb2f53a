-- Distinct named courses.
SELECT DISTINCT course_id, course_name FROM courses WHERE course_name IS NOT NULL
