-- Null key values per entity.
SELECT 'students' AS entity, 'student_id' AS key_column, count(*) FILTER (WHERE student_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE student_id IS NULL) = 0 AS passed FROM students
UNION ALL SELECT 'courses', 'course_id', count(*) FILTER (WHERE course_id IS NULL), count(*) FILTER (WHERE course_id IS NULL) = 0 FROM courses
UNION ALL SELECT 'enrollments', 'enrollment_id', count(*) FILTER (WHERE enrollment_id IS NULL),
       count(*) FILTER (WHERE enrollment_id IS NULL) = 0 FROM enrollments
UNION ALL SELECT 'attendance', 'attendance_id', count(*) FILTER (WHERE attendance_id IS NULL),
       count(*) FILTER (WHERE attendance_id IS NULL) = 0 FROM attendance
