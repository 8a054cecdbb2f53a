-- Rows, nulls and blank strings per entity and column.
SELECT 'students' AS entity, 'student_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE student_id IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(student_id, '\s*')) AS blank FROM students
UNION ALL SELECT 'students', 'student_name', count(*), count(*) FILTER (WHERE student_name IS NULL),
       count(*) FILTER (WHERE regexp_full_match(student_name, '\s*')) FROM students
UNION ALL SELECT 'courses', 'course_id', count(*), count(*) FILTER (WHERE course_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(course_id, '\s*')) FROM courses
UNION ALL SELECT 'courses', 'course_name', count(*), count(*) FILTER (WHERE course_name IS NULL),
       count(*) FILTER (WHERE regexp_full_match(course_name, '\s*')) FROM courses
UNION ALL SELECT 'enrollments', 'enrollment_id', count(*), count(*) FILTER (WHERE enrollment_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(enrollment_id, '\s*')) FROM enrollments
UNION ALL SELECT 'enrollments', 'student_id', count(*), count(*) FILTER (WHERE student_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(student_id, '\s*')) FROM enrollments
UNION ALL SELECT 'enrollments', 'course_id', count(*), count(*) FILTER (WHERE course_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(course_id, '\s*')) FROM enrollments
UNION ALL SELECT 'attendance', 'attendance_id', count(*), count(*) FILTER (WHERE attendance_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(attendance_id, '\s*')) FROM attendance
UNION ALL SELECT 'attendance', 'enrollment_id', count(*), count(*) FILTER (WHERE enrollment_id IS NULL),
       count(*) FILTER (WHERE regexp_full_match(enrollment_id, '\s*')) FROM attendance
UNION ALL SELECT 'attendance', 'week_id', count(*), count(*) FILTER (WHERE week_id IS NULL), 0 FROM attendance
UNION ALL SELECT 'attendance', 'semester_id', count(*), count(*) FILTER (WHERE semester_id IS NULL), 0 FROM attendance
UNION ALL SELECT 'attendance', 'is_present', count(*), count(*) FILTER (WHERE is_present IS NULL), 0 FROM attendance
