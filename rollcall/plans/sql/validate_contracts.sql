-- Violations per entity and check: empty table, missing required columns, null keys.
SELECT entity, CAST(check_no AS INTEGER) AS check_no, "check", CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'students' AS entity, 1 AS check_no, 'not_empty' AS "check", CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS violations FROM students
  UNION ALL SELECT 'students', 2, 'required_columns', 2 - (SELECT count(*) FROM information_schema.columns
        WHERE table_name = 'students' AND column_name IN ('student_id', 'student_name'))
  UNION ALL SELECT 'students', 3, 'key_not_null', count(*) FILTER (WHERE student_id IS NULL) FROM students
  UNION ALL SELECT 'courses', 1, 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM courses
  UNION ALL SELECT 'courses', 2, 'required_columns', 2 - (SELECT count(*) FROM information_schema.columns
        WHERE table_name = 'courses' AND column_name IN ('course_id', 'course_name'))
  UNION ALL SELECT 'courses', 3, 'key_not_null', count(*) FILTER (WHERE course_id IS NULL) FROM courses
  UNION ALL SELECT 'enrollments', 1, 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM enrollments
  UNION ALL SELECT 'enrollments', 2, 'required_columns', 3 - (SELECT count(*) FROM information_schema.columns
        WHERE table_name = 'enrollments' AND column_name IN ('enrollment_id', 'student_id', 'course_id'))
  UNION ALL SELECT 'enrollments', 3, 'key_not_null', count(*) FILTER (WHERE enrollment_id IS NULL) FROM enrollments
  UNION ALL SELECT 'attendance', 1, 'not_empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM attendance
  UNION ALL SELECT 'attendance', 2, 'required_columns', 5 - (SELECT count(*) FROM information_schema.columns
        WHERE table_name = 'attendance'
          AND column_name IN ('attendance_id', 'enrollment_id', 'week_id', 'semester_id', 'is_present'))
  UNION ALL SELECT 'attendance', 3, 'key_not_null', count(*) FILTER (WHERE attendance_id IS NULL) FROM attendance)
