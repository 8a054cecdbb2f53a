-- Whether each entity's table has each required column, by exact name.
WITH req AS (SELECT * FROM (VALUES ('students', 'student_id', 1), ('students', 'student_name', 2),
                                   ('courses', 'course_id', 1), ('courses', 'course_name', 2),
                                   ('enrollments', 'enrollment_id', 1), ('enrollments', 'student_id', 2),
                                   ('enrollments', 'course_id', 3), ('attendance', 'attendance_id', 1),
                                   ('attendance', 'enrollment_id', 2), ('attendance', 'week_id', 3),
                                   ('attendance', 'semester_id', 4), ('attendance', 'is_present', 5))
             v(entity, column_name, pos))
SELECT r.entity, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns i
               WHERE i.table_name = r.entity AND i.column_name = r.column_name) AS present
FROM req r
