-- Rows of each stored table before and after the students whose id ends in 77 are erased.
WITH r AS (SELECT DISTINCT student_id FROM students WHERE student_id LIKE '%77'),
     e AS (SELECT e.*, r.student_id IS NOT NULL AS asked FROM enrollments e LEFT JOIN r USING (student_id)),
     k AS (SELECT enrollment_id FROM e WHERE enrollment_id IS NOT NULL GROUP BY 1 HAVING bool_and(asked)),
     a AS (SELECT a.*, k.enrollment_id IS NOT NULL AS lost FROM attendance a LEFT JOIN k USING (enrollment_id)),
     s AS (SELECT *, student_id IN (FROM r) AS asked FROM students),
     j AS (SELECT coalesce(semester_id, 0) AS s, coalesce(week_id, 0) AS w, course_name, lost OR asked AS gone
           FROM a JOIN e USING (enrollment_id) JOIN courses USING (course_id) WHERE course_name IS NOT NULL)
SELECT 'raw_students' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE NOT asked) AS rows_after FROM s
UNION ALL SELECT 'raw_enrollments', count(*), count(*) FILTER (WHERE NOT asked) FROM e
UNION ALL SELECT 'raw_attendance', count(*), count(*) FILTER (WHERE NOT lost) FROM a
UNION ALL SELECT 'ods_students', count(*), count(*) FILTER (WHERE NOT asked) FROM (SELECT DISTINCT * FROM s)
UNION ALL SELECT 'ods_enrollments', count(*), count(*) FILTER (WHERE NOT asked) FROM (SELECT DISTINCT * FROM e)
UNION ALL SELECT 'ods_attendance', count(*), count(*) FILTER (WHERE NOT lost) FROM (SELECT DISTINCT * FROM a)
UNION ALL SELECT 'report_weekly_attendance_pct', count(DISTINCT (s, w, course_name)),
                 count(DISTINCT (s, w, course_name)) FILTER (WHERE NOT gone) FROM j
