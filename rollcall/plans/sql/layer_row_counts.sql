-- Row counts from raw attendance to the report.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     c AS (SELECT DISTINCT course_id, course_name FROM courses),
     j1 AS (SELECT a.*, e.course_id FROM a JOIN e ON a.enrollment_id = e.enrollment_id),
     j2 AS (SELECT j1.*, c.course_name FROM j1 JOIN c ON j1.course_id = c.course_id)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM attendance) AS rows
  UNION ALL SELECT 2, 'ods', (SELECT count(*) FROM a)
  UNION ALL SELECT 3, 'joined_enrollments', (SELECT count(*) FROM j1)
  UNION ALL SELECT 4, 'joined_courses', (SELECT count(*) FROM j2)
  UNION ALL SELECT 5, 'named', (SELECT count(*) FROM j2 WHERE course_name IS NOT NULL)
  UNION ALL SELECT 6, 'report', (SELECT count(*) FROM (SELECT DISTINCT coalesce(semester_id, 0), coalesce(week_id, 0), course_name
                                                     FROM j2 WHERE course_name IS NOT NULL)))
