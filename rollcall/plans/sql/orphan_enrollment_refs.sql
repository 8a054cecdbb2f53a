-- Enrollments whose student or course is missing or unknown.
WITH e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     f AS (SELECT e.*,
                  CASE WHEN student_id IS NULL THEN 'null'
                       WHEN NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id) THEN 'unknown' END
                    AS student_problem,
                  CASE WHEN course_id IS NULL THEN 'null'
                       WHEN NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id) THEN 'unknown' END
                    AS course_problem
           FROM e)
SELECT * FROM f WHERE student_problem IS NOT NULL OR course_problem IS NOT NULL
