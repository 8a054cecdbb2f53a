-- Rank of courses by term attendance within each semester.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     c AS (SELECT DISTINCT course_id, course_name FROM courses),
     j AS (SELECT coalesce(a.semester_id, 0) AS semester_id, coalesce(a.week_id, 0) AS week_id,
                  c.course_name, c.course_id, e.student_id, a.enrollment_id,
                  coalesce(a.is_present <> 0, true) AS present
           FROM a JOIN e ON a.enrollment_id = e.enrollment_id JOIN c ON e.course_id = c.course_id
           WHERE c.course_name IS NOT NULL),
     t AS (SELECT semester_id, course_name, count(*) AS rows, count(*) FILTER (WHERE present) AS present_rows,
                  round_even(CAST(100 * count(*) FILTER (WHERE present) AS DOUBLE) / count(*) * 100, 0) / 100 AS attendance_pct FROM j GROUP BY 1, 2)
SELECT semester_id, course_name, attendance_pct,
       CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank
FROM t WINDOW w AS (PARTITION BY semester_id ORDER BY attendance_pct DESC)
