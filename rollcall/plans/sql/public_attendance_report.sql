-- Weekly and term attendance; groups of fewer than five students cannot be seen or worked out.
WITH j AS (SELECT coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id, course_name, student_id,
                  coalesce(is_present <> 0, true) AS p
           FROM (SELECT DISTINCT * FROM attendance) JOIN (SELECT DISTINCT * FROM enrollments) USING (enrollment_id)
           JOIN (SELECT DISTINCT * FROM courses) USING (course_id) WHERE course_name IS NOT NULL),
     g AS (SELECT semester_id, course_name, week_id, count(DISTINCT student_id) AS s, count(*) AS n, count(*) FILTER (p) AS k
           FROM j GROUP BY GROUPING SETS ((1, 2, 3), (1, 2))),
     small AS (SELECT j.semester_id, j.course_name, count(DISTINCT student_id) AS together
               FROM j JOIN g USING (semester_id, course_name, week_id) WHERE s < 5 GROUP BY 1, 2),
     more AS (SELECT semester_id, course_name, arg_min(week_id, s * 1000 + week_id) AS week_id
              FROM g JOIN small USING (semester_id, course_name) WHERE week_id IS NOT NULL AND s >= 5 AND together < 5 GROUP BY 1, 2),
     h AS (SELECT g.*, g.s < 5 OR t.s < 5 OR more.week_id IS NOT NULL AS hidden
           FROM g JOIN g t ON t.semester_id = g.semester_id AND t.course_name = g.course_name AND t.week_id IS NULL
           LEFT JOIN more ON more.semester_id = g.semester_id AND more.course_name = g.course_name AND more.week_id = g.week_id)
SELECT semester_id, week_id, course_name, hidden, CASE WHEN NOT hidden THEN n END AS rows,
       CASE WHEN NOT hidden THEN round_even(CAST(100 * k AS DOUBLE) / n * 100, 0) / 100 END AS attendance_pct
FROM h
