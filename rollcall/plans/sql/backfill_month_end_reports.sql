-- The weekly report over the merged attendance of every month's end.
WITH f AS (SELECT DISTINCT path, modified_at FROM landing_files WHERE regexp_full_match(path, '/landing/attendance_[^/]*\.csv')),
     m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(modified_at)), date_trunc('month', max(modified_at)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM f),
     d AS (SELECT DISTINCT c.*, modified_at FROM attendance_changes c JOIN f USING (path)),
     n AS (SELECT month, d.* FROM d JOIN m ON modified_at < month + INTERVAL 1 MONTH
           QUALIFY rank() OVER (PARTITION BY month, attendance_id ORDER BY modified_at DESC, path DESC) = 1),
     o AS (SELECT month, a.* FROM (SELECT DISTINCT * FROM attendance) a, m),
     t AS (SELECT month, enrollment_id, week_id, semester_id, is_present FROM n
           UNION ALL
           SELECT month, enrollment_id, week_id, semester_id, is_present FROM o ANTI JOIN n USING (month, attendance_id)),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     c AS (SELECT DISTINCT course_id, course_name FROM courses WHERE course_name IS NOT NULL)
SELECT month, coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id, course_name,
       round_even(CAST(100 * count(*) FILTER (WHERE coalesce(is_present <> 0, true)) AS DOUBLE) / count(*) * 100, 0) / 100
         AS attendance_pct
FROM t JOIN e USING (enrollment_id) JOIN c USING (course_id) GROUP BY ALL
