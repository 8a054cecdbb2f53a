-- Report groups before and after the files written on Mondays were taken back.
WITH f AS (SELECT DISTINCT path, modified_at, isodow(modified_at) = 1 AS faulty FROM landing_files
           WHERE regexp_full_match(path, '/landing/attendance_[^/]*\.csv')),
     d AS (SELECT DISTINCT c.*, modified_at, faulty FROM attendance_changes c JOIN f USING (path)),
     old AS (SELECT DISTINCT * FROM attendance),
     last AS (SELECT * FROM d QUALIFY rank() OVER (PARTITION BY attendance_id ORDER BY modified_at DESC, path DESC) = 1),
     good AS (SELECT * FROM d WHERE NOT faulty
              QUALIFY rank() OVER (PARTITION BY attendance_id ORDER BY modified_at DESC, path DESC) = 1),
     v AS (SELECT enrollment_id, week_id, semester_id, is_present, true AS b FROM last
           UNION ALL SELECT enrollment_id, week_id, semester_id, is_present, true FROM old ANTI JOIN last USING (attendance_id)
           UNION ALL SELECT enrollment_id, week_id, semester_id, is_present, false FROM good
           UNION ALL SELECT enrollment_id, week_id, semester_id, is_present, false FROM old ANTI JOIN good USING (attendance_id)),
     j AS (SELECT coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id, course_name, b,
                  coalesce(is_present <> 0, true) AS p
           FROM v JOIN (SELECT DISTINCT * FROM enrollments) USING (enrollment_id)
           JOIN (SELECT DISTINCT * FROM courses) USING (course_id) WHERE course_name IS NOT NULL)
SELECT semester_id, week_id, course_name, count(*) FILTER (b) AS rows_before, count(*) FILTER (NOT b) AS rows_after,
       round_even(CAST(100 * count(*) FILTER (b AND p) AS DOUBLE) / nullif(count(*) FILTER (b), 0) * 100, 0) / 100 AS pct_before,
       round_even(CAST(100 * count(*) FILTER (NOT b AND p) AS DOUBLE) / nullif(count(*) FILTER (NOT b), 0) * 100, 0) / 100 AS pct_after
FROM j GROUP BY 1, 2, 3
