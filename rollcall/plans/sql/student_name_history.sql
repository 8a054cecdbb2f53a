-- Periods with one name per student, from the first snapshot and the files after it.
WITH f AS (SELECT DISTINCT path, modified_at FROM landing_files WHERE regexp_full_match(path, '/landing/students_[^/]*\.csv')),
     a AS (SELECT student_id, modified_at, path, max(student_name) AS student_name
           FROM student_changes JOIN f USING (path) GROUP BY ALL),
     e AS (SELECT student_id, NULL AS valid_from, max(student_name) AS student_name FROM students GROUP BY 1
           UNION ALL
           SELECT student_id, modified_at, student_name FROM a
           QUALIFY row_number() OVER (PARTITION BY student_id, modified_at ORDER BY path DESC) = 1),
     c AS (SELECT *, row_number() OVER w AS n, lag(student_name) OVER w AS before FROM e
           WINDOW w AS (PARTITION BY student_id ORDER BY valid_from NULLS FIRST))
SELECT student_id, student_name, valid_from, lead(valid_from) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current
FROM c WHERE n = 1 OR student_name IS DISTINCT FROM before
WINDOW w AS (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)
