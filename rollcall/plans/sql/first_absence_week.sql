-- First week with an absence per enrollment and semester, and distinct weeks before it.
WITH a AS (SELECT DISTINCT enrollment_id, semester_id, week_id, is_present FROM attendance
           WHERE week_id IS NOT NULL AND semester_id IS NOT NULL),
     f AS (SELECT enrollment_id, semester_id, min(week_id) AS first_absent_week FROM a WHERE is_present = 0 GROUP BY 1, 2)
SELECT f.enrollment_id, f.semester_id, f.first_absent_week,
       (SELECT count(DISTINCT b.week_id) FROM a b
        WHERE b.enrollment_id IS NOT DISTINCT FROM f.enrollment_id AND b.semester_id = f.semester_id
          AND b.week_id < f.first_absent_week) AS weeks_before
FROM f
