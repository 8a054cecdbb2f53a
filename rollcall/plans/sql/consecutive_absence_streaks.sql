-- Longest run of consecutive absent weeks per enrollment and semester.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance
           WHERE week_id IS NOT NULL AND semester_id IS NOT NULL),
     w AS (SELECT enrollment_id, semester_id, week_id FROM a GROUP BY 1, 2, 3
           HAVING bool_and(coalesce(is_present = 0, false))),
     i AS (SELECT *, week_id - row_number() OVER (PARTITION BY enrollment_id, semester_id ORDER BY week_id) AS island FROM w),
     runs AS (SELECT enrollment_id, semester_id, count(*) AS len, min(week_id) AS start FROM i GROUP BY 1, 2, island)
SELECT enrollment_id, semester_id, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, -len * 1000000000000 + start) AS streak_start_week,
       CAST(sum(len) AS INTEGER) AS absent_weeks
FROM runs GROUP BY 1, 2
