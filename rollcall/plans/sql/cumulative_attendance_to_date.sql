-- Running attendance of each enrollment and semester up to each week.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     c AS (SELECT enrollment_id, coalesce(semester_id, 0) AS semester_id, coalesce(week_id, 0) AS week_id,
                  count(*) AS n, count(*) FILTER (WHERE coalesce(is_present <> 0, true)) AS p
           FROM a GROUP BY 1, 2, 3),
     r AS (SELECT enrollment_id, semester_id, week_id,
                  sum(n) OVER w AS rows_to_date, sum(p) OVER w AS present_to_date
           FROM c WINDOW w AS (PARTITION BY enrollment_id, semester_id ORDER BY week_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT enrollment_id, semester_id, week_id, CAST(rows_to_date AS BIGINT) AS rows_to_date,
       CAST(present_to_date AS BIGINT) AS present_to_date,
       round_even(CAST(100 * present_to_date AS DOUBLE) / rows_to_date * 100, 0) / 100 AS pct_to_date
FROM r
