-- Enrollment-semester pairs with missing weeks between their first and last week.
WITH w AS (SELECT DISTINCT enrollment_id, semester_id, week_id FROM attendance
           WHERE week_id IS NOT NULL AND semester_id IS NOT NULL),
     s AS (SELECT enrollment_id, semester_id, min(week_id) AS first_week, max(week_id) AS last_week,
                  list(week_id) AS weeks FROM w GROUP BY 1, 2)
SELECT enrollment_id, semester_id, first_week, last_week,
       list_filter(range(first_week, last_week + 1), lambda x: NOT list_contains(weeks, x)) AS missing_weeks
FROM s WHERE last_week - first_week + 1 > len(weeks)
