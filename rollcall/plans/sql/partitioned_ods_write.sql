-- Rows per (semester, week) partition of ODS attendance.
SELECT semester_id, week_id, count(*) AS rows
FROM (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance) GROUP BY 1, 2
