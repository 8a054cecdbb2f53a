-- Distinct attendance rows with missing labels read as 0.
SELECT attendance_id, enrollment_id, coalesce(week_id, 0) AS week_id, coalesce(semester_id, 0) AS semester_id,
       is_present
FROM (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance)
