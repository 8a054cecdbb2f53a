-- ODS attendance: distinct rows with a boolean flag where only 0 is false.
SELECT attendance_id, enrollment_id, week_id, semester_id, coalesce(is_present <> 0, true) AS is_present
FROM (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance)
