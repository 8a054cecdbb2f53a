-- Attendance by the weekday and hour at which its file landed.
WITH f AS (SELECT DISTINCT path, modified_at FROM landing_files WHERE regexp_full_match(path, '/landing/attendance_[^/]*\.csv')),
     d AS (SELECT DISTINCT * FROM attendance_changes)
SELECT CAST(isodow(modified_at) AS INTEGER) AS weekday, CAST(hour(modified_at) AS INTEGER) AS hour,
       count(DISTINCT f.path) AS files, count(d.path) AS rows,
       count(*) FILTER (d.path IS NOT NULL AND coalesce(is_present <> 0, true)) AS present_rows,
       round_even(100.0::DOUBLE * present_rows / nullif(count(d.path), 0), 2) AS attendance_pct
FROM f LEFT JOIN d ON f.path = d.path GROUP BY 1, 2
