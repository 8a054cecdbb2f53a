-- Weekly percentages of weeks 1 to 16 side by side.
WITH a AS (SELECT DISTINCT attendance_id, enrollment_id, week_id, semester_id, is_present FROM attendance),
     e AS (SELECT DISTINCT enrollment_id, student_id, course_id FROM enrollments),
     c AS (SELECT DISTINCT course_id, course_name FROM courses),
     j AS (SELECT coalesce(a.semester_id, 0) AS semester_id, coalesce(a.week_id, 0) AS week_id,
                  c.course_name, c.course_id, e.student_id, a.enrollment_id,
                  coalesce(a.is_present <> 0, true) AS present
           FROM a JOIN e ON a.enrollment_id = e.enrollment_id JOIN c ON e.course_id = c.course_id
           WHERE c.course_name IS NOT NULL),
     r AS (SELECT semester_id, week_id, course_name, round_even(CAST(100 * count(*) FILTER (WHERE present) AS DOUBLE) / count(*) * 100, 0) / 100 AS attendance_pct FROM j GROUP BY 1, 2, 3)
SELECT semester_id, course_name,
       max(attendance_pct) FILTER (WHERE week_id = 1) AS w1,
       max(attendance_pct) FILTER (WHERE week_id = 2) AS w2,
       max(attendance_pct) FILTER (WHERE week_id = 3) AS w3,
       max(attendance_pct) FILTER (WHERE week_id = 4) AS w4,
       max(attendance_pct) FILTER (WHERE week_id = 5) AS w5,
       max(attendance_pct) FILTER (WHERE week_id = 6) AS w6,
       max(attendance_pct) FILTER (WHERE week_id = 7) AS w7,
       max(attendance_pct) FILTER (WHERE week_id = 8) AS w8,
       max(attendance_pct) FILTER (WHERE week_id = 9) AS w9,
       max(attendance_pct) FILTER (WHERE week_id = 10) AS w10,
       max(attendance_pct) FILTER (WHERE week_id = 11) AS w11,
       max(attendance_pct) FILTER (WHERE week_id = 12) AS w12,
       max(attendance_pct) FILTER (WHERE week_id = 13) AS w13,
       max(attendance_pct) FILTER (WHERE week_id = 14) AS w14,
       max(attendance_pct) FILTER (WHERE week_id = 15) AS w15,
       max(attendance_pct) FILTER (WHERE week_id = 16) AS w16
FROM r GROUP BY 1, 2
