-- Students that each two courses share.
WITH t AS (SELECT DISTINCT student_id, course_id FROM enrollments WHERE student_id IS NOT NULL AND course_id IS NOT NULL),
     s AS (SELECT course_id, count(*) AS students FROM t GROUP BY 1)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students,
       count(*) / least(any_value(sa.students), any_value(sb.students)) AS overlap
FROM t a JOIN t b ON a.student_id = b.student_id AND a.course_id < b.course_id
JOIN s sa ON sa.course_id = a.course_id JOIN s sb ON sb.course_id = b.course_id GROUP BY 1, 2
