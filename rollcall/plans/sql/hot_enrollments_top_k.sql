-- The twenty enrollments with most raw attendance rows and their share.
WITH c AS (SELECT enrollment_id, count(*) AS rows FROM attendance GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, enrollment_id NULLS LAST) AS INTEGER) AS rank, enrollment_id, rows,
       rows / (SELECT count(*) FROM attendance) AS share
FROM c ORDER BY rows DESC, enrollment_id NULLS LAST LIMIT 20
