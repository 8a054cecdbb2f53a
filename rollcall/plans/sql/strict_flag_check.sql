-- Raw flag values other than 0 and 1, null included.
SELECT is_present, count(*) AS rows FROM attendance WHERE is_present IS NULL OR is_present NOT IN (0, 1) GROUP BY 1
