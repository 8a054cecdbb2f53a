-- Paths named by the landing listing or the ledger, and where each appears.
WITH led AS (SELECT regexp_replace(filename, '^file:', '') AS path, count(*) AS ledger_rows FROM processed_files GROUP BY 1),
     land AS (SELECT DISTINCT path FROM landing_files)
SELECT coalesce(land.path, led.path) AS path, land.path IS NOT NULL AS in_landing, led.path IS NOT NULL AS in_ledger,
       coalesce(led.ledger_rows, 0) AS ledger_rows
FROM land FULL OUTER JOIN led ON land.path = led.path
