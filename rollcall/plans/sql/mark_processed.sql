-- The ledger after recording the chosen batch.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$')),
     l AS (SELECT entity, arg_max(path, (modified_at, path)) AS path FROM d GROUP BY 1)
SELECT filename FROM processed_files
UNION ALL SELECT DISTINCT path FROM l WHERE path NOT IN (SELECT filename FROM processed_files)
