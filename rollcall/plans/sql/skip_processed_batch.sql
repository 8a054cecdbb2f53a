-- Run or skip: skip when any chosen file is already in the ledger.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$')),
     l AS (SELECT entity, arg_max(path, (modified_at, path)) AS path FROM d GROUP BY 1)
SELECT CASE WHEN count(*) FILTER (WHERE path IN (SELECT filename FROM processed_files)) >= 1 THEN 'skip' ELSE 'run' END AS decision,
       CAST(count(*) FILTER (WHERE path IN (SELECT filename FROM processed_files)) AS INTEGER) AS chosen_in_ledger
FROM l
