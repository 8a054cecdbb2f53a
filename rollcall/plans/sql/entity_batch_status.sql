-- Newest file of every entity and whether it is new, seen or missing.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at, size_bytes
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$')),
     l AS (SELECT entity, arg_max(path, (modified_at, path)) AS path, arg_max(size_bytes, (modified_at, path)) AS size_bytes
           FROM d GROUP BY 1),
     e AS (SELECT * FROM (VALUES ('students'), ('courses'), ('enrollments'), ('attendance')) v(entity))
SELECT e.entity, l.path,
       CASE WHEN l.path IS NULL THEN 'missing' WHEN l.path IN (SELECT filename FROM processed_files) THEN 'seen' ELSE 'new' END AS status,
       CASE WHEN l.path IS NOT NULL THEN l.size_bytes = 0 END AS empty
FROM e LEFT JOIN l ON e.entity = l.entity
