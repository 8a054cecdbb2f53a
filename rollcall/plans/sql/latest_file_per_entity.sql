-- Newest file of each entity by write time.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at, size_bytes
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$'))
SELECT entity, arg_max(path, (modified_at, path)) AS path, max(modified_at) AS modified_at,
       arg_max(size_bytes, (modified_at, path)) AS size_bytes
FROM d GROUP BY 1
