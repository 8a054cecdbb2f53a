-- Snapshot files of the four entities directly in the landing folder.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at, size_bytes
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$'))
SELECT * FROM d
