-- Newest file of each entity by the stamp in its name.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at, size_bytes
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$')),
     s AS (SELECT d.*, try_strptime(regexp_extract(path, '^/landing/[a-z]+_([0-9]{8}_[0-9]{6})\.csv$', 1), '%Y%m%d_%H%M%S') AS st
           FROM d WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[0-9]{8}_[0-9]{6}\.csv$'))
SELECT entity, arg_max(path, (st, modified_at, path)) AS path, max(st)::TIMESTAMPTZ AS stamp,
       arg_max(modified_at, (st, modified_at, path)) AS modified_at
FROM s WHERE st IS NOT NULL GROUP BY 1
