-- Files, empty files, bytes and time range per entity, and 'other' for the rest.
SELECT coalesce(nullif(regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1), ''), 'other')
         AS entity,
       count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files, sum(size_bytes)::BIGINT AS total_bytes,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM landing_files GROUP BY 1
