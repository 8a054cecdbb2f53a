-- Entities delivered per export batch stamp, empty files and arrival spread.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at, size_bytes
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$')),
     s AS (SELECT *, regexp_extract(path, '^/landing/[a-z]+_([0-9]{8}_[0-9]{6})', 1) AS batch_stamp
           FROM d WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[0-9]{8}_[0-9]{6}')),
     b AS (SELECT batch_stamp, count(*) AS files, list_sort(list(DISTINCT entity)) AS entities,
                  count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
                  min(modified_at) AS first_arrival, max(modified_at) AS last_arrival
           FROM s GROUP BY 1)
SELECT batch_stamp, files, entities,
       list_sort(list_filter(['attendance', 'courses', 'enrollments', 'students'], lambda e: NOT list_contains(entities, e))) AS missing,
       empty_files, first_arrival, last_arrival,
       CAST(epoch(last_arrival) - epoch(first_arrival) AS BIGINT) AS spread_seconds,
       len(entities) = 4 AND empty_files = 0 AS complete
FROM b
