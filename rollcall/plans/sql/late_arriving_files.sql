-- Files written over a day after their stamp, or before it.
WITH d AS (SELECT regexp_extract(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$', 1) AS entity,
                  path, modified_at, size_bytes
           FROM landing_files WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[^/]*\.csv$')),
     s AS (SELECT d.*, try_strptime(regexp_extract(path, '^/landing/[a-z]+_([0-9]{8}_[0-9]{6})\.csv$', 1), '%Y%m%d_%H%M%S') AS st
           FROM d WHERE regexp_matches(path, '^/landing/(students|courses|enrollments|attendance)_[0-9]{8}_[0-9]{6}\.csv$'))
SELECT * FROM (SELECT path, entity, st::TIMESTAMPTZ AS stamp, modified_at,
                     CAST(trunc(date_diff('microsecond', st::TIMESTAMPTZ, modified_at) / 1000000) AS BIGINT) AS delay_seconds
              FROM s WHERE st IS NOT NULL)
WHERE delay_seconds > 86400 OR delay_seconds < 0
