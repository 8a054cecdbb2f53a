-- Nightly runs at 02:00 UTC over the landing folder, from an empty ledger on.
WITH RECURSIVE f AS (
    SELECT regexp_extract(path, '^/landing/([a-z]+)_', 1) AS entity, path, modified_at, size_bytes,
           CAST((epoch_us(modified_at) - 7200000000) // 86400000000 AS BIGINT) + 1 AS night
    FROM landing_files WHERE regexp_full_match(path, '/landing/(students|courses|enrollments|attendance)_[^/]*\.csv')),
nights AS (SELECT unnest(range(min(night), max(night) + 1)) AS n FROM f),
newest AS (SELECT n, entity, arg_max(path, (modified_at, path)) AS path, arg_max(size_bytes, (modified_at, path)) AS size, count(*) AS files
           FROM nights JOIN f ON night <= n GROUP BY 1, 2),
seen AS (SELECT n, list(path) AS paths, min(size) AS least, CAST(sum(files) AS BIGINT) AS files FROM newest GROUP BY 1),
run AS (
    SELECT min(n) - 1 AS n, '' AS outcome, CAST([] AS VARCHAR[]) AS ledger FROM nights
    UNION ALL
    SELECT s.n, o.outcome, CASE WHEN o.outcome = 'loaded' THEN list_concat(ledger, paths) ELSE ledger END
    FROM run JOIN seen s ON s.n = run.n + 1, LATERAL (SELECT CASE WHEN len(paths) < 4 THEN 'failed'
        WHEN list_has_any(ledger, paths) THEN 'skipped' WHEN least = 0 THEN 'failed' ELSE 'loaded' END AS outcome) o)
SELECT make_timestamp(n * 86400000000 + 7200000000) AS run_at, outcome, files AS seen_files, len(ledger) AS loaded_files,
       files - len(ledger) - len(list_filter(paths, lambda p: NOT list_contains(ledger, p))) AS lost_files
FROM run JOIN seen USING (n)
