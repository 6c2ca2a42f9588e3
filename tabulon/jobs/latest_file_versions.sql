-- The current event of each path: greatest modified_at, then landed_at, then content_hash.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_path
                              ORDER BY modified_at DESC, landed_at DESC, content_hash DESC, length DESC) AS rn,
           count(*) OVER (PARTITION BY file_path) AS n_events
    FROM landed_files
), versions AS (
    SELECT file_path, count(DISTINCT content_hash) AS n_versions FROM landed_files GROUP BY file_path
)
SELECT r.file_path, r.modified_at, r.landed_at, r.length, r.content_hash, r.n_events, v.n_versions
FROM ranked r JOIN versions v USING (file_path)
WHERE r.rn = 1
