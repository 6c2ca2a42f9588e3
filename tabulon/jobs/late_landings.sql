-- Distinct events that landed after a newer version of the same path had already landed.
WITH ev AS (SELECT DISTINCT file_path, modified_at, landed_at, content_hash FROM landed_files)
SELECT e.file_path, e.modified_at, e.landed_at, e.content_hash,
       (SELECT max(o.modified_at) FROM landed_files o
        WHERE o.file_path = e.file_path AND o.landed_at < e.landed_at) AS newer_modified_at,
       CAST(floor((epoch_us(e.landed_at) - epoch_us(e.modified_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM ev e
WHERE EXISTS (SELECT 1 FROM landed_files o
              WHERE o.file_path = e.file_path AND o.modified_at > e.modified_at AND o.landed_at < e.landed_at)
