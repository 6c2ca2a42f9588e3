-- Upload batches fail when more than 20% of their documents fail; a run is ok when all batches are.
WITH b AS (
    SELECT run_id, batch_id, count(*) AS n_docs, count(*) FILTER (WHERE NOT succeeded) AS n_failed
    FROM upload_results GROUP BY run_id, batch_id
)
SELECT run_id, batch_id, n_docs, n_failed, n_failed * 5 <= n_docs AS batch_ok,
       bool_and(n_failed * 5 <= n_docs) OVER (PARTITION BY run_id) AS run_ok
FROM b
