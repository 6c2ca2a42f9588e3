-- Content hashes current under two or more workbook paths.
WITH wb AS (
    SELECT * FROM landed_files
    WHERE lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xls'
       OR lower(file_path) LIKE '%.xlsm' OR lower(file_path) LIKE '%.xlsb'
), cur AS (
    SELECT file_path, content_hash,
           row_number() OVER (PARTITION BY file_path
                              ORDER BY modified_at DESC, landed_at DESC, content_hash DESC, length DESC) AS rn
    FROM wb
)
SELECT content_hash, count(DISTINCT file_path) AS n_paths, list_sort(list(DISTINCT file_path)) AS paths
FROM cur WHERE rn = 1
GROUP BY content_hash
HAVING count(DISTINCT file_path) >= 2
