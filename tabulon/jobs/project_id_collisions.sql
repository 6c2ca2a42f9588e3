-- Lower-cased project ids reached from two or more (country, year, folder) triples.
WITH cur AS (
    SELECT DISTINCT file_path FROM landed_files
    WHERE lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xls'
       OR lower(file_path) LIKE '%.xlsm' OR lower(file_path) LIKE '%.xlsb'
), p AS (
    SELECT string_split(file_path, '/') AS parts FROM cur
), ok AS (
    SELECT parts[2] AS country, parts[3] AS start_year, parts[4] AS project_name,
           parts[2] || '_' || parts[3] || '_' || parts[4] AS project_id
    FROM p WHERE len(parts) = 5 AND parts[1] = 'docs' AND NOT list_contains(parts, '')
)
SELECT lower(project_id) AS project_key,
       count(DISTINCT country || '/' || start_year || '/' || project_name) AS n_variants,
       list_sort(list(DISTINCT country || '/' || start_year || '/' || project_name)) AS variants,
       CASE WHEN count(DISTINCT project_id) < count(DISTINCT country || '/' || start_year || '/' || project_name)
            THEN 'exact' ELSE 'case' END AS kind
FROM ok
GROUP BY lower(project_id)
HAVING count(DISTINCT country || '/' || start_year || '/' || project_name) >= 2
