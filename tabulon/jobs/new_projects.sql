-- Projects of valid current workbook paths not yet stored, each with its first file.
WITH wb AS (
    SELECT * FROM landed_files
    WHERE lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xls'
       OR lower(file_path) LIKE '%.xlsm' OR lower(file_path) LIKE '%.xlsb'
), cur AS (
    SELECT file_path, max(modified_at) AS modified_at, string_split(file_path, '/') AS parts
    FROM wb GROUP BY file_path
), ok AS (
    SELECT file_path, modified_at, parts[2] AS country, parts[3] AS start_year, parts[4] AS project_name,
           parts[5] AS file_name, parts[2] || '_' || parts[3] || '_' || parts[4] AS project_id
    FROM cur WHERE len(parts) = 5 AND parts[1] = 'docs' AND NOT list_contains(parts, '')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY modified_at, file_path) AS rn
    FROM ok WHERE project_id NOT IN (SELECT project_id FROM stored_projects)
)
SELECT project_id, file_path, country, start_year, project_name, file_name FROM ranked WHERE rn = 1
