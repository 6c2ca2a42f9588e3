-- docs/country/start_year/project_name/file_name of each current workbook path; others are bad_path.
WITH cur AS (
    SELECT DISTINCT file_path FROM landed_files
    WHERE lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xls'
       OR lower(file_path) LIKE '%.xlsm' OR lower(file_path) LIKE '%.xlsb'
), p AS (
    SELECT file_path, string_split(file_path, '/') AS parts FROM cur
), v AS (
    SELECT *, (len(parts) = 5 AND parts[1] = 'docs' AND NOT list_contains(parts, '')) AS ok FROM p
)
SELECT file_path,
       CASE WHEN ok THEN parts[2] END AS country,
       CASE WHEN ok THEN parts[3] END AS start_year,
       CASE WHEN ok THEN parts[4] END AS project_name,
       CASE WHEN ok THEN parts[5] END AS file_name,
       CASE WHEN ok THEN parts[2] || '_' || parts[3] || '_' || parts[4] END AS project_id,
       CASE WHEN ok THEN 'ok' ELSE 'bad_path' END AS status
FROM v
