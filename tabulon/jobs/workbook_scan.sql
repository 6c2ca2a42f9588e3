-- File events whose name ends with a spreadsheet extension, ignoring case; replays stay.
SELECT file_path, modified_at, landed_at, length, content_hash
FROM landed_files
WHERE lower(file_path) LIKE '%.xlsx' OR lower(file_path) LIKE '%.xls'
   OR lower(file_path) LIKE '%.xlsm' OR lower(file_path) LIKE '%.xlsb'
