-- Cell counts, extent and numeric share of each decoded sheet (missing-value markers not counted).
WITH c AS (
    SELECT * FROM sheet_cells
    WHERE value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), s AS (
    SELECT file_path, sheet_index, count(*) AS n_cells, count(DISTINCT row_idx) AS n_rows_used,
           min(row_idx) AS first_row, max(row_idx) AS last_row, max(col_idx) AS max_col,
           count(*) FILTER (WHERE regexp_matches(
               regexp_replace(value, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000},]', '', 'g'),
               '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS n_numeric
    FROM c GROUP BY file_path, sheet_index
)
SELECT w.file_path, w.sheet_index, w.sheet_name, coalesce(s.n_cells, 0) AS n_cells,
       coalesce(s.n_rows_used, 0) AS n_rows_used, s.first_row, s.last_row, s.max_col,
       coalesce(s.n_numeric, 0) AS n_numeric, coalesce(s.n_cells, 0) = 0 AS is_empty
FROM workbook_sheets w LEFT JOIN s USING (file_path, sheet_index)
WHERE w.sheet_index IS NOT NULL
