-- Per sheet with a header row: the column and header text of each field found in it.
WITH c AS (
    SELECT file_path, sheet_index, row_idx, col_idx, value,
           regexp_replace(lower(regexp_replace(value, '\([^()]*\)\s*$', '')), '[^\p{L}\p{N}]', '', 'g') AS w
    FROM sheet_cells
    WHERE row_idx < 20
      AND value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), vocab(word, field) AS (VALUES
    ('quantity', 'Quantity'), ('qty', 'Quantity'), ('nos', 'Quantity'), ('units', 'Quantity'),
    ('rate', 'UnitRate'), ('unitrate', 'UnitRate'), ('price', 'UnitRate'), ('unitprice', 'UnitRate'),
    ('cost', 'UnitRate'), ('unitcost', 'UnitRate'),
    ('itemno', 'ItemNumber'), ('itemnumber', 'ItemNumber'), ('slno', 'ItemNumber'), ('srno', 'ItemNumber'),
    ('item', 'ItemNumber'), ('code', 'ItemNumber'),
    ('description', 'Description'), ('desc', 'Description'), ('workdescription', 'Description'),
    ('itemdescription', 'Description'), ('particulars', 'Description'), ('details', 'Description'),
    ('unit', 'Unit'), ('uom', 'Unit'), ('unitofmeasure', 'Unit'), ('measure', 'Unit'),
    ('total', 'TotalCost'), ('totalcost', 'TotalCost'), ('totalamount', 'TotalCost'), ('totalprice', 'TotalCost'),
    ('discipline', 'Discipline'), ('trade', 'Discipline'), ('category', 'Discipline'), ('type', 'Discipline'),
    ('worktype', 'Discipline')
), r AS (
    SELECT file_path, sheet_index, row_idx,
           min(col_idx) FILTER (WHERE field = 'Quantity') AS q,
           min(col_idx) FILTER (WHERE field = 'UnitRate') AS ur,
           min(col_idx) FILTER (WHERE field = 'ItemNumber') AS it,
           min(col_idx) FILTER (WHERE field = 'Description') AS de,
           min(col_idx) FILTER (WHERE field = 'Unit') AS un,
           min(col_idx) FILTER (WHERE field = 'TotalCost') AS tc,
           min(col_idx) FILTER (WHERE field = 'Discipline') AS di,
           list_sort(list(col_idx) FILTER (WHERE w = 'amount')) AS am,
           list_sort(list(col_idx) FILTER (WHERE w = 'no')) AS nn
    FROM c LEFT JOIN vocab ON c.w = vocab.word
    WHERE vocab.word IS NOT NULL OR c.w IN ('amount', 'no')
    GROUP BY file_path, sheet_index, row_idx
), f AS (
    SELECT *, coalesce(tc, am[1]) AS tc2, coalesce(it, nn[1]) AS it2,
           CASE WHEN tc IS NOT NULL THEN am[1] ELSE am[2] END AS left_am,
           CASE WHEN it IS NOT NULL THEN nn[1] ELSE nn[2] END AS left_no
    FROM r
), g AS (
    SELECT file_path, sheet_index, row_idx,
           coalesce(q, CASE WHEN left_am IS NULL THEN left_no WHEN left_no IS NULL THEN left_am
                            ELSE least(left_am, left_no) END) AS q, ur, it2 AS it, de, un, tc2 AS tc, di
    FROM f
), n AS (
    SELECT *, (q IS NOT NULL)::INT + (ur IS NOT NULL)::INT + (it IS NOT NULL)::INT + (de IS NOT NULL)::INT
              + (un IS NOT NULL)::INT + (tc IS NOT NULL)::INT + (di IS NOT NULL)::INT AS n_fields
    FROM g
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path, sheet_index ORDER BY n_fields DESC, row_idx) AS rn
        FROM n WHERE n_fields >= 2
    ) WHERE rn = 1
)
, roles AS (
    SELECT file_path, sheet_index, row_idx, unnest([
        {'field': 'Quantity', 'col': q}, {'field': 'UnitRate', 'col': ur}, {'field': 'ItemNumber', 'col': it},
        {'field': 'Description', 'col': de}, {'field': 'Unit', 'col': un}, {'field': 'TotalCost', 'col': tc},
        {'field': 'Discipline', 'col': di}]) AS e
    FROM best
)
SELECT r.file_path, r.sheet_index, r.e.field AS field, r.e.col AS col_idx, s.value AS header
FROM roles r JOIN sheet_cells s
  ON s.file_path = r.file_path AND s.sheet_index = r.sheet_index AND s.row_idx = r.row_idx AND s.col_idx = r.e.col
WHERE r.e.col IS NOT NULL
  AND r.file_path || chr(31) || r.sheet_index IN (SELECT file_path || chr(31) || sheet_index FROM workbook_sheets WHERE sheet_index IS NOT NULL)
