"""Projection of item columns by exact header name: every row below the header, blank ones
included, untrimmed values, and the file stem as project id."""

from builders import T0, grid_cells, layout_reply, tables
from tabulon import jobs

PATH = "docs/Qatar/2024/Lusail/bill.xls.xlsx"
GRID = [
    ["BILL NO.1 - SITE WORKS"],
    ["Item", " Description", "Qty", "Qty", "Unit", "Rate"],
    ["A", "Clear site ", " 10 ", "11", "m2", "nan"],
    [],
    [None, "Heading only"],
    ["B", "   ", "3", None, "nr", "2"],
    [None, None, None, None, None, None, "note"],
]
# "Description" is written with a leading space in the sheet, so the exact match fails;
# "Qty" appears twice in the header row and the leftmost column is used.
MAPPING = {"Item": "ItemNumber", "Description": "Description", "Qty": "Quantity", "Unit": "Unit",
           "Rate": "UnitRate"}


def test_by_name_rows(spark, tmp_tables):
    cells = [c for c in grid_cells(PATH, 0, "Bill 1", GRID) if c[5] != "nan"]  # decoded: nan is missing
    reply = layout_reply(PATH, 0, 1, MAPPING)
    root = tmp_tables(**tables(spark, cells, [(PATH, 0, "Bill 1", 7, 7, None)], [reply],
                               [(PATH, T0, T0, 100, "h1")]))
    rows = sorted(jobs.item_extract_by_name(spark, root).collect(), key=lambda r: r.row_idx)
    got = [(r.row_idx, r.item_number, r.description, r.quantity, r.unit, r.unit_rate, r.total_cost) for r in rows]
    assert got == [
        (2, "A", None, " 10 ", "m2", None, None),
        (3, None, None, None, None, None, None),
        (4, None, None, None, None, None, None),
        (5, "B", None, "3", "nr", "2", None),
        (6, None, None, None, None, None, None),
    ]
    assert {(r.project_id, r.sheet_name) for r in rows} == {("bill", "Bill 1")}


def test_repeated_field_takes_greatest_ord(spark, tmp_tables):
    grid = [["No", "Desc", "Quantity", "Qty", "Rate"], ["1", "x", "5", "6", "7"]]
    # Two entries map Quantity; the second (greater ord) names the fourth column.
    mapping = {"No": "ItemNumber", "Desc": "Description", "Quantity": "Quantity", "Qty": "Quantity",
               "Rate": "UnitRate"}
    path = "docs/Oman/2023/Muscat/roads.XLSX"
    root = tmp_tables(**tables(spark, grid_cells(path, 2, "S", grid), [(path, 2, "S", 2, 5, None)],
                               [layout_reply(path, 2, 0, mapping)], [(path, T0, T0, 10, "h")]))
    [row] = jobs.item_extract_by_name(spark, root).collect()
    assert (row.row_idx, row.project_id, row.item_number, row.description, row.quantity, row.unit_rate) == \
        (1, "roads.XLSX", "1", "x", "6", "7")
