"""Rule-based header detection and header resolution cases."""

from builders import CELLS, grid_cells
from tabulon.operators.extract import header_resolve
from tabulon.operators.layout import column_roles, header_detect


def _sheets(spark, grids):
    cells = [c for i, g in enumerate(grids) for c in grid_cells("f", i, f"S{i}", g)]
    sheets = spark.createDataFrame([("f", i, f"S{i}", 0, 0, None) for i in range(len(grids))],
                                   "file_path string, sheet_index int, sheet_name string, n_rows int, n_cols int, error string")
    return sheets, spark.createDataFrame(cells, CELLS)


def test_header_row_and_roles(spark):
    grids = [
        [["Cover"], ["Project:", "X"], ["No", "Particulars", "Q'ty", "Unit ", "Rate (QAR)", "Amount (QAR)"]],
        [["Total"]],
        [["amount", "amount", "no", "Rate"]],
    ]
    sheets, cells = _sheets(spark, grids)
    found = {r.sheet_index: (r.header_row, r.n_fields) for r in header_detect(sheets, cells).collect()}
    assert found == {0: (2, 6), 1: (None, 0), 2: (0, 4)}
    roles = {(r.sheet_index, r.field): r.col_idx for r in column_roles(sheets, cells).collect()}
    assert roles[(0, "ItemNumber")] == 0 and roles[(0, "TotalCost")] == 5 and roles[(0, "Quantity")] == 2
    assert roles[(2, "TotalCost")] == 0 and roles[(2, "ItemNumber")] == 2 and roles[(2, "Quantity")] == 1


def _resolve(spark, header_cells, mapping):
    cells = spark.createDataFrame([("f", 0, "S", 0, c, v) for c, v in enumerate(header_cells)], CELLS)
    layouts = spark.createDataFrame(
        [("f", 0, 0, [(i, h, f) for i, (h, f) in enumerate(mapping)])],
        "file_path string, sheet_index int, header_row int, mapping array<struct<ord:int,header:string,field:string>>")
    return {r.field: r.col_idx for r in header_resolve(layouts, cells).collect()}


def test_resolution_cases(spark):
    assert _resolve(spark, ["qty", "Qty"], [("Qty", "Quantity")]) == {"Quantity": 1}
    assert _resolve(spark, ["Q.T.Y", "qty"], [("Qty", "Quantity")]) == {"Quantity": 0}
    assert _resolve(spark, ["Rate", "Price"], [("Price", "UnitRate"), ("Rate", "UnitRate")]) == {"UnitRate": 0}
    assert _resolve(spark, ["%", "No"], [("#", "ItemNumber")]) == {"ItemNumber": 0}
    assert _resolve(spark, ["Qty"], [("Qty", "Quantity"), ("Rate", "UnitRate")]) == {"Quantity": 0}
