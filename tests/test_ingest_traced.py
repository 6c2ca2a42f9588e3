"""The hand-traced bill sheet: header resolution, body numbering, heading merge, cost gate and
defaults, end to end through the model-layout ingest."""

from decimal import Decimal

from builders import T0, grid_cells, layout_reply, tables
from tabulon.plans.ingest import IngestRun

PATH = "docs/Qatar/2024/Lusail-water/report_q1.xlsx"
GRID = [
    ["BILL NO.2 - ROAD E19 WORKS"],
    [],
    ["Item", "Description", "Qty.", "Unit", "Rate", "Amount"],
    [None, "EARTHWORKS"],
    [None, "Excavate to reduce levels"],
    ["A", "not exceeding 2 m", "10", "m3", "12.5", "125"],
    [],
    ["B", "exceeding 2 m", "1,200", "m3", "15", "18,000.00"],
    ["C", None, "1", "nr", "5", "5"],
    ["D", "in rock", "3", "m3", "Included", "Included"],
    [None, "Carried to collection", None, None, None, "18130"],
    ["1.1", "Kerbs", "40", "m", "2", "80"],
    ["E", "straight", "4", "m", "0", "0"],
    ["F", "omit curved", "-2", "N/A", "7.5", "-15"],
    [None, "End of bill"],
]
MAPPING = {"Item": "ItemNumber", "Description": "Description", "Qty.": "Quantity", "Unit": "Unit",
           "Rate": "UnitRate", "Amount": "TotalCost"}


def _run(spark, tmp_tables, **kw):
    cells = [c for c in grid_cells(PATH, 0, "Bill 2", GRID) if c[5] != "N/A"]  # decoded: N/A is missing
    root = tmp_tables(**tables(
        spark, cells, [(PATH, 0, "Bill 2", 15, 6, None)],
        [layout_reply(PATH, 0, 2, MAPPING, section_name="ROAD E19 WORKS_Bill 2", fenced=True)],
        [(PATH, T0, T0, 100, "h1")]))
    return IngestRun(spark, root, **kw)


def test_traced_items(spark, tmp_tables):
    import datetime as dt
    run = _run(spark, tmp_tables, run_ts=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    rows = sorted(run.item_rows.collect(), key=lambda r: r.source_row)
    got = [(r.source_row, r.item_number, r.description, r.quantity, r.unit, r.unit_rate, r.total_cost) for r in rows]
    assert got == [
        (3, "A", "EARTHWORKS Excavate to reduce levels not exceeding 2 m", Decimal("10.0000"), "m3", Decimal("12.50"), Decimal("125.00")),
        (4, "B", "EARTHWORKS Excavate to reduce levels exceeding 2 m", Decimal("0.0000"), "m3", Decimal("15.00"), Decimal("18000.00")),
        (9, "E", "Carried to collection Kerbs straight", Decimal("4.0000"), "m", Decimal("0.00"), Decimal("0.00")),
        (10, "F", "Carried to collection Kerbs omit curved", Decimal("-2.0000"), "", Decimal("7.50"), Decimal("-15.00")),
    ]
    assert {r.project_id for r in rows} == {"Qatar_2024_Lusail-water"}
    report = run.sheet_report().collect()
    assert [(r.reason, r.records_processed, r.records_loaded) for r in report] == [("ok", 5, 4)]
    sections = run.section_rows.collect()
    assert [(s.section_name, s.cost) for s in sections] == [("ROAD E19 WORKS_Bill 2", Decimal("0.00"))]
    counts = run.reject_counts().collect()[0]
    assert (counts.n_merged, counts.n_invalid_total, counts.n_loaded) == (5, 1, 4)
    assert counts.n_merged == (counts.n_missing_total + counts.n_invalid_total + counts.n_missing_id
                               + counts.n_schema + counts.n_orphan + counts.n_loaded)


def test_rule_layout_finds_same_items(spark, tmp_tables):
    run = _run(spark, tmp_tables, layouts="rules")
    rows = sorted(run.normalized.collect(), key=lambda r: r.source_row)
    assert [r.item_number for r in rows] == ["A", "B", "E", "F"]
    assert rows[0].description == "EARTHWORKS Excavate to reduce levels not exceeding 2 m"


def test_items_start_from_written_rows(spark, tmp_tables):
    """Steps after the extraction read its written rows, however many of them a report needs, not the cells."""
    run = _run(spark, tmp_tables, run_ts=T0)
    for rows in (run.merged, run.rejects, run.sheet_report(), run.item_rows):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "collect_list(struct(col_idx" not in plan and "col_description" not in plan
    assert any("/extracted/" in path for path in run.merged.inputFiles())


def test_no_table_is_sent_whole_to_every_task(spark, tmp_tables):
    """Tables of files, sheets and projects grow with the input, however small their files are."""
    run = _run(spark, tmp_tables, run_ts=T0)
    for rows in (run.project_rows, run.section_rows, run.item_rows, run.rejects, run.sheet_report(), run.file_report(), run.reject_counts()):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
