"""Subtotals against hand-written sheets."""

import os
from decimal import Decimal

from tabulon import jobs
from tabulon.operators.subtotals import subtotal_check

BODY = "file_path string, sheet_index int, row_idx int, project_id string, description string, item_number string, total_cost string"


def test_pages_and_running_totals(spark):
    rows = {
        0: [("A", "10.00"), ("1", "5,000.50"), (None, "5,010.5"), ("B", "1"), ("C", "n/a"), ("", "1.01"), (None, "5011.50"), (None, "7"), ("D", "2"), ("E", "-2"), (None, "0")],
        1: [(None, "3"), ("A", "3"), (None, "1e40"), (None, None)],
        2: [("A", "1"), (None, "1")],  # no column of item numbers
    }
    body = [("f", s, 5 + i, "p", None if n is None else "d", n, t) for s, lines in rows.items() for i, (n, t) in enumerate(lines)]
    body += [("g", 0, 1, None, "d", None, "1")]  # a workbook without a project
    columns = [("f", 0, "ItemNumber"), ("f", 1, "ItemNumber"), ("f", 2, "TotalCost"), ("g", 0, "ItemNumber")]
    found = subtotal_check(spark.createDataFrame(body, BODY).repartition(3), spark.createDataFrame(columns, "file_path string, sheet_index int, field string"))
    d = Decimal
    assert sorted((r.sheet_index, r.row_idx - 5, r.stated, r.page_sum, r.running_sum, r.agrees) for r in found.where("stated is not null").collect()) == [
        (0, 2, d("5010.50"), d("5010.50"), d("5010.50"), "page"),
        (0, 5, d("1.01"), d("1.00"), d("5011.50"), "page"),
        (0, 6, d("5011.50"), d("0.00"), d("5011.50"), "running"),
        (0, 7, d("7.00"), d("0.00"), d("5011.50"), "none"),
        (0, 10, d("0.00"), d("0.00"), d("5011.50"), "page"),
        (1, 0, d("3.00"), d("0.00"), d("0.00"), "none"),
    ]
    (large,) = found.where("stated is null").collect()
    assert (large.sheet_index, large.row_idx, large.agrees) == (1, 7, "none")


def test_same_as_plain_sums(spark, data_dir):
    """Row by row over the body rows of the small tables."""
    from tabulon.plans.ingest import IngestRun

    root = os.path.join(data_dir, "sf0.001")
    run = IngestRun(spark, root)
    numbered = {(r.file_path, r.sheet_index) for r in run.resolved.where("field = 'ItemNumber'").collect()}
    expected, sums = {}, {}
    for r in run.body.where("project_id is not null").orderBy("file_path", "sheet_index", "row_idx").collect():
        key = (r.file_path, r.sheet_index)
        text = (r.total_cost or "").replace(",", "").replace("_", "?")  # only Python reads 1_000 as a number
        try:
            value = round(Decimal(text.strip()), 2)
        except ArithmeticError:
            continue
        if key not in numbered or not value.is_finite():
            continue
        page, running = sums.get(key, (Decimal(0), Decimal(0)))
        if r.item_number:
            sums[key] = page + value, running + value
        else:
            near = lambda x: abs(value - x) <= Decimal("0.01")
            expected[*key, r.row_idx] = (value, page, running, "page" if near(page) else "running" if near(running) else "none")
            sums[key] = Decimal(0), running
    found = {(r.file_path, r.sheet_index, r.row_idx): (r.stated, r.page_sum, r.running_sum, r.agrees) for r in jobs.subtotal_check(spark, root).collect()}
    assert found == expected
    assert found
