"""The model is asked once about each sheet; reruns read its stored replies."""

import json
import os
from decimal import Decimal

from builders import CELLS, SHEETS, grid_cells, layout_reply
from pyspark.sql import functions as F

from tabulon.plans.model_replies import ask, enriched_projects, layout_requests, model_layouts, project_requests


def client(calls, down=()):
    """A made-up model that notes each call as a file, finds a table where 'Qty' stands, answers a cell 'Notes' in
    prose and cannot be reached for the sheets in ``down``."""
    good = layout_reply("", 0, 1, {"Qty": "Quantity", "Rate": "UnitRate"}, "Works")[2]

    class Client:
        def chat(self, messages, model, temperature, metadata=None):
            import os
            import uuid

            assert temperature == 0.1 and len(messages) == 2
            text = messages[1]["content"]
            name = text.split("\n")[0].removeprefix("Sheet: ")
            open(os.path.join(calls, f"{name}-{uuid.uuid4().hex}"), "w").close()
            if any(name.startswith(d) for d in down):
                raise TimeoutError("timed out")
            return {"content": "No table here." if "\tNotes" in text else good, "finish_reason": "stop", "prompt_tokens": 9,
                    "completion_tokens": 3, "total_tokens": 12, "model": model}

    return Client


def test_replies_are_stored_and_reused(spark, tmp_path):
    bill = [["Bill"], ["Qty", "Rate"], ["1", "2"]]
    sheets = [("a.xlsx", 0, "Bill"), ("a.xlsx", 1, "Notes"), ("a.xlsx", 2, "Empty"), ("b.xlsx", 0, "Bill"), ("b.xlsx", 1, "Down"), ("c.xlsx", None, None)]
    grids = {"Bill": bill, "Notes": [["Notes"]], "Down": [["x"]], "Empty": []}
    table = spark.createDataFrame([(p, i, n, None, None, None) for p, i, n in sheets], SHEETS)
    cells = lambda grids: spark.createDataFrame([c for p, i, n in sheets if n for c in grid_cells(p, i, n, grids[n])], CELLS)
    ledger, calls = str(tmp_path / "ledger"), tmp_path / "calls"
    calls.mkdir()

    def run(grids, down=()):
        before = set(os.listdir(calls))
        requests = layout_requests(table, cells(grids))
        answers = ask(requests, ledger, client(str(calls), down), "m", 0.1, metadata=F.col("file_path"), n_tasks=2)
        found = {(r.file_path, r.sheet_index): r for r in model_layouts(answers, table).collect()}
        return found, sorted(name.split(" ")[0] for name in set(os.listdir(calls)) - before)

    found, asked = run(grids, ["Down"])
    assert asked == ["Bill", "Bill", "Down", "Notes"]
    assert {key: r.status for key, r in found.items()} == {("a.xlsx", 0): "ok", ("a.xlsx", 1): "malformed", ("b.xlsx", 0): "ok", ("b.xlsx", 1): "model_error"}
    assert [(m.header, m.field) for m in found["b.xlsx", 0].mapping] == [("Qty", "Quantity"), ("Rate", "UnitRate")]
    failed = found["b.xlsx", 1]
    assert (failed.table_found, failed.section_name, failed.confidence, failed.cost) == (False, "Down", None, None)

    # Only the failed call is made again; then only that about a sheet whose rows changed.
    again, asked = run(grids)
    assert asked == ["Down"] and again["b.xlsx", 1].status == "ok" and again["a.xlsx", 0] == found["a.xlsx", 0]
    changed, asked = run({**grids, "Notes": [["Qty"]]})
    assert asked == ["Notes"] and changed["a.xlsx", 1].status == "ok" and len(changed) == 4
    assert run({**grids, "Notes": [["Qty"]]}) == (changed, [])
    usage = spark.read.parquet(ledger)
    assert usage.count() == 6 and usage.where("finish_reason = 'stop' and total_tokens = 12 and model = 'm'").count() == 5


def test_projects_with_and_without_replies(spark):
    """Made-up replies: one good, one with a cost that no target column holds, one in prose, one failed."""
    rows = [(f"{p}.xlsx", p, p.upper(), "", "", None) for p in "abcd"]
    projects = spark.createDataFrame(rows, "file_path string, project_id string, project_name string, project_description string, project_category string, total_cost decimal(18,2)")
    say = lambda cost: json.dumps({"project_name": "N", "project_description": "A bridge.", "total_cost": cost, "project_category": None})
    answers = spark.createDataFrame([("a.xlsx", say(10.005), 1), ("b.xlsx", say(1e30), 1), ("c.xlsx", "A bridge", 1), ("d.xlsx", None, 1)], "file_path string, content string, created long")
    found = {r.project_id: (r.project_name, r.project_description, r.project_category, r.total_cost) for r in enriched_projects(projects, answers).collect()}
    assert found == {"a": ("A", "A bridge.", None, Decimal("10.01")), "b": ("B", "A bridge.", None, None), "c": ("C", "", "", None), "d": ("D", "", "", None)}


def test_projects_are_asked_about_by_their_first_sheet(spark):
    sheets = spark.createDataFrame([(p, i, n, None, None, None) for p, i, n in [("a", 2, "Later"), ("a", 1, "First"), ("b", 0, "Empty"), ("b", 1, "Full"), ("c", None, None)]], SHEETS)
    cells = spark.createDataFrame(grid_cells("a", 1, "First", [[str(i)] for i in range(20)]) + grid_cells("a", 2, "Later", [["x"]]) + grid_cells("b", 1, "Full", [["x"]]), CELLS)
    projects = spark.createDataFrame([(p, f"{p}.xlsx") for p in "abc"], "file_path string, file_name string")
    (found,) = project_requests(projects, sheets, cells).collect()
    text = found.messages[1].content
    assert found.file_path == "a" and text.startswith("File: a.xlsx\nSheet: First\n") and text.endswith("\n14\t14")
