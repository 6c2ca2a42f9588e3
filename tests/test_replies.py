"""Model reply parsing: fences, strict JSON, retries, missing keys and defaults."""

import json

from builders import REPLIES
from tabulon.operators.replies import layout_reply_parse, model_usage_summary, project_reply_parse

SHEETS = "file_path string, sheet_index int, sheet_name string, n_rows int, n_cols int, error string"


def _reply(i, content, created=1, error=None, finish="stop"):
    return ("f", i, content, finish, 1, 1, 2, "m", created, error)


def test_layout_statuses(spark):
    good = json.dumps({"boq_table_found": True, "table_analysis": {"header_row": 3, "column_mapping": {
        "Qty": "Quantity", "Rate": "UnitRate", "Amount": "TotalCost"}, "confidence": "high"}})
    rows = [
        _reply(0, good),
        _reply(1, "```json\n" + good + "\n```"),
        _reply(2, "Here is the layout: " + good),
        _reply(3, good.replace('"', "'")),
        _reply(4, good[:40], finish="length"),
        _reply(5, json.dumps({"table_analysis": None})),
        _reply(6, json.dumps({"boq_table_found": True, "table_analysis": None})),
        _reply(7, None, error="timeout"),
        _reply(8, "```json\n" + good),
        _reply(9, good + "\n```\nThanks"),
        _reply(10, None, created=5, error="retry failed"), _reply(10, good, created=2),
    ]
    sheets = spark.createDataFrame([("f", i, f"S{i}", 1, 1, None) for i in range(11)], SHEETS)
    out = {r.sheet_index: r for r in layout_reply_parse(spark.createDataFrame(rows, REPLIES), sheets).collect()}
    status = {i: r.status for i, r in out.items()}
    assert status == {0: "ok", 1: "ok", 2: "malformed", 3: "malformed", 4: "malformed", 5: "no_table",
                      6: "null_analysis", 7: "model_error", 8: "ok", 9: "malformed", 10: "ok"}
    assert [(m.ord, m.header, m.field) for m in out[0].mapping] == [(0, "Qty", "Quantity"), (1, "Rate", "UnitRate"),
                                                                     (2, "Amount", "TotalCost")]
    assert out[0].header_row == 3 and out[0].section_name == "S0"
    assert out[6].mapping is None and out[6].table_found


def test_project_replies(spark):
    schema = "file_path string, content string, finish_reason string, model string, created bigint, error string"
    rows = [
        ("docs/a/b/c/x.xlsx", json.dumps({"project_name": "", "project_description": " ", "total_cost": 5}), "stop", "m", 1, None),
        ("docs/a/b/c/y.xls", json.dumps({"project_name": "P"}), "stop", "m", 1, None),
        ("docs/a/b/c/z.xlsx", None, None, "m", 1, "boom"),
    ]
    out = {r.file_path: r for r in project_reply_parse(spark.createDataFrame(rows, schema)).collect()}
    x = out["docs/a/b/c/x.xlsx"]
    assert (x.status, x.project_name, x.project_description, x.total_cost) == (
        "ok", "x", "Construction project as per BOQ specifications", 5.0)
    assert out["docs/a/b/c/y.xls"].status == "missing_key"
    assert out["docs/a/b/c/z.xlsx"].status == "model_error"


def test_usage_counts_every_call(spark):
    rows = [_reply(0, "{}", created=0), _reply(0, "{bad", created=10, finish="length"), _reply(1, None, created=86400, error="x")]
    out = sorted(model_usage_summary(spark.createDataFrame(rows, REPLIES)).collect(), key=lambda r: r.day)
    assert [(r.n_calls, r.n_errors, r.n_truncated, r.n_malformed, r.total_tokens) for r in out] == [(2, 0, 1, 1, 4), (1, 1, 0, 0, 2)]


def test_text_after_the_object_is_malformed(spark):
    good = '{"boq_table_found": false}'
    rows = [_reply(i, text) for i, text in enumerate([good, good + ' {"a": 1}', good + ', {"a": 1}', good + " }"])]
    replies = spark.createDataFrame(rows, REPLIES)
    sheets = spark.createDataFrame([("f", i, "s", 1, 1, None) for i in range(4)], SHEETS)
    found = {r.sheet_index: r.status for r in layout_reply_parse(replies, sheets).collect()}
    assert found[0] == "no_table" and "no_table" not in (found[1], found[2], found[3])


def test_text_around_an_object_is_malformed(spark):
    from tabulon.operators.replies import strict_json_object

    whole = ['{"a": 1}', "{}", '{"a": [1, {"b": "]}"}]}']
    more = ['{"a":1}]}', '{"a":1}] [{"b":2}', '{"a":1}, {"b":2}', '{"a":1}, "end"]}', '{"a":1} {"b":2}', "{'a': 1}", '{"a":1', "[{}]"]
    rows = spark.createDataFrame([(text,) for text in whole + more], "text string")
    found = {r.text for r in rows.where(strict_json_object(rows.text).isNotNull()).collect()}
    assert found == set(whole)
