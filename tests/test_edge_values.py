"""Values and rows at the edges of what the targets, the export and the index accept."""

import datetime as dt
from decimal import Decimal

from builders import T0, grid_cells, layout_reply, tables
from tabulon.operators import analytics, infer, search
from tabulon.plans.ingest import IngestRun
from tabulon.sources import items_csv

PATH = "docs/Qatar/2024/Lusail-water/report_q1.xlsx"
HEADER = ["Item", "Description", "Qty.", "Rate", "Amount"]
MAPPING = {"Item": "ItemNumber", "Description": "Description", "Qty.": "Quantity", "Rate": "UnitRate", "Amount": "TotalCost"}
ITEMS = ("item_id string, project_id string, section_id string, sheet_name string, source_row int, item_number string, "
         "description string, unit string, quantity double, unit_rate double, total_cost double")


def _item(item_id, description):
    return (item_id, None, None, None, None, None, description, None, None, None, None)


def test_every_extracted_row_is_loaded_or_rejected(spark, tmp_tables):
    grid = [HEADER, [None, "Works"], ["A", "good", "1", "2", "2"], ["B", "huge total", "1", "2", "1e40"],
            ["C", "huge quantity", "1e40", "2", "2"], ["D", "no total", "1", "2"]]
    root = tmp_tables(**tables(spark, grid_cells(PATH, 0, "Bill", grid), [(PATH, 0, "Bill", 6, 5, None)],
                               [layout_reply(PATH, 0, 0, MAPPING)], [(PATH, T0, T0, 100, "h1")]))
    run = IngestRun(spark, root, run_ts=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    assert [r.item_number for r in run.item_rows.collect()] == ["A"]
    assert sorted((r.row_idx, r.stage, r.reason) for r in run.rejects.collect()) == [
        (1, "heading_merge", "heading"), (3, "schema", "total_cost"), (4, "schema", "quantity"), (5, "cost_gate", "missing_total")]
    assert run.extracted.count() == 5


def test_padded_text_survives_the_csv(spark, tmp_path):
    rows = [("1", " pad ", Decimal("1.50")), ("2", 'a "b", c\nd', None)]
    items = spark.createDataFrame(rows, "item_id string, sheet_name string, total_cost decimal(18,2)")
    for name in items_csv.CSV_COLUMNS.values():
        if name not in items.columns:
            items = items.selectExpr("*", f"string(null) as {name}")
    items_csv.write_items_csv(items, str(tmp_path / "csv"))
    back = {r.ItemID: r for r in items_csv.read_items_csv(spark, str(tmp_path / "csv")).collect()}
    assert (back["1"].SheetName, back["1"].TotalCost, back["2"].SheetName) == (" pad ", "1.50", 'a "b", c\nd')


def test_mean_rate_is_exact(spark):
    items = spark.createDataFrame([("x", "m", Decimal(r)) for r in ("0.01", "0.01", "0.02")], "description string, unit string, unit_rate decimal(18,2)")
    assert analytics.unit_rate_stats(items).first().mean_rate == 0.04 / 3


def test_documents_and_outcomes(spark):
    rows = [_item("a/1", "pipe"), _item("a/1", "pipe"), _item("b", " nan "), _item(None, "slab"), _item("c", "!!!"), _item("d", None)]
    items = spark.createDataFrame(rows, ITEMS)
    docs = {d.item_id: d for d in search.search_documents(search.embeddable_filter(items), 8).collect()}
    assert docs.keys() == {"a/1", "c"}
    assert sum(docs["a/1"].content_vector) == 1 and docs["a/1"].embed_ok
    assert docs["c"].content_vector == [0.0] * 8 and not docs["c"].embed_ok
    outcomes = {(r.item_id, r.outcome, r.reason, r.n_rows) for r in search.index_outcomes(items).collect()}
    assert outcomes == {("a/1", "indexed", None, 1), ("a/1", "merged", "repeated_item", 1), ("b", "filtered", "no_description", 1),
                        (None, "filtered", "no_item_id", 1), ("c", "indexed", None, 1), ("d", "filtered", "no_description", 1)}


def test_index_replaces_documents_and_refuses_other_lengths(spark):
    first = search.search_documents(spark.createDataFrame([_item("a", "pipe"), _item("b", "slab")], ITEMS), 8)
    index, _ = search.index_upsert(None, first, 2, 8)
    again, _ = search.index_upsert(index, search.search_documents(spark.createDataFrame([_item("a", "kerb")], ITEMS), 8), 1, 8)
    assert {(d.item_id, d.description) for d in again.collect()} == {("a", "kerb"), ("b", "slab")}
    refused, results = search.index_upsert(index, search.search_documents(spark.createDataFrame([_item("a", "kerb")], ITEMS), 4), 1, 8)
    assert not results.first().succeeded and refused.where("description = 'pipe'").count() == 1


def test_own_encoder(spark):
    out = search.embed_text(spark.createDataFrame([_item("a", "pipe"), _item("b", "!!")], ITEMS), 2,
                            lambda: lambda texts: [[len(t), 1.0] for t in texts]).collect()
    assert {r.item_id: (r.content_vector, r.embed_ok) for r in out} == {"a": ([4.0, 1.0], True), "b": ([0.0, 0.0], False)}


def test_few_seeds_find_most_neighbours(spark):
    words = ["pipe", "slab", "kerb", "trench", "wall", "door", "paint", "cable"]
    texts = [" ".join(words[(i * k) % 8] for k in range(1, 6)) for i in range(60)]
    docs = search.search_documents(spark.createDataFrame([_item(f"i{i}", t) for i, t in enumerate(texts)], ITEMS))
    probes = spark.createDataFrame([(i, " ".join(words[i:] + words[:i - 2]), 10) for i in range(3, 8)], "query_id long, query_text string, top_k int")
    exact = {(h.query_id, h.id): h.score for h in search.vector_topk(docs, probes).collect()}
    near = {(h.query_id, h.id): h.score for h in search.vector_ann(docs, probes).collect()}
    assert all(exact[k] == s for k, s in near.items() if k in exact)
    assert len(near.keys() & exact.keys()) >= 0.9 * len(exact)


def test_model_calls_are_spread_over_tasks(spark):
    class Client:
        """Stands in for a model: it answers with the task it runs in."""

        def chat(self, messages, **_):
            from pyspark import TaskContext

            return {"content": str(TaskContext.get().partitionId())}

    sheets = spark.createDataFrame([(i, f"s{i}") for i in range(20)], "k int, name string")
    out = infer.model_infer(sheets, ["k"], infer.layout_messages(sheets["name"], sheets["name"]), Client, "m", n_tasks=4).collect()
    assert len(out) == 20 and len({r.content for r in out}) == 4
