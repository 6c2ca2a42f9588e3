"""Index upkeep: encoder calls that fail, and exports that change."""

import pytest

from tabulon.operators import search
from tabulon.plans.index import refresh_index, reembed_index

EXPORT = "item_id string, project_id string, section_id string, sheet_name string, source_row string, item_number string, description string, unit string, quantity string, unit_rate string, total_cost string"


def _embeddable(spark, rows):
    full = [(i, "p", None, "s", "1", "A", d, "m", "1", "2", cost) for i, d, cost in rows]
    return search.embeddable_filter(search.items_csv_scan(spark.createDataFrame(full, EXPORT)))


def test_failed_calls_cost_only_their_texts(spark, tmp_path):
    rows = [(f"i{n}", f"Item  Number {n % 700}", "1") for n in range(900)] + [("bad", "poison", "1"), ("thin", "short", "1"), ("dots", "...", "1")]
    index = search.search_documents(_embeddable(spark, rows), 8)
    def encoder(texts):
        assert len(texts) <= 100
        if any("poison" in t for t in texts):
            raise ConnectionError("refused")
        return [[float(len(t)), 1.0, 0.5] if "short" not in t else [1.0] for t in texts]

    out = reembed_index(index, encoder, 3, str(tmp_path / "new"))
    got = {r.item_id: r for r in out.collect()}
    assert len(got) == len(rows)
    assert not got["bad"].embed_ok and got["bad"].content_vector == [0.0] * 3
    assert not got["thin"].embed_ok
    good = [r for r in got.values() if r.embed_ok]
    assert len(good) >= 900 - 200  # one call of at most 100 texts failed; each text stands in up to two rows
    assert all(r.content_vector == [float(len(r.vector_content)), 1.0, 0.5] for r in good)
    failed = {r.item_id for r in spark.read.parquet(str(tmp_path / "new" / "failed")).collect()}
    assert failed == {i for i, r in got.items() if not r.embed_ok}
    rest = [c for c in index.columns if c not in ("content_vector", "embed_ok")]
    assert out.select(rest).exceptAll(index.select(rest)).count() == 0


def test_refresh_encodes_only_new_texts(spark, tmp_path):
    old = search.search_documents(_embeddable(spark, [("same", "Dig", "1"), ("cost", "Paint", "1"), ("text", "Old words", "1"), ("gone", "Moved text", "1"), ("dots", "...", "1")]), 8)
    export = _embeddable(spark, [("same", "Dig", "1"), ("same", "Dig", "1"), ("cost", "Paint", "2"), ("text", "New words", "1"), ("new", " Moved text", "1"), ("dots", "...", "1")])
    out = refresh_index(old, export, 8, str(tmp_path / "a"))
    assert {r.id: (r.action, r.encoded) for r in out.collect()} == {
        "same": ("kept", False), "cost": ("changed", False), "text": ("changed", True), "new": ("added", False), "dots": ("kept", True)}
    rebuilt = search.search_documents(export, 8)
    assert sorted(map(str, out.drop("action", "encoded").collect())) == sorted(map(str, rebuilt.collect()))
    assert [r.id for r in spark.read.parquet(str(tmp_path / "a" / "deleted")).collect()] == ["gone"]
    again = refresh_index(out, export, 8, str(tmp_path / "b"))
    assert {r.action for r in again.collect()} == {"kept"}
    with pytest.raises(ValueError):
        refresh_index(out, export.limit(0), 8, str(tmp_path / "c"))
    assert not (tmp_path / "c").exists()


def test_vectors_are_not_broadcast(spark):
    from tabulon.plans.index import with_vectors

    vectors = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [1.0, 0.0])], "id string, content_vector array<double>").localCheckpoint()
    rows = spark.createDataFrame([("a",), ("a",), ("c",)], "id string").localCheckpoint()
    joined = with_vectors(rows, vectors, "id", "left")
    assert sorted((r.id, r.content_vector) for r in joined.where("id = 'a'").collect()) == [("a", [0.0, 1.0])] * 2
    assert joined.count() == 3
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
