"""Changes between two hand-written issues of a bill."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from tabulon.operators.revisions import revision_diff

ITEMS = "file_path string, sheet_index int, row_idx int, description string, unit string, quantity decimal(18,4), unit_rate decimal(18,2), total_cost decimal(18,2)"


def _issue(spark, rows):
    return spark.createDataFrame([("f", 0, i, d, u, D(q), D(r), None if t is None else D(t)) for i, d, u, q, r, t in rows], ITEMS)


def test_added_removed_and_changed(spark):
    old = _issue(spark, [(1, "Dig trench", "m", 1, 2, 2), (2, "dig TRENCH", "M", 3, 2, 6), (3, "Paint", "m²", 1, 1, 1), (4, "Gone", None, 1, 9, 9), (5, "", "", 1, 1, None)])
    new = _issue(spark, [(7, "Paint.", "m2", 1, 1, 1), (8, "Dig trench", "m", 1, 2, 2), (9, "Dig  trench", "m", 4, 2, 8), (10, "Dig trench", "m", 1, 5, 5), (11, "", "nan", 1, 1, 3)])
    got = {(r.desc_norm, r.occurrence): (r.change, r.row_idx, r.old_quantity, r.new_quantity, r.old_total, r.new_total, r.cost_change) for r in revision_diff(old, new).collect()}
    assert got == {
        ("dig trench", 2): ("changed", 9, D(3), D(4), D(6), D(8), D(2)),
        ("dig trench", 3): ("added", 10, None, D(1), None, D(5), D(5)),
        ("gone", 1): ("removed", None, D(1), None, D(9), None, D(-9)),
        ("", 1): ("changed", 11, D(1), D(1), None, D(3), D(3)),
    }
    total = lambda items: items.agg(F.sum("total_cost")).first()[0]
    assert revision_diff(old, new).agg(F.sum("cost_change")).first()[0] == total(new) - total(old)
    assert revision_diff(new, new).count() == 0
    assert revision_diff(old.limit(0), new).count() == 5
