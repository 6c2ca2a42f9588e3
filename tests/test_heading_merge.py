"""Heading merge cases: runs of headings prefix the items after them, with no hierarchy."""

import pytest
from pyspark.sql import functions as F

from tabulon.operators.extract import EXTRACT_COLUMNS, heading_merge

SCHEMA = ", ".join(f"{c} {'int' if c in ('sheet_index', 'row_idx', 'source_row') else 'string'}" for c in EXTRACT_COLUMNS)


def _merge(spark, rows):
    data = [("f", 0, i, i + 1, "p", "s", num, desc, None, None, None, None, None) for i, (num, desc) in enumerate(rows)]
    out = heading_merge(spark.createDataFrame(data, SCHEMA)).orderBy("row_idx").collect()
    return [(r.item_number, r.description) for r in out]


@pytest.mark.parametrize("rows, expected", [
    ([("A", "x"), (None, "H"), ("B", "y")], [("A", "x"), ("B", "H y")]),
    ([(None, "H"), ("A", "x"), (None, ""), ("B", "y")], [("A", "H x"), ("B", "y")]),
    ([(None, "H"), ("A", "")], [("A", "H")]),
    ([("1", "x"), ("(a)", "y"), ("é", "z")], [("é", "x y z")]),
    ([("1", "x"), ("2", "y")], []),
    ([(None, "H1"), ("A", "a"), ("B", "b"), (None, "H2"), (None, "H3"), ("C", "c")],
     [("A", "H1 a"), ("B", "H1 b"), ("C", "H2 H3 c")]),
])
def test_cases(spark, rows, expected):
    assert _merge(spark, rows) == expected


def test_no_prefix_crosses_sheets(spark):
    data = [("f", 0, 0, 1, "p", "s", None, "H", None, None, None, None, None),
            ("f", 1, 1, 1, "p", "s", "A", "x", None, None, None, None, None)]
    out = heading_merge(spark.createDataFrame(data, SCHEMA)).collect()
    assert [(r.item_number, r.description) for r in out] == [("A", "x")]


def test_a_long_run_of_headings_takes_linear_time(spark):
    number = F.when(F.col("id") == 199_999, "A").otherwise("1.1")
    rows = spark.range(200_000).select(
        F.lit("f").alias("file_path"), F.lit(0).alias("sheet_index"), F.col("id").cast("int").alias("row_idx"),
        F.col("id").cast("int").alias("source_row"), F.lit("p").alias("project_id"), F.lit("s").alias("sheet_name"),
        number.alias("item_number"), F.lit("x").alias("description"),
    )
    rows = rows.select("*", *[F.lit(None).cast("string").alias(c) for c in EXTRACT_COLUMNS if c not in rows.columns])
    assert [len(r.description) for r in heading_merge(rows).collect()] == [399_999]
