"""Number guards of the cost gate and defaults, and key sanitizers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabulon.functions.numbers import parse_decimal, total_text
from tabulon.functions.text import search_key, store_key, strip_ws


@pytest.mark.parametrize("text, total, qty", [
    ("12.5", Decimal("12.50"), Decimal("12.5000")),
    (" 12.5 ", Decimal("12.50"), Decimal("12.5000")),
    ("1,200", Decimal("1200.00"), None),
    ("1e3", Decimal("1000.00"), Decimal("1000.0000")),
    ("-15", Decimal("-15.00"), Decimal("-15.0000")),
    ("Included", None, None), ("QAR 5", None, None), ("(5)", None, None), ("12d", None, None),
    ("inf", None, None), ("1_000", None, None), ("0x1p3", None, None), ("nan", None, None),
    ("1.005", Decimal("1.01"), Decimal("1.0050")),
])
def test_number_forms(spark, text, total, qty):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_decimal(total_text("t"), 2).alias("total"), parse_decimal(strip_ws("t"), 4).alias("qty")).first()
    assert (row.total, row.qty) == (total, qty)


def test_keys(spark):
    row = spark.createDataFrame([("a/b#c", "", "a b.c=", "x\ty?z\\w")], "a string, b string, c string, d string").select(
        store_key("a").alias("a"), store_key("b").alias("b"), search_key("c").alias("c"), store_key("d").alias("d")).first()
    assert (row.a, row.b, row.c, row.d) == ("a_b_c", "default", "a_b_c=", "x_y_z_w")


def test_strip_unicode_whitespace(spark):
    row = spark.createDataFrame([(" \t x y\n　",)], "t string").select(strip_ws("t").alias("t")).first()
    assert row.t == "x y"
    assert spark.range(1).select(F.lit(1)).count() == 1
