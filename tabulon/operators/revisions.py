"""Differences between two issues of the same bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.text import normalize_description, normalize_unit

WORK_KEY = ["file_path", "sheet_index", "desc_norm", "unit_norm", "occurrence"]
VALUES = {"quantity": "decimal(38,4)", "unit_rate": "decimal(38,2)", "total_cost": "decimal(38,2)"}


def _numbered(items: DataFrame, side: str) -> DataFrame:
    """Items keyed by sheet, normalized description and unit, and their place among those that share these."""
    same_work = Window.partitionBy(*WORK_KEY[:-1]).orderBy("row_idx")
    return (
        items.select("file_path", "sheet_index", "row_idx", F.coalesce(normalize_description("description"), F.lit("")).alias("desc_norm"),
                     normalize_unit("unit").alias("unit_norm"), *[F.col(c).cast(t).alias(c) for c, t in VALUES.items()])
        .withColumn("occurrence", F.row_number().over(same_work))
        .select(*WORK_KEY, F.struct("row_idx", *VALUES).alias(side))
    )


def revision_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per item that was added, removed, or changed in quantity, rate or total.

    The n-th item of a sheet with some description and unit is compared with the n-th such item of the
    other issue, so moved rows and new item numbers are no changes. ``cost_change`` sums to the
    difference between the totals of both issues; a missing total counts as 0.
    """
    both = _numbered(new, "new").join(_numbered(old, "old"), WORK_KEY, "full")
    values = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in VALUES])
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(~values("old").eqNullSafe(values("new")), "changed")
    )
    cost = lambda side: F.coalesce(F.col(f"{side}.total_cost"), F.lit(0).cast("decimal(38,2)"))
    sides = [F.col(f"{side}.{column}").alias(f"{side}_{name}")
             for column, name in (("quantity", "quantity"), ("unit_rate", "rate"), ("total_cost", "total")) for side in ("old", "new")]
    return (
        both.withColumn("change", change).where("change is not null")
        .select(*WORK_KEY, "change", F.col("new.row_idx").alias("row_idx"), *sides, (cost("new") - cost("old")).cast("decimal(38,2)").alias("cost_change"))
    )
