"""Project costs against the usual rates of other projects.

The peer rate of an item is the median rate of like work outside its own project. Nothing compares
projects with each other: the rates of like work are ranked once, and the k-th rate that is not the
project's own is found by counting how many of its own rates stand before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.text import normalize_description, normalize_unit

WORK = ["desc_norm", "unit_norm"]


def peer_rates(rates: DataFrame) -> DataFrame:
    """Median rate of like work in other projects: (desc_norm, unit_norm, project_id, peer_rate), without
    rows for work that no other project has. ``rates`` counts items: the same keys, unit_rate and n."""
    by_rate = Window.partitionBy(*WORK).orderBy("unit_rate", "project_id")
    by_own_rate = Window.partitionBy(*WORK, "project_id").orderBy("unit_rate")
    # ``upto``: items up to and with this row; ``others``: those among them that other projects have.
    ranked = rates.withColumn("upto", F.sum("n").over(by_rate)).withColumn("others", F.col("upto") - F.sum("n").over(by_own_rate))
    totals = rates.groupBy(*WORK).agg(F.sum("n").alias("n_all"))
    own = rates.groupBy(*WORK, "project_id").agg(F.sum("n").alias("n_own"))
    middles = (
        own.join(totals, WORK).where("n_all > n_own")
        .select(*WORK, "project_id", F.posexplode(F.array(F.expr("(n_all - n_own + 1) div 2"), F.expr("(n_all - n_own + 2) div 2"))).alias("half", "k"))
    )
    # The k-th foreign item follows all own items that have fewer than k foreign ones before them.
    sought = (
        middles.join(ranked.select(*WORK, "project_id", "others", "n"), [*WORK, "project_id"])
        .groupBy(*WORK, "project_id", "half", "k").agg(F.sum(F.when(F.col("others") < F.col("k"), F.col("n")).otherwise(0)).alias("before"))
        .select(*WORK, "project_id", (F.col("k") + F.col("before")).alias("upto"), F.lit(None).cast("double").alias("unit_rate"))
    )
    # Going down the ranking, the last rate seen is that of the first row that reaches the sought place.
    down = Window.partitionBy(*WORK).orderBy(F.col("upto").desc(), F.col("unit_rate").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranked.select(*WORK, F.lit(None).cast("string").alias("project_id"), "upto", "unit_rate", F.lit(False).alias("asks"))
        .unionByName(sought.withColumn("asks", F.lit(True)))
        .withColumn("rate", F.last("unit_rate", ignorenulls=True).over(down))
        .where("asks").groupBy(*WORK, "project_id").agg((F.sum("rate") / 2).alias("peer_rate"))
    )


def project_benchmark(items: DataFrame) -> DataFrame:
    """One row per project with priced items: its own cost, and the cost of the same quantities at peer
    rates, over the items that have one. Repeated item ids count once; items without a quantity, rate or
    project are left out, and descriptions without words are like none."""
    infinite = float("inf")
    priced = (
        items.where((F.col("quantity") > 0) & (F.col("quantity") < infinite) & (F.col("unit_rate") > 0) & (F.col("unit_rate") < infinite) & F.col("project_id").isNotNull())
        .dropDuplicates(["item_id"])
        .select("project_id", normalize_description("description").alias("desc_norm"), normalize_unit("unit").alias("unit_norm"), "unit_rate", "quantity")
        .withColumn("desc_norm", F.when(F.col("desc_norm") != "", F.col("desc_norm")))
        .groupBy("project_id", *WORK, "unit_rate").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("quantity"))
    )
    peers = peer_rates(priced.where("desc_norm is not null").select(*WORK, "project_id", "unit_rate", "n"))
    compared = F.col("peer_rate").isNotNull()
    cost = lambda rate: F.coalesce(F.sum(F.when(compared, F.col("quantity") * F.col(rate))), F.lit(0.0))
    return (
        priced.join(peers, [*WORK, "project_id"], "left").groupBy("project_id")
        .agg(F.sum("n").alias("n_items"), F.sum(F.when(compared, F.col("n")).otherwise(0)).alias("n_compared"),
             cost("unit_rate").alias("own_cost"), cost("peer_rate").alias("peer_cost"))
        .withColumn("ratio", F.when(F.col("n_compared") > 0, F.col("own_cost") / F.col("peer_cost")))
    )
