"""Distributed union-find: connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import run_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``root`` for every node that has an edge to another; the root is the smallest node
    of its component. Edges may repeat, run either way or join a node to itself; those with a null
    end are ignored. No edges give no rows.

    Each round hangs every node's larger neighbours, then every node itself, below the smallest
    neighbour. Components become stars within a few rounds, whatever their shape; no step gathers a
    node's neighbours in one place. Rounds are written to the shared folder, so a lost executor
    repeats one round at most.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        rows.filter("a != b").distinct().write.parquet(path)
        return spark.read.parquet(path)

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    tree = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")), "edges")
    before, now, step = None, state(tree), 0
    while now != before and now[0]:
        step += 1
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.filter("a != b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        below = wide.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tree = stored(below.union(least), f"round-{step}")
        before, now = now, state(tree)
    roots = tree.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
