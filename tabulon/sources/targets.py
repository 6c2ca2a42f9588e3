"""Parquet target tables with insert-if-absent loads.

Parquet has no MERGE, so a load anti-joins the incoming rows against the key column of the target
(only that column is read) and appends the rest as new files. One writer per target is assumed;
a replay of the same input appends nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))) or (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0)


def read_target(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    if exists(spark, path):
        return spark.read.parquet(path)
    if like is None:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], like.schema)


def absent_rows(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Rows whose key the target at ``path`` does not hold yet (all rows if it does not exist)."""
    fresh = rows.dropDuplicates(key)
    if not exists(spark, path):
        return fresh
    return fresh.join(spark.read.parquet(path).select(*key).hint("merge"), key, "left_anti")


def insert_if_absent(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose key is new to the target (creating it when absent)."""
    absent_rows(spark, rows, path, key).write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a derived table once (a run-scoped folder) and read it back, cutting the lineage.

    With ``partition_by``, rows are first dealt out by ranges of these columns, so that a folder gets its
    files from one task, or a few if it is large, and not one from every task."""
    if partition_by:
        others = [c for c in df.columns if c not in partition_by]
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df.repartitionByRange(parts, *partition_by, *others).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
