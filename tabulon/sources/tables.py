"""Access to the input tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import NULL_MARKERS


def inline_table(spark: SparkSession, names: list[str], rows: list[tuple]) -> DataFrame:
    """A small fixed table of literal rows, built inside the JVM so that no Python worker has to
    deserialize it when a query runs."""
    structs = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def by_key(table: DataFrame) -> DataFrame:
    """Mark a table with a row per file, sheet or project, so that a join deals both sides out by key. Such tables
    grow with the input, but their files are small for their rows, and Spark would take them for small enough
    to send whole through the driver to every executor."""
    return table.hint("shuffle_hash")


class Tables:
    """Lazy readers for the input tables under ``root`` (``{root}/{name}.parquet``).

    Sheets and cells hold one row per key and describe the current version of each workbook;
    ``cells()`` drops cells whose text is a missing-value marker. Everything else is left to the jobs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, f"{name}.parquet"))

    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    def sheets(self) -> DataFrame:
        """One row per (file_path, sheet_index), error rows included (null sheet_index)."""
        return self.read("workbook_sheets")

    def raw_cells(self) -> DataFrame:
        return self.read("sheet_cells")

    def cells(self) -> DataFrame:
        """Counted cells: stored cells whose text is not a missing-value marker."""
        return self.raw_cells().where(~F.col("value").isin(NULL_MARKERS))

    def layout_replies(self) -> DataFrame:
        return self.read("layout_replies")

    def project_replies(self) -> DataFrame:
        return self.read("project_replies")

    def stored_projects(self) -> DataFrame:
        return self.read("stored_projects")

    def item_exports(self) -> DataFrame:
        return self.read("item_exports")

    def search_queries(self) -> DataFrame:
        return self.read("search_queries")

    def upload_results(self) -> DataFrame:
        return self.read("upload_results")
