"""Token counts of the documents in flat token files.

Such files hold nothing but token ids of a fixed width, with an end-of-document id after each
document. They are cut into blocks that tasks scan for that id on their own; a prefix scan over the
blocks' summaries then gives each block the number of documents before it and the place where its
first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.files import open_folder
from tabulon.session import run_dir

BLOCK_TOKENS = 4 * 1024 * 1024


def _scan(separator: int, dtype: str, block_tokens: int):
    width = np.dtype(dtype).itemsize

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, block in zip(frame["path"], frame["block"], strict=True):
                system, inside = open_folder(path)
                with system.open_input_file(inside) as file:
                    data = file.read_at(block_tokens * width, int(block) * block_tokens * width)
                ends = np.flatnonzero(np.frombuffer(data, dtype=dtype) == separator) + int(block) * block_tokens
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends.astype(np.int64)]})

    return scan


def count_document_tokens(files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, document`` (its number in the file, from 0), ``start`` (its first token) and
    ``n_tokens``, without the separator, for every document of the files ``path, n_tokens``.

    Two separators in a row enclose an empty document. Tokens after the last separator are a document
    too. An empty file has none. A path that repeats is read once.
    """
    spark = files.sparkSession
    folder = run_dir(spark, "token-counts")
    files = files.select("path", F.col("n_tokens").cast("long").alias("total")).distinct()
    last = F.floor((F.col("total") - 1) / block_tokens)
    blocks = files.filter("total > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    tasks = min(max(blocks.count(), 1), 100_000)
    found = blocks.coalesce(1).repartition(tasks).mapInPandas(
        _scan(separator, dtype, block_tokens), "path string, block long, ends array<long>"
    )
    found.write.parquet(f"{folder}/ends")
    found = spark.read.parquet(f"{folder}/ends")

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    scanned = summary.select(
        "path", "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)) + 1).alias("open"),
    )
    ends = found.join(scanned, ["path", "block"]).select("path", "documents", "open", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1) + 1).otherwise(F.col("open"))
    closed = ends.select("path", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
    tails = summary.groupBy("path").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
    tails = tails.join(files, "path").filter("start < total").select("path", "document", "start", (F.col("total") - F.col("start")).alias("n_tokens"))
    return closed.union(tails)
