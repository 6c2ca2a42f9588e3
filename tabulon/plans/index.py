"""Upkeep of an existing search index: a new text encoder, or a new item export.

Texts are encoded once each, in calls of at most 100. A call that keeps failing costs only its own texts
their vectors. Vectors are written before they are joined, so a lost executor repeats no finished call.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.search import DOCUMENT_COLUMNS, search_documents, text_vector
from tabulon.sources.targets import write_table

TEXT = "vector_content"
CALL_SIZE = 100
Encoder = Callable[[list[str]], list]


def encode_texts(texts: DataFrame, encoder: Encoder, dim: int, attempts: int = 3) -> DataFrame:
    """Vectors of the distinct texts in column ``vector_content``: adds content_vector and embed_ok.

    ``encoder`` turns a list of at most 100 texts into one vector each and runs on the executors. When
    all ``attempts`` at a call fail, or give another number of vectors than texts, its texts get ``dim``
    zeros and embed_ok false; so does a single text whose vector is missing or of another length.
    """
    def call(part: list[str]) -> list:
        for _ in range(attempts):
            try:
                vectors = list(encoder(part))
            except Exception:  # whatever the caller's client raises
                continue
            if len(vectors) == len(part):
                return vectors
        return [None] * len(part)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CALL_SIZE):
                part = batch[TEXT].iloc[at : at + CALL_SIZE].tolist()
                vectors = [None if v is None or len(v) != dim else np.asarray(v, dtype=np.float32) for v in call(part)]
                yield pd.DataFrame({
                    TEXT: part,
                    "content_vector": [np.zeros(dim, dtype=np.float32) if v is None else v for v in vectors],
                    "embed_ok": [v is not None for v in vectors],
                })

    # Vectors are far larger than texts: the session's partition count keeps the tasks small.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.select(TEXT).where(F.col(TEXT).isNotNull()).repartition(parts, TEXT).distinct()
    return distinct.mapInPandas(encode, f"{TEXT} string, content_vector array<float>, embed_ok boolean")


def _token_vectors(texts: DataFrame, dim: int) -> DataFrame:
    """The library's own vectors (hashed token counts) of the distinct texts."""
    vector = text_vector(TEXT, dim)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.select(TEXT).repartition(parts, TEXT).distinct().select(TEXT, vector.alias("v"))
        .select(TEXT, F.coalesce("v", zeros).alias("content_vector"), F.col("v").isNotNull().alias("embed_ok"))
    )


def with_vectors(rows: DataFrame, vectors: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with their vectors. Vectors take little room in files and up to a thousand times as much in
    memory, so by file size Spark would take them for a small table and send all of them to every executor by
    way of the driver. They are shuffled instead, and only the rows are held in memory or sorted."""
    return rows.hint("shuffle_hash").join(vectors, key, how)


def reembed_index(index: DataFrame, encoder: Encoder, dim: int, folder: str) -> DataFrame:
    """Move an index to another encoder: a new snapshot with new vectors and all other columns as they
    were, written under ``folder``. ``failed`` beside it lists the documents without a usable vector."""
    vectors = write_table(encode_texts(index, encoder, dim), os.path.join(folder, "vectors"))
    moved = with_vectors(index.drop("content_vector", "embed_ok"), vectors, TEXT, "left").select(*DOCUMENT_COLUMNS)
    snapshot = write_table(moved, os.path.join(folder, "snapshot"))
    write_table(snapshot.where("not embed_ok").select("id", "item_id", TEXT), os.path.join(folder, "failed"))
    return snapshot


def refresh_index(index: DataFrame, embeddable: DataFrame, dim: int, folder: str, encoder: Encoder | None = None) -> DataFrame:
    """Bring an index in line with a new export: documents are added, replaced and deleted.

    Returns the new snapshot, written under ``folder``, with each document's ``action`` ('added',
    'changed' or 'kept') and whether its text had to be ``encoded``: vectors of texts that the index
    already holds are taken over. ``deleted`` beside it lists the ids that went. Repeated rows count
    once. An export without documents raises an error before anything is written.
    """
    documents = search_documents(embeddable)
    if documents.isEmpty():
        raise ValueError("the export has no documents; the index stays as it is")
    fields = [c for c in DOCUMENT_COLUMNS if c not in ("id", "content_vector", "embed_ok")]
    documents = write_table(documents.select("id", *fields), os.path.join(folder, "documents"))
    texts = documents.select(TEXT).distinct()
    # One stored document stands for all that share its text; only the vectors of these are read on.
    stored = index.where("embed_ok").groupBy(TEXT).agg(F.min("id").alias("id")).join(texts, TEXT, "left_semi")
    known = with_vectors(stored, index.select("id", "content_vector"), "id").select(TEXT, "content_vector", F.lit(True).alias("embed_ok"), F.lit(False).alias("encoded"))
    missing = texts.join(stored, TEXT, "left_anti")
    fresh = _token_vectors(missing, dim) if encoder is None else encode_texts(missing, encoder, dim)
    fresh = write_table(fresh, os.path.join(folder, "vectors")).withColumn("encoded", F.lit(True))
    before = index.select("id", F.struct(*fields, "embed_ok").alias("before"))
    action = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("before").eqNullSafe(F.struct(*fields, "embed_ok")), "kept").otherwise("changed")
    )
    refreshed = (
        with_vectors(documents.join(before, "id", "left"), known.unionByName(fresh), TEXT)
        .select(*DOCUMENT_COLUMNS, action.alias("action"), "encoded")
    )
    write_table(index.select("id").join(documents.select("id"), "id", "left_anti"), os.path.join(folder, "deleted"))
    return write_table(refreshed, os.path.join(folder, "snapshot"))
