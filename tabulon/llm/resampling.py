"""Importance resampling: draw the documents of a corpus that look most like a target collection.

Runs of one to three words are counted in ``BUCKETS`` hash buckets. A bucket's gain is the logarithm of
how much commoner it is in the target than in the corpus, in thousandths. A document's weight is the
sum of the gains of all its runs; with Gumbel noise added, the highest scores are a weighted draw
without replacement.

Weights are exact sums of integers, taken bit by bit: the document's bucket counts are cut into planes
of one bit a bucket, the gains as well (in two's complement), and each pair of planes adds its common
bits times a power of two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import run_dir

BUCKETS = 10_000
#: Documents with fewer words are weighted but never drawn.
FEWEST_WORDS = 20
#: Bytes of a plane, filled up to whole 64-bit words.
_PLANE = -(-BUCKETS // 64) * 8
#: Runs gathered before they are counted.
_WAITING = 1 << 20
_ADDED = "bucket int, n long"
_WEIGHED = "struct<n_words:bigint,n_features:bigint,weight:bigint>"


def _word_table() -> bytes:
    """Lower-cases A-Z and turns ASCII other than letters and digits into spaces. Bytes of characters
    beyond ASCII stay, so they need no decoding."""
    keep = lambda b: b >= 0x80 or chr(b).isalnum()
    return bytes(ord(chr(b).lower()) if b < 0x80 and keep(b) else b if keep(b) else 0x20 for b in range(256))


_WORDS = _word_table()


def run_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a text in UTF-8, and the bucket of each run of one to three words. A run's
    checksum continues that of the run without its last word."""
    words = (text or b"").translate(_WORDS).split(b" ")
    words = [w for w in words if w]
    following = [b" " + w for w in words]
    single = [*map(crc32, words)]
    double = [*map(crc32, islice(following, 1, None), single)]
    triple = [*map(crc32, islice(following, 2, None), double)]
    return len(words), np.array(single + double + triple, dtype=np.int64) % BUCKETS


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bucket counts of all texts of a task, as at most ``BUCKETS`` rows."""
    total, waiting, size = np.zeros(BUCKETS, dtype=np.int64), [], 0
    for batch in batches:
        for text in batch.column(0):
            waiting.append(run_buckets(text.as_py())[1])
            size += len(waiting[-1])
            if size > _WAITING:
                total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                waiting, size = [], 0
    total += np.bincount(np.concatenate([np.empty(0, np.int64), *waiting]), minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])


def bucket_totals(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts. The driver receives ``BUCKETS`` numbers at most."""
    counted = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(_count_buckets, _ADDED)
    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, smoothed by one occurrence a bucket, in thousandths, rounded down."""
    whole, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    shares = ((t + 1.0) * whole / ((s + 1.0) * wanted) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(share)) for share in shares], dtype=np.int64)


def _plane(buckets: np.ndarray) -> np.ndarray:
    """A plane in which the bits of these buckets are set, as 64-bit words."""
    bits = np.zeros(8 * _PLANE, dtype=np.uint8)
    bits[buckets] = 1
    return np.packbits(bits).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit planes of signed gains in two's complement, and what a bit of each plane is worth."""
    width = int(np.abs(gains).max()).bit_length() + 1
    worth = 1 << np.arange(width, dtype=np.int64)
    worth[-1] = -worth[-1]
    return np.stack([_plane(np.flatnonzero(gains >> bit & 1)) for bit in range(width)]), worth


def weigh(buckets: np.ndarray, planes: np.ndarray, worth: np.ndarray) -> int:
    """The sum of the gains of all these buckets, repeats included."""
    held, counts = np.unique(buckets, return_counts=True)
    total, level = 0, 0
    while len(held):
        common = np.bitwise_count(planes & _plane(held[counts & 1 == 1])).sum(1, dtype=np.int64)
        total += int(common @ worth) << level
        counts, level = counts >> 1, level + 1
        held, counts = held[counts > 0], counts[counts > 0]
    return total


def weigh_documents(documents: DataFrame, gains: np.ndarray, text: str = "text", into: str = "weighed") -> DataFrame:
    """Add a struct of ``n_words``, ``n_features`` (runs of one to three words) and ``weight``. Null
    and empty texts have none and weigh 0; a column named ``into`` is replaced."""
    planes, worth = gain_planes(gains)

    def make(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            n, buckets = run_buckets(value.as_py())
            rows.append((n, len(buckets), weigh(buckets, planes, worth)))
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n_words", "n_features", "weight"])

    return documents.withColumn(into, F.arrow_udf(make, _WEIGHED)(F.col(text).cast("binary")))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_features, weight, score, rank`` for every document; ``rank`` (from 1, by score, ties to
    the smaller key) is null for those not drawn.

    Drawn are ``percent`` of the documents that have a key and ``FEWEST_WORDS`` words. The noise
    depends on seed and key only, so a rerun draws the same. Null texts weigh 0, rows without a key
    have no score, and repeated rows take part as often as they come. An empty target or corpus is no
    error. Other columns are not returned.

    Each text is read twice, once for the corpus counts and once for its weight. Ranks come from
    sorted parts of the table and the sizes of the parts before; no task holds all scores.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "resample")
    source = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_totals(source), bucket_totals(target, text))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    weighed = weigh_documents(source, gains).select("id", "weighed.*").withColumn("score", F.col("weight") + noise)
    weighed.withColumn("takes_part", F.col("id").isNotNull() & (F.col("n_words") >= FEWEST_WORDS)).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    order = [F.desc("takes_part"), F.desc("score"), F.asc("id")]
    scores.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/sorted")
    parts = spark.read.parquet(f"{folder}/sorted")
    sizes = {r["part"]: r["n"] for r in parts.filter("takes_part").groupBy("part").agg(F.count("*").alias("n")).collect()}
    wanted, before = percent * sum(sizes.values()) // 100, [0]
    for part in range(max(sizes, default=-1) + 1):
        before.append(before[-1] + sizes.get(part, 0))
    offset = F.get(F.split(F.lit(",".join(map(str, before))), ",").cast("array<bigint>"), F.col("part"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + offset
    return parts.withColumn("place", place).select(
        F.col("id").alias(key), "n_features", "weight", "score", F.when(F.col("takes_part") & (F.col("place") <= wanted), F.col("place")).cast("long").alias("rank")
    )
