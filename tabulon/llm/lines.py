"""Fuzzy line deduplication over a whole corpus by MinHash.

Lines of at least ``SHORTEST`` characters are sets of character runs. Lines whose signatures agree in
a band are compared on their full sets; linked lines form components, of which only the first line
(by document key, then position) stays. Shorter lines have too few runs for that and count as copies
only if they are equal. Equal lines are one node throughout; lines without a word always stay.

Two searches find the links. The first compares each line with the first line of each of its buckets and
joins most that belong together. The second compares all lines of different components that share a bucket.
Most lines that meet in a bucket do so by chance, and the more lines there are, the more of these meetings
each has. A sketch of 64 bits travels with the band keys and tells most of them apart, whole signatures the
others, so that texts are fetched and compared only for lines that may be near copies.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.blocks import agreeing_members, alike_members, root_links, unpacked
from tabulon.llm.components import connected_components
from tabulon.llm.hashing import char_shingle_set, distinct, mix, run_hashes
from tabulon.llm.near_duplicates import _dealt_by_root
from tabulon.session import run_dir

SHORTEST = 40
SHINGLE = 5
#: Lines are linked from this Jaccard similarity, in percent. Ten bands of four values find a pair
#: at the border with a chance of 99.5 %, and of 99.999 % at 90 %.
SIMILAR = 80
BANDS, ROWS = 10, 4
#: Differing bits of two lines' sketches beyond which they are not compared further. Of pairs at the border
#: two in ten thousand differ in more, of lines that meet by chance 98 %.
DIFFERENT_BITS = 18
#: Equal values of two signatures below which lines are not compared further: half of them.
EQUAL_VALUES = BANDS * ROWS // 2

_LINES = "array<struct<line:int,node:bigint,values:binary,bits:bigint,line_text:string>>"
#: Pairs compared, and characters signed, at a time.
_PAIRS, _CODES = 2048, 1 << 14


def _signatures(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of some lines of a text, and the 16-bit values of their signatures.

    One hash per character run serves all values of a line's signature: its upper bits deal the runs
    into as many bins, and each bin's smallest hash is one value. An empty bin borrows from the next.
    """
    counts = ends - starts - SHINGLE + 1
    firsts = np.cumsum(counts) - counts
    order = np.arange(counts.sum()) - np.repeat(firsts, counts)
    hashed = run_hashes(codes, SHINGLE)[np.repeat(starts, counts) + order]
    nodes = mix(np.add.reduceat(hashed * (2 * order + 1).astype(np.uint64), firsts) + counts.astype(np.uint64))

    # The upper 32 bits number the bins of all lines, the lower 32 hold the hash within its bin; sorted,
    # a bin's first is its smallest.
    bins, low = BANDS * ROWS, np.uint64(32)
    line_bins = np.repeat(np.arange(len(starts), dtype=np.uint64) * np.uint64(bins), counts) << low
    dealt = np.sort(line_bins + (hashed >> low) * np.uint64(bins))
    wanted = np.arange(len(starts) * bins, dtype=np.uint64)
    found = dealt[np.minimum(np.searchsorted(dealt, wanted << low), len(dealt) - 1)]
    empty = (found >> low != wanted).reshape(-1, bins)
    values = (found & np.uint64(2**32 - 1)).reshape(-1, bins)
    while empty.any():
        values = np.where(empty, np.roll(values, -1, 1) + np.uint64(2**32 + 1), values)
        empty = empty & np.roll(empty, -1, 1)
    return nodes.view(np.int64), (mix(values) >> np.uint64(48)).astype(np.uint16)


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """64 bits of each signature: the lowest of every value and the second lowest of the first ones."""
    bits = np.concatenate([signatures & 1, signatures[:, : 64 - BANDS * ROWS] >> 1 & 1], 1)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)[:, 0]


def _signed(texts: pa.Array) -> pa.Array:
    """The lines with a word of each text: position, key, and for the first of equal long lines of the
    batch also signature, sketch and text."""
    split = [(text or "").split("\n") for text in texts.to_pylist()]
    sizes, lines, nodes, values, sketches, kept = [0], [], [], [], [], []
    seen: set[int] = set()
    first, n_codes = 0, 0
    for last, parts in enumerate(split, 1):
        n_codes += sum(map(len, parts))
        if n_codes < _CODES and last < len(split):
            continue
        # The lines of many short texts are signed together.
        long = [part for parts in split[first:last] for part in parts if len(part) >= SHORTEST]
        found = iter(())
        if long:
            codes = np.frombuffer("".join(long).encode("utf-32-le", "replace"), dtype=np.uint32)
            ends = np.cumsum([len(part) for part in long])
            keys, signatures = _signatures(codes, np.append(0, ends[:-1]), ends)
            found = zip(keys.tolist(), signatures, _sketches(signatures).tolist(), strict=True)
        for parts in split[first:last]:
            for i, part in enumerate(parts):
                node, signature, sketch = next(found) if len(part) >= SHORTEST else (None, None, None)
                if not part.strip(" \t\n\v\f\r"):
                    continue
                if node is None:
                    node = int.from_bytes(blake2b(part.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                new = signature is not None and node not in seen
                seen.add(node)
                lines.append(i), nodes.append(node)
                values.append(signature.tobytes() if new else None), sketches.append(sketch if new else None), kept.append(part if new else None)
            sizes.append(len(lines))
        first, n_codes = last, 0
    columns = [pa.array(lines, pa.int32()), pa.array(nodes, pa.int64()), pa.array(values, pa.binary()), pa.array(sketches, pa.int64()), pa.array(kept, pa.string())]
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, names=["line", "node", "values", "bits", "line_text"]))


def _run_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct character runs of all texts, each hash with the text's number in its lower bits, and
    how many each text has. Texts are at least ``SHINGLE`` long."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32)
    sizes = np.array([len(text) for text in texts])
    counts = sizes - SHINGLE + 1
    numbers = np.repeat(np.arange(len(texts)), counts)
    places = np.arange(counts.sum()) + numbers * (SHINGLE - 1)
    runs = distinct(run_hashes(codes, SHINGLE)[places] & ~np.uint64(_PAIRS - 1) | numbers.astype(np.uint64))
    return runs, np.bincount((runs & np.uint64(_PAIRS - 1)).astype(np.int64), minlength=len(texts))


def _may_link(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array((unpacked(a) == unpacked(b)).sum(1) >= EQUAL_VALUES)


def _is_link(a: pa.Array, b: pa.Array) -> pa.Array:
    found = [np.empty(0, bool)]
    for i in range(0, len(a), _PAIRS):
        (x, n_x), (y, n_y) = (_run_sets(side.slice(i, _PAIRS).to_pylist()) for side in (a, b))
        merged = np.sort(np.concatenate([x, y]))
        shared = merged[1:][merged[1:] == merged[:-1]]
        both = np.bincount((shared & np.uint64(_PAIRS - 1)).astype(np.int64), minlength=len(n_x))
        found.append(100 * both >= SIMILAR * (n_x + n_y - both))
    return pa.array(np.concatenate(found))


def _split_by(rows: DataFrame, few: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among a few, and all others, told apart by a bit table of
    128 kB, or up to 2 MB for many keys; so only the first need a shuffle to be joined. Null keys are
    among the others."""
    slots = 1 << min(max((4 * few.count()).bit_length(), 20), 24)
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(slots)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)))
    word = F.shiftright(slot, 6)
    set_bits = {r["w"]: r["b"] for r in few.groupBy(word.alias("w")).agg(F.bit_or(bit).alias("b")).collect()}
    table = F.split(F.lit(",".join(str(set_bits.get(i, 0)) for i in range(slots >> 6))), ",").cast("array<bigint>")
    among = F.col(key).isNotNull() & (F.get(table, word).bitwiseAND(bit) != 0)
    return rows.filter(among), rows.filter(~among)


def _line_groups(signed: DataFrame, folder: str) -> DataFrame:
    """``node, root`` of the long lines that have near copies; those of one root belong together."""
    spark = signed.sparkSession
    long = signed.filter("values is not null")
    # A band's key is made of its values alone, so that the bands need not be stored.
    band = lambda i: F.xxhash64(F.substring("values", 2 * ROWS * i + 1, 2 * ROWS), F.lit(i))
    bands = long.select("node", "bits", F.explode(F.array(*[band(i) for i in range(BANDS)])).alias("key"))
    bucket = Window.partitionBy("key").orderBy("node").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = bands.select(
        "key",
        "node",
        "bits",
        F.first("node").over(bucket).alias("other"),
        F.first("bits").over(bucket).alias("other_bits"),
        F.last("node").over(bucket).alias("last"),
        (F.count("*").over(bucket) > 2).alias("several"),
    )
    met.filter("other != last").drop("last").distinct().write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    def fetched(nodes: DataFrame, column: str, name: str) -> DataFrame:
        """``node`` and a column of some lines, as written."""
        among = _split_by(long.select("node", column), nodes, "node")[0]
        among.join(nodes.distinct(), "node").dropDuplicates(["node"]).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def compared(pairs: DataFrame, column: str, name: str, test: Callable[[pa.Array, pa.Array], pa.Array]) -> DataFrame:
        """The pairs whose lines pass a test on a column."""
        found = fetched(pairs.select("node").union(pairs.select("other")), column, name)
        both = pairs.join(found.toDF("node", "x"), "node").join(found.toDF("other", "y"), "other")
        return both.filter(F.arrow_udf(test, "boolean")("x", "y")).select("node", "other")

    alike = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= DIFFERENT_BITS
    met.filter((F.col("node") != F.col("other")) & alike).select("node", "other").distinct().write.parquet(f"{folder}/pairs")
    compared(spark.read.parquet(f"{folder}/pairs"), "values", "signatures", _may_link).write.parquet(f"{folder}/near")
    links = compared(spark.read.parquet(f"{folder}/near"), "line_text", "texts", _is_link)
    connected_components(links, "node", "other").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    # A bucket of two lines is settled by now.
    members = met.filter("several").select("key", "node", "bits").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    alike_members(_dealt_by_root(members), DIFFERENT_BITS).write.parquet(f"{folder}/met-again")
    rest = spark.read.parquet(f"{folder}/met-again")
    rest = rest.join(fetched(rest.select("node"), "values", "open-signatures"), "node")
    agreeing_members(rest, EQUAL_VALUES).write.parquet(f"{folder}/open")
    rest = spark.read.parquet(f"{folder}/open")
    rest = rest.join(fetched(rest.select("node"), "line_text", "open-texts").withColumnRenamed("line_text", "content"), "node")
    late = root_links(rest, SIMILAR, lambda text: char_shingle_set(text.as_py(), SHINGLE))
    wider = connected_components(late).select(F.col("node").alias("root"), F.col("root").alias("wider"))
    wider.write.parquet(f"{folder}/wider")
    wider = spark.read.parquet(f"{folder}/wider")
    joined = groups.join(wider, "root", "left").select("node", F.coalesce("wider", "root").alias("root"))
    single = wider.join(groups.select(F.col("node").alias("root")), "root", "left_anti").select(F.col("root").alias("node"), F.col("wider").alias("root"))
    return joined.union(single)


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to drop: ``key``, ``text_hash`` (``xxhash64`` of the text, which tells rows of one key
    apart) and ``lines``, the positions (from 0) of the lines that are near copies of an earlier line of
    the corpus. Documents that lose nothing have no row."""
    spark = documents.sparkSession
    folder = run_dir(spark, "lines")
    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    signed = source.select("id", F.xxhash64("text").alias("text_hash"), F.inline(F.arrow_udf(_signed, _LINES)("text")))
    signed.write.option("compression", "zstd").parquet(f"{folder}/lines")
    signed = spark.read.parquet(f"{folder}/lines")

    # Each distinct line counts once from here on, however many documents share it.
    place = F.struct("id", "text_hash", "line")
    distinct = signed.groupBy("node").agg(F.min(place).alias("at"), F.max(place).alias("last"))
    distinct = distinct.join(_line_groups(signed, folder), "node", "left").withColumn("root", F.coalesce("root", "node"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    first = distinct.groupBy("root").agg(F.min("at").alias("first"), F.max("last").alias("last")).filter("first != last")
    again = signed.select("node", place.alias("at")).join(distinct.join(first, "root").select("node", "first"), "node").filter("at != first")
    return again.groupBy(F.col("at.id").alias(key), F.col("at.text_hash").alias("text_hash")).agg(F.collect_set("at.line").alias("lines"))


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows with their copied and near-copied lines taken out of the text, and ``n_dropped_lines``.

    One line of each component stays, the first by key and position. Lines without a word always stay,
    as do null and empty texts and rows without a key. Rows with the same key are documents of their own,
    unless their texts are equal too: such repeated rows lose the same lines. Other columns stay as they
    are, whatever their names; keys must be integers.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "dropped-lines")
    repeated_lines(documents, key, text).select(F.col(key).alias("id"), "text_hash", "lines").write.parquet(folder)
    dropped = spark.read.parquet(folder)
    columns = documents.drop("n_dropped_lines").columns
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    changed, same = _split_by(row, dropped, "id")
    joined = changed.withColumn("text_hash", F.xxhash64("text")).join(dropped, ["id", "text_hash"], "left")
    gone = F.coalesce("lines", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n")
    joined = joined.select("row", F.when(F.size(gone) > 0, kept).otherwise(F.col("text")).alias("text"), F.size(gone).alias("n"))
    out = joined.union(same.select("row", "text", F.lit(0).alias("n")))
    return out.select(*[(F.col("text") if c == text else F.col(f"row.`{c}`")).alias(c) for c in columns], F.col("n").alias("n_dropped_lines"))
