"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles. Each of ``PERMUTATIONS`` hash functions is evaluated
once per shingle and gives two values, the smallest and the largest; either agrees between two
documents with a chance equal to their Jaccard similarity. Documents that agree on all four values of
any of ``BANDS`` bands are compared: first by all their values, then, where those leave a doubt, by
their full sets.

Two searches find the links. The first checks each document against few partners in each bucket and
joins nearly all that belong together. The second covers the rest: in buckets that still hold
documents of several components, every pair across components that the values allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.blocks import open_members, root_links
from tabulon.llm.components import connected_components
from tabulon.llm.hashing import mix, shared_share, shingle_set
from tabulon.session import run_dir

PERMUTATIONS = 64
BANDS = 32
#: Links need 100 * intersection >= SIMILAR * union. A pair at that border shares a band with a
#: chance of 1 - (1 - 0.75 ** 4) ** 32, or all but 5 in a million.
SIMILAR = 75
#: Share of equal values below which a pair is not compared further (4 standard deviations below the
#: border), and from which it is nearly sure to be a link.
POSSIBLE, LIKELY = 0.60, 0.88
#: Members compared with one another at a time. The first search deals larger buckets into such blocks,
#: otherwise in each band; the second brings every two blocks together.
BLOCK = 2048
#: Partners outside its own cluster that the first search checks a member against in each bucket, the
#: likeliest first.
PARTNERS = 32

_FACTORS = np.random.default_rng(75).integers(0, 2**62, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TURN = np.arange(PERMUTATIONS)
#: Columns of the values, band by band: two smallest and two largest, all of different permutations.
_ORDER = np.stack([_TURN[::2], _TURN[1::2], PERMUTATIONS + np.roll(_TURN, -2)[::2], PERMUTATIONS + np.roll(_TURN, -2)[1::2]], 1)
_PACKED = "struct<node:bigint,shingles:binary>"
_SKETCH = "struct<n:int,node:bigint,keys:array<bigint>,values:binary>"


def own_key(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles)) + np.uint64(len(shingles))]))[0].astype(np.int64))


def sketch(shingles: np.ndarray) -> tuple[int, np.ndarray, bytes]:
    """A set's own key, its key in each band, and for comparisons one byte of each value followed by
    four bytes of each band's key."""
    low = np.full(PERMUTATIONS, 2**64 - 1, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for i in range(0, len(shingles), 8192):
        hashed = shingles[i : i + 8192, None] * _FACTORS
        low, high = np.minimum(low, hashed.min(0)), np.maximum(high, hashed.max(0))
    values = mix(np.concatenate([low, high]))[_ORDER]
    keys = np.zeros(BANDS, dtype=np.uint64)
    for column in values.T:
        keys = mix(keys * np.uint64(31) + column)
    keys = keys & ~np.uint64(BANDS - 1) | np.arange(BANDS, dtype=np.uint64)
    short = (values & np.uint64(255)).astype(np.uint8).tobytes() + (keys >> np.uint64(32)).astype(np.uint32).tobytes()
    return own_key(shingles), keys.view(np.int64), short


def _sketches(texts: pa.Array) -> pa.Array:
    sizes, nodes, keys, values = [], [], [], []
    for text in texts:
        shingles = shingle_set(text.as_py())
        sizes.append(len(shingles))
        node, bands, packed = sketch(shingles) if len(shingles) else (None, None, None)
        nodes.append(node), keys.append(bands), values.append(packed)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int32()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(values, pa.binary())],
        names=["n", "node", "keys", "values"],
    )


def likely_pairs(short: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (see ``sketch``) worth checking among the members of one bucket of a band.

    Rows that nearly surely belong together are joined to clusters by one pair each; besides, every
    row is paired with its likeliest partners outside its cluster, unless an earlier band also brings
    the two together.
    """
    n = len(short)
    values, bands = short[:, : 2 * PERMUTATIONS], short[:, 2 * PERMUTATIONS :].copy().view(np.uint32)
    cluster = np.arange(n)
    left, right = [], []
    for i in range(1, n):
        agree = (values[:i] == values[i]).mean(1)
        close = np.flatnonzero(agree >= LIKELY)
        for j in close[np.unique(cluster[close], return_index=True)[1]] if len(close) else ():
            left.append(i), right.append(j)
            cluster[cluster == cluster[j]] = cluster[i]
    joined = len(left)
    for i in range(n):
        agree = (values == values[i]).mean(1)
        agree[cluster == cluster[i]] = 0
        best = np.argpartition(-agree, PARTNERS)[:PARTNERS] if n > PARTNERS else np.arange(n)
        for j in best[agree[best] >= POSSIBLE]:
            left.append(i), right.append(j)
    a, b = np.array(left, dtype=int), np.array(right, dtype=int)
    new = ~(bands[a, :band] == bands[b, :band]).any(1)
    new[:joined] = True
    return a[new], b[new]


def open_pairs(short: np.ndarray, band: int, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows with different roots whose values allow a link, unless an earlier band also
    brings the two together. Rows of the commonest root are not compared with one another."""
    values, bands = short[:, : 2 * PERMUTATIONS], short[:, 2 * PERMUTATIONS :].copy().view(np.uint32)
    kinds, counts = np.unique(roots, return_counts=True)
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for i in np.flatnonzero(roots != kinds[counts.argmax()]):
        apart = np.flatnonzero((roots != roots[i]) & ~(bands[:, :band] == bands[i, :band]).any(1))
        found = apart[(values[apart] == values[i]).mean(1) >= POSSIBLE]
        left.append(np.full(len(found), i)), right.append(found)
    return np.concatenate(left), np.concatenate(right)


def _bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``likely_pairs`` of each run of rows with equal ``key`` and ``block``. Runs may span batches."""
    rest: pa.Table | None = None

    def pairs(table: pa.Table, whole: bool) -> tuple[pa.RecordBatch, pa.Table]:
        keys = table["key"].to_numpy()
        cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(table["block"].to_numpy()) != 0)) + 1
        cuts = np.concatenate([[0], cuts, [len(keys)] if whole else []]).astype(int)
        nodes = table["node"].to_numpy()
        values = np.frombuffer(b"".join(table["values"].to_pylist()), dtype=np.uint8).reshape(len(nodes), -1)
        out = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end - start > 1:
                band = int(keys[start]) & (BANDS - 1)
                a, b = likely_pairs(values[start:end], band)
                out.append(np.stack([nodes[start + a], nodes[start + b]]))
        a, b = np.concatenate([np.empty((2, 0), np.int64), *out], 1)
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"]), table.slice(cuts[-1])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        found, rest = pairs(table if rest is None else pa.concat_tables([rest, table]), False)
        yield found
    if rest is not None and len(rest):
        yield pairs(rest, True)[0]


def _is_link(a: pa.Array, b: pa.Array) -> pa.Array:
    sets = lambda column: (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in column)
    sizes = (shared_share(x, y) for x, y in zip(sets(a), sets(b), strict=True))
    return pa.array([100 * both >= SIMILAR * union for both, union in sizes], pa.bool_())


def _packed_set(texts: pa.Array) -> pa.Array:
    sets = [shingle_set(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays([pa.array([own_key(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], names=["node", "shingles"])


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype=np.uint64)


def _open_rows(short: np.ndarray, key: int, roots: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate(open_pairs(short, key & (BANDS - 1), roots)))


def _dealt_by_root(members: DataFrame) -> DataFrame:
    """Members (``key``, ``node``, ``root`` and further columns) of the buckets with several roots, dealt into blocks so that
    every two with different roots meet in one.

    A bucket's commonest root and its other members are cut into parts of ``BLOCK`` each; a block is
    one part of the others with one further part. So a large group that is already joined costs no more
    than its few outsiders require.
    """
    roots = members.groupBy("key", "root").agg(F.count("*").alias("n"))
    buckets = roots.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("inside"), F.sum("n").alias("size"))
    buckets = buckets.filter("size > inside").select(
        "key", "main", F.ceil(F.col("inside") / BLOCK).cast("int").alias("m"), F.ceil((F.col("size") - F.col("inside")) / BLOCK).cast("int").alias("o")
    )
    m, o, width = F.col("m"), F.col("o"), F.col("m") + F.col("o")
    part = F.pmod(F.xxhash64("node"), F.when(F.col("root") == F.col("main"), m).otherwise(o)).cast("int")
    inside = F.transform(F.sequence(F.lit(0), o - 1), lambda x: x * width + F.col("part"))
    outside = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda x: F.when((x < m) | (x - m < F.col("part")), F.col("part") * width + x).when(x - m > F.col("part"), (x - m) * width + m + F.col("part")),
    )
    blocks = F.when(F.col("root") == F.col("main"), inside).otherwise(F.array_compact(outside))
    return members.join(buckets, "key").withColumn("part", part).select(*members.columns, F.explode(blocks).alias("block"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with ``n_shingles`` (size of its set), ``component_id`` (smallest key among the
    documents it is linked with, directly or through others), ``kept`` (whether that is its own) and
    ``text_hash`` (``xxhash64`` of the text, which tells rows of one key apart).

    Words are separated by ASCII white space, A-Z lower-cased. A text of fewer than five words is one
    shingle; null and empty texts have none and are linked with nothing, as is a row without a key.
    Repeated rows come back as often as they came, each with the same result. Keys must be integers;
    other columns are not returned.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-duplicates")
    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = source.select("id", F.xxhash64("text").alias("text_hash"), F.arrow_udf(_sketches, _SKETCH)("text").alias("s")).select("id", "text_hash", "s.*")
    sketches.write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # One node stands for all documents with the same set, however many there are.
    nodes = sketches.filter("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.min("n").alias("n"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    members = sketches.join(nodes.select("node", F.col("least").alias("id")), ["node", "id"]).select("node", F.explode("keys").alias("key")).distinct()
    shared = members.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = members.join(shared, "key").select("key", "node", F.pmod(F.xxhash64("node", "key"), blocks).cast("int").alias("block"))
    values = sketches.join(nodes.select("node", F.col("least").alias("id")), ["node", "id"]).select("node", "values")

    def search(dealt: DataFrame, name: str) -> DataFrame:
        """Pairs found among the dealt members, as written."""
        dealt = dealt.join(values, "node").repartition("key", "block").sortWithinPartitions("key", "block")
        dealt.select("key", "block", "node", "values").mapInArrow(_bucket_pairs, "a long, b long").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def packed(involved: DataFrame, name: str) -> DataFrame:
        """The full sets of some nodes, as written."""
        wanted = nodes.join(involved, "node").select("node", F.col("least").alias("id"))
        # A key may stand for several texts, of which the node has one.
        sets = source.join(wanted, "id").select("node", F.arrow_udf(_packed_set, _PACKED)("text").alias("s"))
        sets.filter("node = s.node").select("node", "s.shingles").dropDuplicates(["node"]).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        sets = packed(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), name)
        return (
            pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "x"}), "a")
            .join(sets.withColumnsRenamed({"node": "b", "shingles": "y"}), "b")
            .filter(F.arrow_udf(_is_link, "boolean")("x", "y"))
            .select("a", "b")
        )

    pairs = search(met, "pairs")
    groups = nodes.join(connected_components(linked(pairs, "sets")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    root = groups.select("node", "root")
    dealt = _dealt_by_root(met.select("key", "node").join(root, "node")).join(values, "node")
    open_members(dealt, _open_rows).write.parquet(f"{folder}/open")
    rest = spark.read.parquet(f"{folder}/open")
    late = root_links(rest.join(packed(rest.select("node").distinct(), "rest-sets").withColumnRenamed("shingles", "content"), "node"), SIMILAR, _unpacked)
    joined = connected_components(late).select(F.col("node").alias("root"), F.col("root").alias("wider"))
    groups = groups.join(joined, "root", "left").withColumn("root", F.coalesce("wider", "root")).drop("wider")
    least = groups.groupBy("root").agg(F.min("least").alias("component"))
    found = groups.join(least, "root").select("node", "component")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.select("id", "text_hash", "n", "node").join(found, "node", "left").select(
        F.col("id").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        "text_hash",
    )
