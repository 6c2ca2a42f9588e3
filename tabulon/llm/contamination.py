"""Benchmark contamination by winnowing.

A window of ``WINDOW`` consecutive words of a benchmark item counts as leaked where a document holds
it. Both sides are reduced to fingerprints: of every ``WINDOW - GRAM + 1`` neighbouring hashes of
``GRAM`` words only the smallest is kept. Two texts that share ``WINDOW`` words see the same hashes
there and keep the same smallest one, so joining fingerprints misses no shared window. Each joint
fingerprint is then extended word by word, which also settles hash collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.spans import NOT_WORD, lower_ascii, with_computed, words
from tabulon.session import run_dir

WINDOW = 10
GRAM = 5
_SIDE = WINDOW - GRAM
#: A benchmark's fingerprints are broadcast up to this many bytes of their stored size.
BROADCAST_BYTES = 32 * 1024 * 1024


def _gram(tokens: Column, at: Column, length: int) -> Column:
    """A gram's hash in the upper 34 bits of a long and its place in the lower 30: the smallest of
    some neighbours tells its own place."""
    hashed = F.xxhash64(*[F.get(tokens, at + k) for k in range(length)])
    return hashed.bitwiseAND(F.lit(-1 << 30)).bitwiseOR(at.cast("long"))


def _grams(tokens: Column, length: int) -> Column:
    places = F.sequence(F.lit(0), F.size(tokens) - length)
    return F.when(F.size(tokens) >= length, F.transform(places, lambda at: _gram(tokens, at, length)))


def _fingerprints(grams: Column) -> Column:
    """The smallest of every ``WINDOW - GRAM + 1`` neighbours."""
    places = F.sequence(F.lit(1), F.size(grams) - _SIDE)
    smallest = F.transform(places, lambda i: F.array_min(F.slice(grams, i, _SIDE + 1)))
    return F.when(F.size(grams) > _SIDE, F.array_distinct(smallest))


def _in_context(tokens: Column, grams: Column, length: int) -> Column:
    """Grams with the words around them, as an array of ``struct<size, hash, at, words, first>``:
    ``words`` holds up to ``WINDOW - GRAM`` words on either side, the first at position ``first``."""

    def one(gram: Column) -> Column:
        at = gram.bitwiseAND(F.lit((1 << 30) - 1)).cast("int")
        first = F.greatest(at - _SIDE, F.lit(0))
        return F.struct(
            F.lit(length).alias("size"),
            F.shiftright(gram, 30).alias("hash"),
            at.alias("at"),
            F.slice(tokens, first + 1, at - first + length + _SIDE).alias("words"),
            first.alias("first"),
        )

    return F.coalesce(F.transform(grams, one), F.array()).cast(
        "array<struct<size:int,hash:bigint,at:int,words:array<string>,first:int>>"
    )


def _bitmap(prints: DataFrame) -> Column:
    """Which hashes occur at all, as a constant of ``2 ** 14`` longs, whatever the benchmark's size."""
    word, bit = _bit_of(F.col("hash"))
    rows = prints.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    bits = {row["word"]: row["bits"] for row in rows}
    return F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(1 << 14))), ",").cast("array<bigint>")


def _bit_of(hashed: Column) -> tuple[Column, Column]:
    bit = hashed.bitwiseAND(F.lit(63)).cast("int")
    return F.shiftright(hashed, 6).bitwiseAND(F.lit((1 << 14) - 1)).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _side_match(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: ~p["a"].eqNullSafe(p["b"]) | p["a"].isNull())
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(F.size(differs)).cast("int")


def find_contamination(
    documents: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """The leaked words of each distinct document text that has any.

    Returns ``text_key`` (see ``text_key``), ``n_hit``, the words inside any occurrence of an item's
    window, and ``items``, the sorted distinct ids, as strings, of the items with such a window. An
    item of fewer than ``WINDOW`` words is one window; one without words matches nothing, and
    neither does a null text. Items without an id still count towards ``n_hit``. Equal texts share
    one row, so repeated documents cost one result. Words are runs of ASCII letters, digits and
    non-ASCII characters, A-Z lower-cased.
    """
    spark = documents.sparkSession
    tokens = words(lower_ascii(F.coalesce(F.col(item_text), F.lit(""))), NOT_WORD)
    known = with_computed(items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text)), {"tokens": tokens})
    known = known.select("item_id", "tokens").dropDuplicates()
    long_items, short_items = F.size("tokens") >= WINDOW, F.size("tokens").between(1, WINDOW - 1)
    short = [row["n"] for row in known.filter(short_items).select(F.size("tokens").alias("n")).distinct().collect()]
    prints = with_computed(known, {"grams": _grams(F.col("tokens"), GRAM)})
    every = [F.when(long_items, _in_context(F.col("tokens"), _fingerprints(F.col("grams")), GRAM))]
    every += [F.when(F.size("tokens") == n, _in_context(F.col("tokens"), _grams(F.col("tokens"), n), n)) for n in short]
    prints = prints.select("item_id", F.inline(F.flatten(F.array_compact(F.array(*every)))))
    stored = run_dir(spark, "benchmark-fingerprints")
    prints.withColumnsRenamed({"at": "item_at", "words": "item_words", "first": "item_first"}).write.parquet(stored)
    prints = spark.read.parquet(stored)
    occurring = _bitmap(prints)
    bytes_stored = prints.agg(F.sum(F.length(F.array_join("item_words", " ")) + 64)).first()[0] or 0
    if bytes_stored <= BROADCAST_BYTES:
        prints = F.broadcast(prints)

    def candidates(grams: Column) -> Column:
        def occurs(gram: Column) -> Column:
            word, bit = _bit_of(F.shiftright(gram, 30))
            return F.get(occurring, word).bitwiseAND(bit) != 0

        return F.filter(grams, occurs)

    whole = F.coalesce(F.col(text), F.lit(""))
    texts = with_computed(documents.select(text), {"tokens": words(lower_ascii(whole), NOT_WORD)})
    texts = with_computed(texts, {"grams": _grams(F.col("tokens"), GRAM)})
    every = [_in_context(F.col("tokens"), candidates(_fingerprints(F.col("grams"))), GRAM)]
    every += [_in_context(F.col("tokens"), candidates(_grams(F.col("tokens"), n)), n) for n in short]
    texts = with_computed(texts, {"prints": F.concat(*every)}).filter(F.size("prints") > 0)
    found = texts.select(text_key(text).alias("text_key"), F.inline("prints")).join(prints, ["size", "hash"])

    # Words before the fingerprint are compared outwards from it, then those from its start on.
    before = lambda words_, at, first: F.reverse(F.slice(words_, F.lit(1), at - first))
    after = lambda words_, at, first: F.slice(words_, at - first + 1, F.size(words_))
    mine = (F.col("words"), F.col("at"), F.col("first"))
    theirs = (F.col("item_words"), F.col("item_at"), F.col("item_first"))
    matched = with_computed(
        found,
        {"left": _side_match(before(*mine), before(*theirs)), "right": _side_match(after(*mine), after(*theirs))},
    )
    item_is_gram = F.size("item_words") == F.col("size")
    least = F.when(item_is_gram, F.col("size")).otherwise(WINDOW)
    matched = matched.filter(F.col("left") + F.col("right") >= least)
    spans = matched.select(
        "text_key", "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end")
    ).distinct()
    hits = spans.groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    union = F.aggregate(
        "spans",
        nothing,
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["to"]), F.lit(0))).alias("n"),
            F.greatest(seen["to"], s["end"]).alias("to"),
        ),
        lambda seen: seen["n"].cast("long"),
    )
    return hits.select("text_key", union.alias("n_hit"), "items")


def text_key(text: str) -> Column:
    """Key of a whole text: equal for equal texts only. Null counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def report_contamination(documents: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` (see ``find_contamination``) to every document; clean
    ones have 0 and an empty array. Rows, repeated ones included, and other columns stay."""
    hits = find_contamination(documents, items, text)
    n_words = F.size(words(F.coalesce(F.col(text), F.lit("")), NOT_WORD)).cast("long")
    kept = documents.drop("n_words", "n_hit", "items", "text_key")
    counted = with_computed(kept, {"n_words": n_words, "text_key": text_key(text)})
    return (
        counted.join(hits, "text_key", "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array().cast("array<string>"))})
        .drop("text_key")
    )
