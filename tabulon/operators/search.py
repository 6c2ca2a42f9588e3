"""Item search: documents with hashed token vectors, an upsertable index snapshot, exact and
approximate vector search, BM25 keyword search and rank fusion.

Vectors are kept sparse for search: a document is a set of (bucket, weight) rows. Searches score
blocks of documents, each in one task, and only the best hits of every block are shuffled. Dense ``array<float>`` vectors are built only for embed_text and the index
snapshot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import is_number_text
from tabulon.functions.text import NULL_MARKERS, search_key, strip_ws, tokens

DEFAULT_DIM = 3072
TEXT_COLUMNS = ["item_id", "project_id", "section_id", "sheet_name", "item_number", "description", "unit"]
ITEM_COLUMNS = ["item_id", "project_id", "section_id", "sheet_name", "source_row", "item_number", "description",
                "unit", "quantity", "unit_rate", "total_cost"]
DOCUMENT_COLUMNS = ["id", "item_id", "project_id", "section_id", "sheet_name", "source_row", "item_number",
                    "description", "quantity", "unit", "unit_rate", "total_cost", "vector_content",
                    "content_vector", "embed_ok"]
HIT_COLUMNS = ["query_id", "id", "score", "rank"]
BM25_K1 = 1.2
BM25_B = 0.75
RRF_K = 60
# Scores are rounded to this many decimals before ranking, so that documents with equal scores
# tie exactly (whatever the summation order) and are ordered by id.
SCORE_DECIMALS = 9
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Dense vectors that a task builds at a time.
VECTOR_BATCH = 256
# Words of documents, and words of searches, that one task scores together.
BLOCK_WORDS = 500_000


# ---- scan and filter ----------------------------------------------------------------------------
def _parse_number(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(is_number_text(t), t.try_cast("double"))


def items_csv_scan(raw: DataFrame) -> DataFrame:
    """Item export rows with identifiers kept as exact text and numbers parsed where valid.

    '' and missing-value markers become null in text columns; numbers must be plain decimal or
    exponent text (no commas); source_row truncates toward zero and must fit an int.
    """
    text = {c: F.when(~F.col(c).isin(NULL_MARKERS), F.col(c)) for c in TEXT_COLUMNS}
    row = _parse_number(F.col("source_row"))
    source_row = F.when((row >= INT_MIN) & (row <= INT_MAX) & ~F.isnan(row), row.cast("long").cast("int"))
    return raw.select(
        text["item_id"].alias("item_id"), text["project_id"].alias("project_id"),
        text["section_id"].alias("section_id"), text["sheet_name"].alias("sheet_name"),
        source_row.alias("source_row"), text["item_number"].alias("item_number"),
        text["description"].alias("description"), text["unit"].alias("unit"),
        _parse_number(F.col("quantity")).alias("quantity"),
        _parse_number(F.col("unit_rate")).alias("unit_rate"),
        _parse_number(F.col("total_cost")).alias("total_cost"),
    )


def embeddable_filter(items: DataFrame) -> DataFrame:
    """Keep items whose description is worth embedding: not null, not blank, not 'nan' in any case."""
    d = F.lower(strip_ws("description"))
    return items.where(F.col("description").isNotNull() & (d != "") & (d != "nan"))


# ---- hashed token vectors -----------------------------------------------------------------------
def token_bucket(token: Column, dim: int) -> Column:
    """Bucket of a token: first 16 hex digits of its MD5 as an unsigned integer, modulo dim."""
    unsigned = F.conv(F.substring(F.md5(token), 1, 16), 16, 10).cast("decimal(20,0)")
    return F.pmod(unsigned, F.lit(dim)).cast("int")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sparse_vector(text: str, dim: int) -> Column:
    """Unit-length hashed token vector as an array of (bucket, weight); weight is the float value the
    dense vector stores, widened to double. Null for a text without tokens."""
    def counts(buckets: Column) -> Column:  # of buckets in order: one entry where each run of equal ones ends
        ends = F.filter(F.sequence(F.lit(1), F.size(buckets)), lambda at: ~F.get(buckets, at).eqNullSafe(F.get(buckets, at - 1)))
        return _let(ends, lambda ends: F.transform(ends, lambda end, i: F.struct(
            F.get(buckets, end - 1).alias("bucket"), (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).cast("double").alias("n"))))

    def unit(counts: Column) -> Column:
        norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda total, c: total + c["n"] * c["n"]))
        return _let(norm, lambda norm: F.transform(counts, lambda c: F.struct(
            c["bucket"].alias("bucket"), (c["n"] / norm).cast("float").cast("double").alias("weight"))))

    buckets = F.array_sort(F.transform(tokens(text), lambda t: token_bucket(t, dim)))
    return F.when(F.size(tokens(text)) > 0, _let(buckets, lambda b: _let(counts(b), unit)))


def sparse_vectors(texts: DataFrame, key: str, text_col: str, dim: int) -> DataFrame:
    """The sparse vectors as rows (key, bucket, weight). Texts without tokens give no rows."""
    return texts.select(key, F.inline(sparse_vector(text_col, dim)))


def _count_vector(dim: int):
    """Unit vector from an array of token buckets: bucket counts divided by their Euclidean norm (in
    double), stored as float32. Null for an empty bucket array. Vectors leave in parts of at most
    VECTOR_BATCH, so that a task never holds those of a whole Arrow batch."""

    @F.arrow_udf("array<float>")
    def count_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), VECTOR_BATCH):
                yield _dense(batch.slice(at, VECTOR_BATCH), dim)

    return count_vector


def _dense(buckets: pa.ListArray, dim: int) -> pa.ListArray:
    lengths = pc.fill_null(pc.list_value_length(buckets), 0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)
    cells, counts = np.unique(rows * dim + buckets.flatten().to_numpy(zero_copy_only=False), return_counts=True)
    norms = np.sqrt(np.bincount(cells // dim, weights=counts.astype(np.float64) ** 2, minlength=len(lengths)))
    out = np.zeros(len(lengths) * dim, dtype=np.float32)
    out[cells] = counts / norms[cells // dim]
    offsets = pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * dim)
    return pa.ListArray.from_arrays(offsets, pa.array(out), mask=pa.array(lengths == 0))


def text_vector(text: str, dim: int = DEFAULT_DIM, encoder: Callable[[], Callable] | None = None) -> Column:
    """Vector of a text column, null where the text has no token: hashed token counts, or what the
    caller's encoder gives. ``encoder()`` runs once per task and returns a function from a list of
    texts to as many vectors."""
    if encoder is None:
        return _count_vector(dim)(F.transform(tokens(text), lambda t: token_bucket(t, dim)))

    @F.pandas_udf("array<float>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder()
        for texts in batches:
            vectors = encode([t or "" for t in texts]) if len(texts) else []
            yield pd.Series([np.asarray(v, dtype=np.float32) for v in vectors], dtype=object)

    return F.when(F.size(tokens(text)) > 0, encoded(F.col(text)))


def embed_text(embeddable: DataFrame, dim: int = DEFAULT_DIM, encoder: Callable[[], Callable] | None = None) -> DataFrame:
    """One unit vector per distinct item_id, computed row by row with no shuffle beyond the
    item_id de-duplication.

    Token buckets are computed JVM-side (split, MD5, modulo) and only the small bucket array
    crosses to Python, where one Arrow batch at a time is counted and normalized. The vector is
    a pure function of the description, so equal descriptions get equal vectors. A description
    without tokens gets zeros and embed_ok false. ``encoder`` replaces the token counts (see
    text_vector); ``dim`` is then the length of its vectors.
    """
    # Each output row carries a dim-float vector, hundreds of times the size of its input row.
    # Adaptive execution sizes post-shuffle partitions by the (small) input and would fold this
    # stage into a few tasks, so the dedup shuffle is given the session's partition count, which
    # adaptive execution keeps; item_ids are nearly unique, so no map-side combine is lost.
    parts = int(embeddable.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items = (embeddable.select("item_id", "description").repartition(parts, "item_id")
             .dropDuplicates(["item_id"]))
    vector = text_vector("description", dim, encoder)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return (
        items.select("item_id", "description", vector.alias("v"))
        .select("item_id", "description", F.coalesce("v", zeros).alias("content_vector"),
                F.col("v").isNotNull().alias("embed_ok"))
    )


# ---- documents and index ------------------------------------------------------------------------
def search_documents(embeddable: DataFrame, dim: int | None = None, encoder: Callable[[], Callable] | None = None) -> DataFrame:
    """One document per safe key: item fields with defaults, trimmed text and its vector of ``dim``
    values. When several item_ids share a key the greatest item_id is kept.

    Keys are settled on the text rows and vectors computed last, so no vector is ever shuffled.
    Without ``dim`` the documents carry no vector column (search reads the text and builds sparse
    vectors itself). embed_ok is whether the description has any token, which is exactly when its
    vector is not all zeros.
    """
    docs = embeddable.select(
        search_key("item_id").alias("id"), "item_id",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ["project_id", "section_id", "sheet_name"]],
        F.coalesce("source_row", F.lit(0)).alias("source_row"),
        F.coalesce("item_number", F.lit("")).alias("item_number"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("quantity", F.lit(0.0)).alias("quantity"),
        F.coalesce("unit", F.lit("")).alias("unit"),
        F.coalesce("unit_rate", F.lit(0.0)).alias("unit_rate"),
        F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
    ).where(F.col("id").isNotNull())
    if dim is not None:  # as in embed_text: the output is far larger than the rows that are dealt out
        docs = docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    docs = docs.groupBy("id").agg(F.max_by(F.struct(*docs.columns[1:]), "item_id").alias("d")).select("id", "d.*")
    docs = docs.withColumn("vector_content", strip_ws("description")).withColumn("embed_ok", F.size(tokens("description")) > 0)
    if dim is not None:
        zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
        docs = docs.withColumn("content_vector", F.coalesce(text_vector("description", dim, encoder), zeros))
    return docs.select(*[c for c in DOCUMENT_COLUMNS if c in docs.columns])


def index_outcomes(items: DataFrame) -> DataFrame:
    """What becomes of every scanned row: per item_id and outcome the number of its rows.

    Rows without a usable description or item_id are 'filtered' with a reason; rows whose key goes to
    a greater item_id are 'merged' into ``kept``, as are repeats of an indexed item_id, of which one
    row is 'indexed'.
    """
    usable = embeddable_filter(items).where(F.col("item_id").isNotNull())
    d = F.lower(strip_ws("description"))
    blank = F.col("description").isNull() | (d == "") | (d == "nan")
    filtered = (
        items.where(blank | F.col("item_id").isNull())
        .groupBy("item_id", F.when(blank, F.lit("no_description")).otherwise(F.lit("no_item_id")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("item_id", F.lit("filtered").alias("outcome"), "reason", F.lit(None).cast("string").alias("kept"), "n_rows")
    )
    counted = usable.groupBy(search_key("item_id").alias("key"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    kept = counted.groupBy("key").agg(F.max("item_id").alias("kept"))
    own = F.col("kept") == F.col("item_id")
    none = F.lit(None).cast("string")
    parts = F.array(
        F.struct(F.lit("indexed").alias("outcome"), none.alias("reason"), own.cast("long").alias("n_rows")),
        F.struct(F.lit("merged").alias("outcome"), F.when(own, F.lit("repeated_item")).otherwise(F.lit("shared_key")).alias("reason"),
                 (F.col("n") - own.cast("long")).alias("n_rows")))
    merged = counted.join(kept, "key").select("item_id", "kept", F.inline(parts)).where("n_rows > 0")
    return filtered.unionByName(merged)


def search_key_collisions(items: DataFrame) -> DataFrame:
    """Safe keys shared by two or more distinct item ids, and the id the index keeps."""
    ids = items.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return (
        ids.groupBy(search_key("item_id").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_items"), F.array_sort(F.collect_list("item_id")).alias("item_ids"),
             F.max("item_id").alias("kept"))
        .where(F.col("n_items") >= 2)
    )


def upload_batches(documents: DataFrame, n_docs: int, batch_size: int = 500) -> Column:
    """Batch number of each document: a hash bucket of its id, averaging ``batch_size`` per batch."""
    n_batches = max(1, math.ceil(n_docs / batch_size))
    return F.pmod(F.xxhash64("id"), F.lit(n_batches))


def index_upsert(index: DataFrame | None, documents: DataFrame, n_docs: int, dim: int = DEFAULT_DIM):
    """Upsert documents into an index snapshot: returns (new snapshot, write_results).

    A document whose vector length is not ``dim`` is refused (failed); an accepted document
    replaces any stored one with the same id whole. The stored vectors are matched by hash, not sorted.
    """
    checked = documents.withColumn("succeeded", F.coalesce(F.size("content_vector") == dim, F.lit(False)))
    results = checked.select(upload_batches(checked, n_docs).alias("batch_id"), "id", "succeeded")
    accepted = checked.where("succeeded").select(*DOCUMENT_COLUMNS)
    snapshot = accepted if index is None else (
        index.join(accepted.select("id").hint("shuffle_hash"), "id", "left_anti").select(*DOCUMENT_COLUMNS).unionByName(accepted))
    return snapshot, results


def batch_health(results: DataFrame) -> DataFrame:
    """Per batch: documents, failures and verdict (fails when more than 20% fail); a run is ok
    only if every batch is."""
    batches = results.groupBy("run_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(~F.col("succeeded")).alias("n_failed"))
    batches = batches.withColumn("batch_ok", F.col("n_failed") * 5 <= F.col("n_docs"))
    runs = batches.groupBy("run_id").agg(F.bool_and("batch_ok").alias("run_ok"))
    return batches.join(runs, "run_id").select("run_id", "batch_id", "n_docs", "n_failed", "batch_ok", "run_ok")


# ---- search -------------------------------------------------------------------------------------
def _top_k(scored: DataFrame, probes: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Keep each probe's top_k hits by score descending, then id; rank from 1."""
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id"))
    return (
        scored.join(probes.select("query_id", "top_k"), "query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= F.col("top_k"))
        .select("query_id", "id", "score", F.col("rank").cast("int").alias("rank"), *extra)
    )


def _block_hits(postings: pa.Table, asked: pa.Table) -> pa.Table:
    """The best top_k hits of each probe within one block of documents, scores rounded."""
    ids = pc.unique(postings["id"])
    ids = ids.take(pc.sort_indices(ids))  # equal scores are ordered by id, so documents are numbered in that order
    words = pc.unique(postings["word"])
    word = pc.index_in(postings["word"], value_set=words).to_numpy()
    order = np.argsort(word, kind="stable")
    doc = pc.index_in(postings["id"], value_set=ids).to_numpy()[order]
    weight = postings["weight"].to_numpy()[order]
    start = np.searchsorted(word[order], np.arange(len(words) + 1))

    asked = asked.append_column("at", pc.index_in(asked["word"], value_set=words)).filter(pc.field("at").is_valid()).sort_by("query_id")
    query, top_k, at, factor, seed = (asked[c].to_numpy() for c in ("query_id", "top_k", "at", "factor", "seed"))
    bounds = np.flatnonzero(np.r_[True, query[1:] != query[:-1], True]) if len(query) else []
    scores, found = np.zeros(len(ids)), np.zeros(len(ids), dtype=bool)
    hits = []
    for first, end in zip(bounds[:-1], bounds[1:]):
        for i in range(first, end):
            docs = doc[start[at[i]] : start[at[i] + 1]]
            scores[docs] += factor[i] * weight[start[at[i]] : start[at[i] + 1]]
            if seed[i]:
                found[docs] = True
        hit = np.flatnonzero(found)
        score = np.rint(scores[hit] * 10 ** SCORE_DECIMALS)
        hit, score = hit[score > 0], score[score > 0]
        k = max(int(top_k[first]), 0)
        if len(hit) > k:
            least = np.partition(score, len(hit) - k)[len(hit) - k] if k else np.inf
            above = np.flatnonzero(score > least)
            keep = np.r_[above, np.flatnonzero(score == least)[: k - len(above)]]
            hit, score = hit[keep], score[keep]
        hits.append((np.full(len(hit), query[first]), hit, score / 10 ** SCORE_DECIMALS))
        scores[:], found[:] = 0, False
    query, hit, score = (np.concatenate([h[i] for h in hits]) if hits else np.zeros(0, dtype=t) for i, t in enumerate((np.int64, np.int64, np.float64)))
    return pa.table({"query_id": pa.array(query, pa.int64()), "id": ids.take(pa.array(hit, pa.int64())), "score": score})


def _best_hits(postings: DataFrame, asked: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe's top_k documents by the sum of factor * weight over the words that both hold.

    ``postings`` has (id, word, weight), ``asked`` (query_id, word, factor) and maybe ``seed``: then only
    documents with a word marked so count. Documents are dealt into blocks, and every block is scored
    against the probes in one task, which passes on only the best top_k of each: the scored pairs, far more
    than documents and probes together, are never shuffled.
    """
    if "seed" not in asked.columns:
        asked = asked.withColumn("seed", F.lit(True))
    asked = asked.join(probes.select("query_id", "top_k"), "query_id").select(
        F.col("query_id").cast("long").alias("query_id"), F.col("top_k").cast("int").alias("top_k"), "word", F.col("factor").cast("double").alias("factor"), "seed")
    blocks, parts = (math.ceil(max(t.count(), 1) / BLOCK_WORDS) for t in (postings, asked))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    documents = postings.select("id", "word", "weight", dealt("id", blocks).alias("block"), every(parts).alias("part"))
    searches = asked.select("*", dealt("query_id", parts).alias("part"), every(blocks).alias("block"))
    hits = documents.groupBy("block", "part").cogroup(searches.groupBy("block", "part")).applyInArrow(
        _block_hits, "query_id long, id string, score double")
    return _top_k(hits, probes)


def document_vectors(documents: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Sparse vectors of the searchable documents (embed_ok true), keyed by id."""
    return sparse_vectors(documents.where("embed_ok").select("id", "description"), "id", "description", dim)


def probe_vectors(probes: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    return sparse_vectors(probes.select("query_id", "query_text"), "query_id", "query_text", dim)


def vector_topk(documents: DataFrame, probes: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Exact top_k documents per probe by cosine similarity (dot product of unit vectors).

    Only documents sharing a bucket with the probe can score above zero, so the exact result is a
    sum over shared buckets; zero-score documents never match."""
    asked = probe_vectors(probes, dim).select("query_id", F.col("bucket").alias("word"), F.col("weight").alias("factor"))
    return _best_hits(_asked_for(document_vectors(documents, dim).withColumnRenamed("bucket", "word"), asked), asked, probes)


def _asked_for(postings: DataFrame, asked: DataFrame) -> DataFrame:
    return postings.join(asked.select("word").distinct(), "word", "left_semi")


def vector_ann(documents: DataFrame, probes: DataFrame, dim: int = DEFAULT_DIM, n_seeds: int = 4) -> DataFrame:
    """Approximate top_k per probe: candidates share one of the probe's ``n_seeds`` rarest buckets.

    Every candidate is scored exactly over all buckets. Documents that share only commoner words with
    a longer probe are missed; probes of up to ``n_seeds`` buckets get the exact result. The number of
    seeds is the same at every data size.
    """
    asked = probe_vectors(probes, dim).select("query_id", F.col("bucket").alias("word"), F.col("weight").alias("factor"))
    postings = _asked_for(document_vectors(documents, dim).withColumnRenamed("bucket", "word"), asked)
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    rarest = Window.partitionBy("query_id").orderBy("n_docs", "word")
    seeded = asked.join(held, "word").select("query_id", "word", "factor", (F.row_number().over(rarest) <= n_seeds).alias("seed"))
    return _best_hits(postings, seeded, probes)


def keyword_search(documents: DataFrame, probes: DataFrame) -> DataFrame:
    """BM25 (k1 1.2, b 0.75) over document descriptions; hits with score > 0, top_k per probe. Only
    words that some probe asks for are counted."""
    doc_tokens = documents.select("id", tokens("description").alias("toks")).withColumn("dl", F.size("toks"))
    stats = F.broadcast(doc_tokens.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl")))  # one row
    terms = probes.select("query_id", F.explode(F.array_distinct(tokens("query_text"))).alias("word"))
    # Counted within the text, so no word has to be shuffled for it.
    counted = F.transform(F.array_distinct("toks"), lambda t: F.struct(t.alias("word"), F.size(F.filter("toks", lambda o: o == t)).alias("tf")))
    counts = _asked_for(doc_tokens.select("id", "dl", F.inline(counted)), terms)
    dfs = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (F.col("n") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + BM25_K1 * (1 - BM25_B + BM25_B * F.col("dl") / F.col("avgdl"))
    postings = counts.crossJoin(stats).select("id", "word", (F.col("tf") * (BM25_K1 + 1) / norm).alias("weight"))
    asked = terms.join(dfs.crossJoin(stats).select("word", idf.alias("factor")), "word")
    return _best_hits(postings, asked, probes)


def hybrid_search(keyword_hits: DataFrame, vector_hits: DataFrame, probes: DataFrame) -> DataFrame:
    """Reciprocal-rank fusion of keyword and vector hits: sum of 1 / (60 + rank) over lists."""
    k = keyword_hits.select("query_id", "id", (1.0 / (RRF_K + F.col("rank"))).alias("s"),
                            F.lit(True).alias("kw"), F.lit(False).alias("vec"))
    v = vector_hits.select("query_id", "id", (1.0 / (RRF_K + F.col("rank"))).alias("s"),
                           F.lit(False).alias("kw"), F.lit(True).alias("vec"))
    fused = k.unionByName(v).groupBy("query_id", "id").agg(
        F.round(F.sum("s"), SCORE_DECIMALS).alias("score"), F.bool_or("kw").alias("in_keyword"), F.bool_or("vec").alias("in_vector"))
    return _top_k(fused, probes, extra=["in_keyword", "in_vector"])
