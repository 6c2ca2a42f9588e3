"""Training-data jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The jobs read whole tables, call one operator each and condense its spans, ids and bytes into counts
and digests, so results of any size can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import bpe, contamination, credentials, divergence, licenses, lines, near_duplicates, pages, quality, resampling, toxicity, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the fixed forms' spans, and all spans."""
    found = credentials.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    every = F.sort_array(F.concat("base_spans", "random_spans"))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in credentials.FORMS],
        F.size("random_spans").cast("long").alias("n_random"),
        F.sha2(credentials.joined(F.col("base_spans")), 256).alias("base_sha256"),
        credentials.joined(every).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item, and the items concerned."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    report = contamination.report_contamination(documents, _table(spark, folder, "benchmark"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of each document, with the verdicts of the base and the newest policy."""
    ledger = quality.quality_ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *quality.MEASURES,
        "failed_bits",
        (~quality.passes(1)).alias("base_failed"),
        quality.passes(max(quality.POLICIES)).alias("kept"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions per document: places of the fixed phrases, labels, and the best certainty."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda p: p["word"].cast("long"))
    phrase_labels = F.transform("phrases", lambda p: p["label"])
    rule_labels = F.transform("detections", lambda d: d["label"])
    label_list = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    sure = F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label_list(phrase_labels).alias("base_labels"),
        label_list(F.concat(phrase_labels, rule_labels)).alias("labels"),
        F.when(F.size("phrases") > 0, F.greatest(sure, F.lit(licenses.PHRASE_CERTAINTY))).otherwise(sure).alias("score"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document, and the bytes decoded from them, as digests."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = bpe.decode_ids(encoded.select("doc_id", "token_ids"), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back, equal payloads stored once."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return pages.extract_main_text(_table(spark, folder, "pages"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier line of the corpus."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of each document by its likeness to the benchmark texts, and the rank of those drawn."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxic_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of two thirds of them; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels").filter(~held_out))
    score = F.col("toxicity.score")
    return toxicity.find_toxic_passages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        F.when(score >= 0.7, 1).otherwise(0).alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in vocabulary, and the terms that mark each."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
