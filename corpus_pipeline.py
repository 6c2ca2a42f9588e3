"""A document table made ready for training: filtered, deduplicated, decontaminated and tokenised.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the last return the
columns they were given. ``run`` writes every stage's result to the shared folder and reads it back
as the next one's input, so that a lost executor repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import bpe, contamination, lines, near_duplicates, quality
from tabulon.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the newest quality policy. Null and empty texts do not; repeated rows fare alike."""
    return quality.quality_ledger(docs).filter(quality.passes(max(quality.POLICIES))).select(docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one. A document left without any word was a
    copy as a whole and goes. Null texts and rows without an id stay as they are."""
    changed = lines.drop_repeated_lines(docs)
    changed = changed.filter((F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates. Rows that share an id are
    told apart by their texts; of those that repeat both, one stays. Rows without id or text stay."""
    target = run_dir(spark, "groups")
    near_duplicates.near_duplicates(docs).filter("doc_id is not null and n_shingles > 0").write.parquet(target)
    found = spark.read.parquet(target)
    row = F.struct("doc_id", "text_hash")
    stays = found.groupBy("component_id").agg(F.min(row).alias("stays"))
    gone = found.join(stays, "component_id").filter(row != F.col("stays")).select("doc_id", "text_hash").distinct()
    several = found.groupBy("doc_id", "text_hash").count().filter("count > 1").select("doc_id", "text_hash")
    # The rows' own columns are kept in a struct, so that no name can clash.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = rows.join(gone, ["doc_id", "text_hash"], "left_anti")
    once = kept.join(several, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"])
    return kept.join(several, ["doc_id", "text_hash"], "left_anti").union(once).select("row.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item. Null and empty texts hold none; repeated rows
    fare alike."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    hits = contamination.find_contamination(docs, items).select("text_key")
    keyed = docs.select(F.struct("*").alias("row"), contamination.text_key("text").alias("text_key"))
    return keyed.join(hits, "text_key", "left_anti").select("row.*")


def tokenisation(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, and whether they decode to the text again. Null and empty texts have no
    ids; repeated rows come back as often as they came."""
    ranks = bpe.read_ranks()
    encoded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    exact = F.coalesce(F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8"), F.lit(False))
    return encoded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    target = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
