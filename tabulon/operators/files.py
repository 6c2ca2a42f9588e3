"""File-event jobs: which workbooks landed, which version of each path is current, and what the
path says about the project."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spreadsheet extensions accepted for ingestion, compared lower-cased.
WORKBOOK_EXTENSIONS = [".xlsx", ".xls", ".xlsm", ".xlsb"]

EVENT_COLUMNS = ["file_path", "modified_at", "landed_at", "length", "content_hash"]


def is_workbook_path(path_col: str = "file_path"):
    lowered = F.lower(F.col(path_col))
    cond = F.lit(False)
    for ext in WORKBOOK_EXTENSIONS:
        cond = cond | lowered.endswith(ext)
    return cond


def workbook_scan(events: DataFrame) -> DataFrame:
    """Keep file events whose name has a spreadsheet extension, ignoring case. Replays stay."""
    return events.where(is_workbook_path()).select(*EVENT_COLUMNS)


def latest_file_versions(events: DataFrame) -> DataFrame:
    """The current event of each path: greatest modified_at, then landed_at, then content_hash.

    A plain aggregate over the path key: partial aggregation collapses a path that lands many
    times before the shuffle, so a hot path costs one row per map task.
    """
    best = F.max(F.struct("modified_at", "landed_at", "content_hash", "length"))
    return (
        events.groupBy("file_path")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("n_events"),
             F.count_distinct("content_hash").alias("n_versions"))
        .select("file_path", "b.modified_at", "b.landed_at", "b.length", "b.content_hash",
                "n_events", "n_versions")
    )


def current_workbooks(events: DataFrame) -> DataFrame:
    """Current version of every workbook path."""
    return latest_file_versions(events.where(is_workbook_path()))


def late_landings(events: DataFrame) -> DataFrame:
    """Events that arrived after a newer version of the same path had already landed.

    Identical replays are folded first (map-side), so a path that is replayed many times is a few
    distinct rows by the time the per-path window runs.
    """
    distinct_events = events.select("file_path", "modified_at", "landed_at", "content_hash").distinct()
    earlier = (Window.partitionBy("file_path").orderBy(F.unix_micros("landed_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return (
        distinct_events.withColumn("newer_modified_at", F.max("modified_at").over(earlier))
        .where(F.col("newer_modified_at") > F.col("modified_at"))
        .withColumn("lag_seconds",
                    F.floor((F.unix_micros("landed_at") - F.unix_micros("modified_at")) / F.lit(1_000_000))
                    .cast("bigint"))
        .select("file_path", "modified_at", "landed_at", "content_hash", "newer_modified_at", "lag_seconds")
    )


def duplicate_content_files(events: DataFrame) -> DataFrame:
    """Identical content (same hash) current under two or more workbook paths."""
    return (
        current_workbooks(events)
        .groupBy("content_hash")
        .agg(F.count_distinct("file_path").alias("n_paths"),
             F.array_sort(F.collect_set("file_path")).alias("paths"))
        .where(F.col("n_paths") >= 2)
    )


PATH_COLUMNS = ["file_path", "country", "start_year", "project_name", "file_name", "project_id", "status"]


def path_metadata(current: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split ``docs/country/start_year/project_name/file_name``; project_id joins the first three.

    Paths that are too short, too deep, outside ``docs`` or with an empty part get status
    'bad_path' and null metadata.
    """
    parts = F.split(F.col("file_path"), "/")
    ok = (F.size(parts) == 5) & (parts[0] == "docs") & ~F.exists(parts, lambda p: p == "")
    meta = {
        "country": parts[1],
        "start_year": parts[2],
        "project_name": parts[3],
        "file_name": parts[4],
    }
    out = current.select(
        "file_path", *(keep or []),
        *[F.when(ok, v).alias(k) for k, v in meta.items()],
        F.when(ok, F.concat_ws("_", parts[1], parts[2], parts[3])).alias("project_id"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad_path")).alias("status"),
    )
    return out


def project_id_collisions(paths: DataFrame) -> DataFrame:
    """Project ids that different (country, year, folder) triples map to, exactly or ignoring case."""
    ok = paths.where(F.col("status") == "ok")
    triple = F.concat_ws("/", "country", "start_year", "project_name")
    return (
        ok.groupBy(F.lower("project_id").alias("project_key"))
        .agg(F.count_distinct("country", "start_year", "project_name").alias("n_variants"),
             F.array_sort(F.collect_set(triple)).alias("variants"),
             F.count_distinct("project_id").alias("n_ids"))
        .where(F.col("n_variants") >= 2)
        .select("project_key", "n_variants", "variants",
                F.when(F.col("n_ids") < F.col("n_variants"), F.lit("exact")).otherwise(F.lit("case")).alias("kind"))
    )


def new_projects(paths: DataFrame, current: DataFrame, stored_projects: DataFrame) -> DataFrame:
    """Projects of valid paths that the projects target does not hold yet, each with its first
    file (least modified_at, then least file_path). Comparison is exact and case-sensitive."""
    ok = paths.where(F.col("status") == "ok").join(current.select("file_path", "modified_at"), "file_path")
    incoming = ok.join(stored_projects.select("project_id"), "project_id", "left_anti")
    first = F.min(F.struct("modified_at", "file_path", "country", "start_year", "project_name", "file_name"))
    return (
        incoming.groupBy("project_id").agg(first.alias("f"))
        .select("project_id", "f.file_path", "f.country", "f.start_year", "f.project_name", "f.file_name")
    )
