"""Runnable jobs over a data folder: each function takes a SparkSession and the folder holding the
input tables (``{root}/{table}.parquet``) and returns the job's result as a DataFrame.

Jobs that load targets write them under a new folder inside the session's shared folder
(``spark.checkpoint.dir``) and return the target as read back. Jobs that need sheet layouts or items
write these there when they are called, before the result is asked for.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import extract as X
from tabulon.operators import analytics, benchmark, files, layout, replies, search, subtotals
from tabulon.plans.ingest import ITEM_COLUMNS, PROJECT_COLUMNS, SECTION_COLUMNS, IngestRun
from tabulon.session import run_dir
from tabulon.sources import items_csv
from tabulon.sources.tables import Tables
from tabulon.sources.targets import insert_if_absent, read_target, write_table

# Run stamp used when the caller gives none, so that a rerun reproduces its rows exactly.
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


# ---- files and paths --------------------------------------------------------------------------
def workbook_scan(spark: SparkSession, root: str) -> DataFrame:
    return files.workbook_scan(Tables(spark, root).landed_files())


def latest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    return files.latest_file_versions(Tables(spark, root).landed_files())


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    return files.late_landings(Tables(spark, root).landed_files())


def duplicate_content_files(spark: SparkSession, root: str) -> DataFrame:
    return files.duplicate_content_files(Tables(spark, root).landed_files())


def path_metadata(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).paths


def project_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return files.project_id_collisions(IngestRun(spark, root).paths)


def new_projects(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).new_projects


# ---- sheets and rule layouts ------------------------------------------------------------------
def sheet_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return layout.sheet_profile(t.sheets(), t.cells())


def sheet_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return layout.sheet_preview(t.sheets(), t.cells(), n)


def header_detect(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return layout.header_detect(t.sheets(), t.cells())


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return layout.column_roles(t.sheets(), t.cells())


def section_extract(spark: SparkSession, root: str) -> DataFrame:
    run = IngestRun(spark, root)
    return layout.section_extract(run.sheets, run.cells, run.paths)


def project_info_extract(spark: SparkSession, root: str) -> DataFrame:
    run = IngestRun(spark, root)
    return layout.project_info_extract(run.current, run.sheets, run.cells)


# ---- model replies ----------------------------------------------------------------------------
def layout_reply_parse(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replies.layout_reply_parse(t.layout_replies(), t.sheets()).select(*replies.LAYOUT_COLUMNS)


def project_reply_parse(spark: SparkSession, root: str) -> DataFrame:
    return replies.project_reply_parse(Tables(spark, root).project_replies())


def model_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return replies.model_usage_summary(Tables(spark, root).layout_replies())


# ---- item extraction (model layouts) ----------------------------------------------------------
def required_fields_gate(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).gate


def header_resolve(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).resolved


def body_rows(spark: SparkSession, root: str) -> DataFrame:
    return X.body_rows(IngestRun(spark, root).body)


def item_extract(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).extracted.select(*X.EXTRACT_COLUMNS)


def heading_merge(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).merged.select(*X.EXTRACT_COLUMNS)


def subtotal_check(spark: SparkSession, root: str) -> DataFrame:
    """Every subtotal stated in the bills, against the item totals above it."""
    run = IngestRun(spark, root)
    return subtotals.subtotal_check(run.body, run.resolved)


def item_cost_gate(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).cost_gate


def item_normalize(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).normalized.select(*X.NORMALIZED_COLUMNS)


def schema_conform(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).conform


def orphan_check(spark: SparkSession, root: str) -> DataFrame:
    return IngestRun(spark, root).orphans


def priced_items(spark: SparkSession, root: str) -> DataFrame:
    """Which priced items do the sheets contain, with their full descriptions? Rule layouts to
    typed items, without ids or targets."""
    return IngestRun(spark, root, layouts="rules").normalized.select(*X.NORMALIZED_COLUMNS)


# ---- loads and reports ------------------------------------------------------------------------
def load_projects(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The projects target after inserting this run's new projects (stored rows unchanged)."""
    run = IngestRun(spark, root, run_ts=run_ts)
    path = os.path.join(run_dir(spark, "projects"), "projects")
    run.stored_projects.select(*PROJECT_COLUMNS).write.mode("append").parquet(path)
    insert_if_absent(spark, run.project_rows, path, ["project_id"])
    return read_target(spark, path).select(*PROJECT_COLUMNS)


def load_sections(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The sections target after this run; sections without a project go to ``rejects`` beside it."""
    run = IngestRun(spark, root, run_ts=run_ts)
    folder = run_dir(spark, "sections")
    path = os.path.join(folder, "sections")
    write_table(run.section_rejects, os.path.join(folder, "rejects"))
    insert_if_absent(spark, run.section_rows, path, ["section_id"])
    return read_target(spark, path, run.section_rows).select(*SECTION_COLUMNS)


def load_items(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The items target after this run; every lost row goes to ``rejects`` beside it, with stage and reason."""
    run = IngestRun(spark, root, run_ts=run_ts)
    folder = run_dir(spark, "items")
    path = os.path.join(folder, "items")
    run.materialize(os.path.join(folder, "work"))
    write_table(run.rejects, os.path.join(folder, "rejects"))
    insert_if_absent(spark, run.item_rows, path, ["item_id"])
    return read_target(spark, path, run.item_rows).select(*ITEM_COLUMNS)


def sheet_report(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return IngestRun(spark, root, run_ts=run_ts).sheet_report()


def sheet_report_rules(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The sheet report of the rule-layout ingest, to compare sheet outcomes between layout
    sources (a sheet without a header row reports 'no_header')."""
    return IngestRun(spark, root, layouts="rules", run_ts=run_ts).sheet_report()


def file_report(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return IngestRun(spark, root, run_ts=run_ts).file_report()


def reject_counts(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return IngestRun(spark, root, run_ts=run_ts).reject_counts()


def ingest_options_compare(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """What each workbook would load if numbered rows counted as items or thousands separators were read."""
    return IngestRun(spark, root, run_ts=run_ts).compare_options(run_dir(spark, "options"))


def boq_ingest(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Batch ingest with the model's layouts; returns the items target."""
    out = IngestRun(spark, root, run_ts=run_ts).run(run_dir(spark, "ingest"))
    return out["items"].select(*ITEM_COLUMNS)


def boq_ingest_rules(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Batch ingest with rule layouts and sections; returns the items target."""
    out = IngestRun(spark, root, layouts="rules", run_ts=run_ts).run(run_dir(spark, "ingest-rules"))
    return out["items"].select(*ITEM_COLUMNS)


# ---- item search and index --------------------------------------------------------------------
def items_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return search.items_csv_scan(Tables(spark, root).item_exports())


def embeddable_filter(spark: SparkSession, root: str) -> DataFrame:
    return search.embeddable_filter(items_csv_scan(spark, root))


def embed_text(spark: SparkSession, root: str, dim: int = search.DEFAULT_DIM) -> DataFrame:
    return search.embed_text(embeddable_filter(spark, root), dim)


def search_documents(spark: SparkSession, root: str, dim: int = search.DEFAULT_DIM) -> DataFrame:
    return search.search_documents(embeddable_filter(spark, root), dim)


def search_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return search.search_key_collisions(items_csv_scan(spark, root))


def _index_build(spark: SparkSession, root: str, dim: int):
    """Scan, filter, embed and write the documents twice into a new, initially empty index. Nothing is
    written unless there are documents; ``outcomes`` tells what became of every scanned row."""
    scanned = items_csv_scan(spark, root)
    if scanned.isEmpty():
        raise ValueError("the item export has no rows; nothing is indexed")
    embeddable = search.embeddable_filter(scanned).where(F.col("item_id").isNotNull())
    if embeddable.isEmpty():
        raise ValueError("no documents to index")
    folder = run_dir(spark, "index")
    docs = write_table(search.search_documents(embeddable, dim), os.path.join(folder, "documents"))
    write_table(search.index_outcomes(scanned), os.path.join(folder, "outcomes"))
    n_docs = docs.count()
    index, results = None, []
    for attempt in range(2):
        snapshot, written = search.index_upsert(index, docs, n_docs, dim)
        index = write_table(snapshot, os.path.join(folder, f"snapshot-{attempt}"))
        results.append(written.withColumn("run_id", F.lit(f"upload-{attempt}")))
    write_results = write_table(results[0].unionByName(results[1]), os.path.join(folder, "write_results"))
    summary = write_table(search.batch_health(write_results), os.path.join(folder, "run_summary"))
    return index, write_results, summary


def index_upsert(spark: SparkSession, root: str, dim: int = search.DEFAULT_DIM) -> DataFrame:
    index, _, _ = _index_build(spark, root, dim)
    return index


def item_index_build(spark: SparkSession, root: str, dim: int = search.DEFAULT_DIM) -> DataFrame:
    """Indexing job: item export to an index snapshot, upload results and a run verdict."""
    index, _, _ = _index_build(spark, root, dim)
    return index


def batch_health(spark: SparkSession, root: str) -> DataFrame:
    results = Tables(spark, root).upload_results().withColumnRenamed("doc_key", "id")
    return search.batch_health(results)


def _search_inputs(spark: SparkSession, root: str):
    docs = search.search_documents(embeddable_filter(spark, root))
    return docs, Tables(spark, root).search_queries()


def vector_topk(spark: SparkSession, root: str, dim: int = search.DEFAULT_DIM) -> DataFrame:
    docs, probes = _search_inputs(spark, root)
    return search.vector_topk(docs, probes, dim)


def vector_ann(spark: SparkSession, root: str, dim: int = search.DEFAULT_DIM) -> DataFrame:
    docs, probes = _search_inputs(spark, root)
    return search.vector_ann(docs, probes, dim)


def keyword_search(spark: SparkSession, root: str) -> DataFrame:
    docs, probes = _search_inputs(spark, root)
    return search.keyword_search(docs, probes)


def hybrid_search(spark: SparkSession, root: str, dim: int = search.DEFAULT_DIM) -> DataFrame:
    docs, probes = _search_inputs(spark, root)
    return search.hybrid_search(search.keyword_search(docs, probes), search.vector_topk(docs, probes, dim), probes)


# ---- reports over loaded targets --------------------------------------------------------------
def _loaded(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> IngestRun:
    """A model-layout ingest run whose project, section and item rows equal the targets after
    loading into empty section and item targets."""
    return IngestRun(spark, root, run_ts=run_ts)


def unit_normalize_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unit_normalize_report(_loaded(spark, root).item_rows)


def unit_rate_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unit_rate_stats(_loaded(spark, root).item_rows)


def rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rate_outliers(_loaded(spark, root).item_rows)


def top_cost_items(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_cost_items(_loaded(spark, root).item_rows)


def total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return analytics.total_mismatch(_loaded(spark, root).item_rows)


def project_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    run = _loaded(spark, root)
    return analytics.project_cost_rollup(run.item_rows, run.section_rows)


def discipline_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    run = _loaded(spark, root)
    return analytics.discipline_cost_summary(run.item_rows, run.section_rows, run.paths)


def empty_projects(spark: SparkSession, root: str) -> DataFrame:
    run = _loaded(spark, root)
    projects = run.stored_projects.select("project_id").unionByName(run.project_rows.select("project_id"))
    return analytics.empty_projects(projects, run.section_rows, run.item_rows, run.paths, run.stored_projects)


def unit_rate_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unit_rate_quantiles_approx(items_csv_scan(spark, root))


def project_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each project's cost against the same quantities at the usual rates of other projects."""
    return benchmark.project_benchmark(items_csv_scan(spark, root))


def distinct_descriptions_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_descriptions_approx(items_csv_scan(spark, root))


def items_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Load the items target, export it as CSV and read the files back as text."""
    items = load_items(spark, root)
    path = os.path.join(run_dir(spark, "items-csv"), "items")
    items_csv.write_items_csv(items, path)
    return items_csv.read_items_csv(spark, path)


def layout_agreement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sheets, cells = t.sheets(), t.cells()
    return layout.layout_agreement(layout.header_detect(sheets, cells), layout.column_roles(sheets, cells),
                                   replies.layout_reply_parse(t.layout_replies(), sheets))


def item_extract_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Item columns of model-accepted sheets by exact header name, every row below the header."""
    run = IngestRun(spark, root)
    return X.item_extract_by_name(run.accepted, run.sheets, run.cells)


def jdbc_publish(spark: SparkSession, root: str, url: str, properties: dict[str, str],
                 run_ts: dt.datetime = DEFAULT_RUN_TS, text_type: str = "TEXT") -> DataFrame:
    """Load the targets with the model-layout ingest, then publish them to the SQL database at
    ``url`` (parents first, batches of 500, keys already present skipped)."""
    from tabulon.sources import database

    out = IngestRun(spark, root, run_ts=run_ts).run(run_dir(spark, "publish"))
    targets = {"projects": out["projects"].select(*PROJECT_COLUMNS),
               "sections": out["sections"].select(*SECTION_COLUMNS),
               "items": out["items"].select(*ITEM_COLUMNS)}
    return database.publish(spark, targets, url, properties, text_type=text_type)
