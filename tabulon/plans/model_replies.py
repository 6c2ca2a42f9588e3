"""Ask a language model about sheets and projects once, store its replies, and work from these.

The stored replies are a ledger that outlives a run. A rerun asks only what is new, what changed, or
what failed; all else is read from the ledger. That of layouts has the columns of the ``layout_replies``
table, so written as ``{root}/layout_replies.parquet`` it is what the ingest reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators import infer, layout, replies
from tabulon.sources.targets import exists

SHEET_KEY = replies.SHEET_KEY
#: Rows of a sheet that the model sees.
LAYOUT_ROWS, PROJECT_ROWS = 20, 15
LAYOUT_TEMPERATURE, PROJECT_TEMPERATURE = 0.1, 0.2


def _as_requests(rows: DataFrame, key: list[str], messages: Column) -> DataFrame:
    return rows.select(*key, messages.alias("messages")).withColumn("request", F.sha2(F.to_json("messages"), 256))


def layout_requests(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """``file_path, sheet_index, messages, request`` for each sheet with a cell; ``request`` is a hash of the
    messages, which changes with the sheet's name or first rows."""
    previews = layout.sheet_preview(sheets, cells, LAYOUT_ROWS).where("n_lines > 0")
    return _as_requests(previews, SHEET_KEY, infer.layout_messages(F.col("sheet_name"), F.col("preview"), F.col("sheet_index")))


def project_requests(new_projects: DataFrame, sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """``file_path, messages, request`` for each new project (``file_path, file_name``) whose workbook has a
    cell in its first sheet."""
    files = new_projects.select("file_path", "file_name")
    first = sheets.join(files, "file_path", "left_semi").where("sheet_index is not null")
    first = first.groupBy("file_path").agg(F.min(F.struct("sheet_index", "sheet_name")).alias("s")).select("file_path", "s.*")
    previews = layout.sheet_preview(first, cells.join(first, SHEET_KEY, "left_semi"), PROJECT_ROWS).where("n_lines > 0")
    messages = infer.project_messages(F.col("file_name"), F.col("sheet_name"), F.col("preview"))
    return _as_requests(previews.join(files, "file_path"), ["file_path"], messages)


def ask(requests: DataFrame, ledger: str, client_factory: Callable[[], object], model: str, temperature: float,
        metadata: Column | None = None, n_tasks: int = 16) -> DataFrame:
    """Send the requests that the ledger (a Parquet folder, made when absent) holds no answer to, add the
    replies to it, failed calls included, and return its replies to all requests.

    Client, ``metadata`` and ``n_tasks`` are those of ``infer.model_infer``. Replies are stored when all
    calls of the run have ended; a task that is lost before then repeats its calls.
    """
    spark = requests.sparkSession
    key = [c for c in (*SHEET_KEY, "request") if c in requests.columns]
    # Replies to an earlier state of a sheet stay in the ledger but answer none of the requests.
    stored = lambda: spark.read.parquet(ledger).join(requests.select(*key), key, "left_semi")
    unanswered = requests
    if exists(spark, ledger):
        unanswered = requests.join(stored().where("content is not null").select(*key), key, "left_anti")
    asked = infer.model_infer(unanswered, key, F.col("messages"), client_factory, model, temperature, n_tasks, metadata)
    asked.write.mode("append").parquet(ledger)
    return stored()


def model_layouts(answers: DataFrame, sheets: DataFrame) -> DataFrame:
    """One layout per sheet asked about, read from its stored replies. A sheet whose calls all failed has
    the status ``model_error``, no table and its own name as section."""
    return replies.layout_reply_parse(answers, sheets).select(*replies.LAYOUT_COLUMNS)


def enriched_projects(project_rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Rows for the projects target with description, category and cost from the stored replies about
    their workbooks. Projects without a readable reply stay as they are."""
    read = replies.project_reply_parse(answers).where("status = 'ok'").select(
        "file_path", F.struct("project_description", "project_category", F.col("total_cost").try_cast("decimal(18,2)").alias("total_cost")).alias("found"))
    joined = project_rows.join(read, "file_path", "left")
    own = lambda c: F.when(F.col("found").isNull(), F.col(c)).otherwise(F.col(f"found.{c}")).alias(c)
    enriched = ("project_description", "project_category", "total_cost")
    return joined.select(*[own(c) if c in enriched else F.col(c) for c in project_rows.columns])
