"""Batch model inference: one chat request per distinct message list, run inside tasks.

Requests are de-duplicated by a hash of their messages before the call, so repeated previews
cost one call, and the replies are joined back to every row that asked. The client is built on
the executor by a caller-supplied factory; a failed call yields a row with an error instead of
failing the task. Store the replies (a written table) before using them: a model is not
deterministic and Spark may recompute a stage.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = ("request_hash string, content string, finish_reason string, prompt_tokens int, "
                "completion_tokens int, total_tokens int, model string, created bigint, error string")
_ARROW_REPLY = pa.schema([
    ("request_hash", pa.string()), ("content", pa.string()), ("finish_reason", pa.string()),
    ("prompt_tokens", pa.int32()), ("completion_tokens", pa.int32()), ("total_tokens", pa.int32()),
    ("model", pa.string()), ("created", pa.int64()), ("error", pa.string()),
])

# Instructions sent with every sheet preview; the reply format is what layout parsing reads.
LAYOUT_INSTRUCTIONS = (
    "You read the first rows of one spreadsheet sheet from a construction bill of quantities. "
    "Reply with one JSON object: {\"boq_table_found\": true or false, \"table_analysis\": "
    "{\"header_row\": 0-based row of the table header, \"column_mapping\": {header text: one of Quantity, "
    "UnitRate, ItemNumber, Description, Unit, TotalCost, Discipline}, \"confidence\": high, medium or low}, "
    "\"section_info\": {\"section_name\": bill title without its number, \"cost\": number or null, "
    "\"discipline\": discipline or null}}."
)

PROJECT_INSTRUCTIONS = (
    "You read the first rows of the first sheet of a construction project's workbook. Reply with one JSON "
    "object: {\"project_name\": text, \"project_description\": one or two sentences on what is built, "
    "\"total_cost\": number or null, \"project_category\": kind of construction or null}."
)


def _chat(instructions: str, user: Column) -> Column:
    return F.array(F.struct(F.lit("system").alias("role"), F.lit(instructions).alias("content")),
                   F.struct(F.lit("user").alias("role"), user.alias("content")))


def project_messages(file_name: Column, sheet_name: Column, preview: Column) -> Column:
    """Chat messages asking what a project is, from the first sheet of its workbook."""
    return _chat(PROJECT_INSTRUCTIONS, F.concat(F.lit("File: "), file_name, F.lit("\nSheet: "), F.coalesce(sheet_name, F.lit("")), F.lit("\nRows:\n"), preview))


def layout_messages(sheet_name: Column, preview: Column, sheet_index: Column | None = None) -> Column:
    """Chat messages asking for one sheet's layout, with the sheet's place in its workbook if given."""
    place = F.lit("") if sheet_index is None else F.concat(F.lit(" (index "), sheet_index.cast("string"), F.lit(")"))
    user = F.concat(F.lit("Sheet: "), F.coalesce(sheet_name, F.lit("")), place, F.lit("\nRows:\n"), preview)
    return _chat(LAYOUT_INSTRUCTIONS, user)


def _caller(client_factory: Callable[[], object], model: str, temperature: float):
    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            out = []
            for h, messages, metadata in zip(*[batch.column(c).to_pylist() for c in ("request_hash", "messages", "metadata")]):
                row = {"request_hash": h, "model": model, "created": int(time.time())}
                try:
                    more = {} if metadata is None else {"metadata": metadata}
                    reply = client.chat(messages, model=model, temperature=temperature, **more)
                    row.update({k: reply.get(k) for k in ("content", "finish_reason", "prompt_tokens",
                                                          "completion_tokens", "total_tokens", "model")})
                    row["created"] = int(reply.get("created") or row["created"])
                except Exception as exc:  # the call failed: keep the row, record why
                    row["error"] = str(exc) or type(exc).__name__
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_REPLY)
    return call


def model_infer(requests: DataFrame, key: list[str], messages: Column, client_factory: Callable[[], object],
                model: str, temperature: float = 0.1, n_tasks: int = 16, metadata: Column | None = None) -> DataFrame:
    """Replies of the model to each row's messages: key columns plus REPLY_SCHEMA (no hash).

    ``client_factory()`` runs on executors and returns an object with
    ``chat(messages, model=..., temperature=...) -> dict`` holding content, finish_reason,
    prompt_tokens, completion_tokens, total_tokens and optionally model and created. ``n_tasks``
    tasks call the model at the same time, each one request after the other. ``metadata``, a string, goes
    to the client beside the messages where it isn't null (say, an id for the provider's logs); requests
    that differ in it are calls of their own.
    """
    about = F.lit(None).cast("string") if metadata is None else metadata
    keyed = requests.select(*key, messages.alias("messages"), about.alias("metadata"))
    asked = F.to_json("messages") if metadata is None else F.to_json(F.struct("messages", "metadata"))
    keyed = keyed.withColumn("request_hash", F.sha2(asked, 256))
    distinct = keyed.select("request_hash", "messages", "metadata").dropDuplicates(["request_hash"]).repartition(n_tasks)
    replies = distinct.mapInArrow(_caller(client_factory, model, temperature), REPLY_SCHEMA)
    return keyed.select(*key, "request_hash").join(replies, "request_hash").drop("request_hash")
