"""Model replies: parse the layout and project JSON the model returned, and account its calls.

Replies are stored before use (Spark may recompute a stage, and a model is not deterministic), so
every job here reads the stored reply tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.text import file_stem, last_path_part, strip_ws

SHEET_KEY = ["file_path", "sheet_index"]
LAYOUT_COLUMNS = [*SHEET_KEY, "status", "table_found", "header_row", "mapping", "confidence", "section_name",
                  "discipline", "cost"]
DEFAULT_PROJECT_DESCRIPTION = "Construction project as per BOQ specifications"


OPENING_FENCE = r"^```[^\n]*(\n|$)"
CLOSING_FENCE = r"```$"


def unfence(c: Column) -> Column:
    """Trim; drop a leading ``` line and a closing ``` only if present; trim again."""
    t = F.regexp_replace(strip_ws(c), OPENING_FENCE, "")
    return strip_ws(F.regexp_replace(t, CLOSING_FENCE, ""))


def strict_json_object(text: Column) -> Column:
    """The parsed variant when ``text`` is exactly one strict JSON object (double quotes, nothing
    before or after it), else null. The parser stops at the end of the first value, so the text is put
    into an array before a marker: only if the object is all there is, the marker comes second. The
    marker is the text's own hash, which no text holds."""
    marker = F.md5(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), marker, F.lit('"]')))
    alone = F.try_variant_get(parsed, "$[1]", "string") == marker
    return F.when(text.startswith("{") & text.endswith("}") & alone, F.try_variant_get(parsed, "$[0]", "variant"))


def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


MAPPING_SCHEMA = "struct<table_analysis: struct<column_mapping: map<string,string>>>"


def _latest_parsed(replies: DataFrame, key: list[str], order: list[str], with_mapping: bool) -> DataFrame:
    """Per key, the parsed reply with non-null content that is greatest by ``order``; a key whose
    calls all failed gets a null ``r``. Replies are parsed before the aggregate, so later steps
    read the parsed value as a column instead of re-parsing the text."""
    body = unfence(F.col("content"))
    parsed = replies.select(*key, *order, body.alias("body"))
    payload = [strict_json_object(F.col("body")).alias("v")]
    if with_mapping:
        entries = F.map_entries(F.from_json(F.col("body"), MAPPING_SCHEMA)["table_analysis"]["column_mapping"])
        payload.append(entries.alias("entries"))
    parsed = parsed.select(*key, *order, F.col("body").isNotNull().alias("has_content"), *payload)
    pick = F.max_by(F.when(F.col("has_content"), F.struct(*[p for p in parsed.columns if p in ("v", "entries")])),
                    F.when(F.col("has_content"), F.struct(*order)))
    return parsed.groupBy(*key).agg(pick.alias("r"))


def layout_reply_parse(replies: DataFrame, sheets: DataFrame) -> DataFrame:
    """One layout per sheet with replies: status, table flag, header row, ordered mapping, section
    (LAYOUT_COLUMNS, plus the sheet's name for later steps)."""
    latest = _latest_parsed(replies, SHEET_KEY, ["created", "total_tokens", "content"], with_mapping=True)
    names = sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY, "sheet_name")
    v = F.col("r.v")
    found = (_variant_type(v, "$.boq_table_found") == "BOOLEAN") & F.coalesce(
        F.try_variant_get(v, "$.boq_table_found", "boolean"), F.lit(False))
    analysis_type = _variant_type(v, "$.table_analysis")
    status = (
        F.when(F.col("r").isNull(), F.lit("model_error"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~found, F.lit("no_table"))
        .when(analysis_type.isNull() | (analysis_type == "VOID"), F.lit("null_analysis"))
        .otherwise(F.lit("ok"))
    )
    mapping = F.transform(F.coalesce(F.col("r.entries"), F.array()),
                          lambda e, i: F.struct(i.alias("ord"), e["key"].alias("header"), e["value"].alias("field")))
    section_name = F.try_variant_get(v, "$.section_info.section_name", "string")
    ok = F.col("status") == "ok"
    return (
        latest.withColumn("status", status)
        .join(names, SHEET_KEY, "left")
        .select(
            *SHEET_KEY, "status",
            (F.col("status").isin("ok", "null_analysis")).alias("table_found"),
            F.when(ok, F.try_variant_get(v, "$.table_analysis.header_row", "int")).alias("header_row"),
            F.when(ok, mapping).alias("mapping"),
            F.try_variant_get(v, "$.table_analysis.confidence", "string").alias("confidence"),
            F.when(section_name.isNull() | (section_name == ""), F.col("sheet_name")).otherwise(section_name).alias("section_name"),
            F.try_variant_get(v, "$.section_info.discipline", "string").alias("discipline"),
            F.try_variant_get(v, "$.section_info.cost", "double").alias("cost"),
            "sheet_name",
        )
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c) == "")


def project_reply_parse(replies: DataFrame) -> DataFrame:
    """Project name, description, cost and category per workbook from the model's reply."""
    latest = _latest_parsed(replies, ["file_path"], ["created", "content"], with_mapping=False)
    v = F.col("r.v")
    has_keys = (F.try_variant_get(v, "$.project_name", "variant").isNotNull()
                & F.try_variant_get(v, "$.project_description", "variant").isNotNull())
    status = (
        F.when(F.col("r").isNull(), F.lit("model_error"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~has_keys, F.lit("missing_key"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    name = F.try_variant_get(v, "$.project_name", "string")
    desc = F.try_variant_get(v, "$.project_description", "string")
    return (
        latest.withColumn("status", status)
        .select(
            "file_path", "status",
            F.when(ok, F.when(_blank(name), file_stem(last_path_part("file_path"))).otherwise(name)).alias("project_name"),
            F.when(ok, F.when(_blank(desc), F.lit(DEFAULT_PROJECT_DESCRIPTION)).otherwise(desc)).alias("project_description"),
            F.when(ok & (_variant_type(v, "$.total_cost").rlike("^(DECIMAL|DOUBLE|BIGINT|INT|FLOAT|SMALLINT|TINYINT)")),
                   F.try_variant_get(v, "$.total_cost", "double")).alias("total_cost"),
            F.when(ok & (_variant_type(v, "$.project_category") == "STRING"),
                   F.try_variant_get(v, "$.project_category", "string")).alias("project_category"),
        )
    )


def model_usage_summary(replies: DataFrame) -> DataFrame:
    """Calls, failures, truncations, malformed replies and tokens per model and UTC day."""
    body = unfence(F.col("content"))
    malformed = F.col("content").isNotNull() & strict_json_object(body).isNull()
    return (
        replies.withColumn("day", F.to_date(F.timestamp_seconds("created")))
        .groupBy("model", "day")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count_if(F.col("error").isNotNull()).alias("n_errors"),
            F.count_if(F.col("finish_reason") == "length").alias("n_truncated"),
            F.count_if(malformed).alias("n_malformed"),
            F.sum(F.col("prompt_tokens").cast("bigint")).alias("prompt_tokens"),
            F.sum(F.col("completion_tokens").cast("bigint")).alias("completion_tokens"),
            F.sum(F.col("total_tokens").cast("bigint")).alias("total_tokens"),
        )
    )
