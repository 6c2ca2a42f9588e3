"""The item export CSV: written from the items target with the indexing job's column names, and
read back with every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Export column names and the items-target column each comes from.
CSV_COLUMNS = {
    "ItemID": "item_id",
    "ProjectID": "project_id",
    "SectionID": "section_id",
    "SheetName": "sheet_name",
    "SourceRow": "source_row",
    "ItemNumber": "item_number",
    "Description": "description",
    "Quantity": "quantity",
    "Unit": "unit",
    "UnitRate": "unit_rate",
    "TotalCost": "total_cost",
}
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_items_csv(items: DataFrame, path: str) -> None:
    """Write the export: a header line, quoted fields with doubled quotes, plain-notation decimals."""
    out = items.select(*[F.col(src).cast("string").alias(name) for name, src in CSV_COLUMNS.items()])
    out.write.mode("overwrite").options(**CSV_OPTIONS, quoteAll="false", emptyValue="").csv(path)


def read_items_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with every column as text (no inference), by column name."""
    schema = ", ".join(f"`{name}` string" for name in CSV_COLUMNS)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
