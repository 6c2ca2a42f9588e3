"""Check the subtotals that bills state, such as a page's collection, against the item totals above them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import is_number_text, total_text
from tabulon.operators.extract import ROW_KEY, SHEET_KEY

#: Largest difference between a stated subtotal and a sum that agrees with it.
TOLERANCE = "0.01"


def subtotal_check(body: DataFrame, columns: DataFrame) -> DataFrame:
    """One row for each subtotal: the stated amount, the sum of the priced lines since the subtotal before
    it (``page_sum``) and of all above it in the sheet (``running_sum``), and which of the two it ``agrees``
    with: 'page', 'running' or 'none'.

    ``body`` holds the rows below each sheet's header, ``columns`` the column of each field. A row with a
    numeric total is a priced line if it has an item number, else a subtotal; subtotals are never summed.
    Sheets without a column of item numbers are left out, as the two can't be told apart there. An
    amount or sum of more than 36 digits is null and agrees with nothing.
    """
    numbered = columns.where("field = 'ItemNumber'").select(*SHEET_KEY)
    text = total_text("total_cost")
    amount = F.when(is_number_text(text), text.try_cast("decimal(38,2)"))
    rows = body.join(numbered, SHEET_KEY, "left_semi").where(F.col("project_id").isNotNull() & is_number_text(text)).select(
        *ROW_KEY, "project_id", "description", amount.alias("stated"), (F.coalesce("item_number", F.lit("")) == "").alias("is_subtotal"))
    # Sums are exact, so what stands between two subtotals is the difference of the sums above them.
    in_order = Window.partitionBy(*SHEET_KEY).orderBy("row_idx")
    priced = F.when(F.col("is_subtotal"), F.lit(0).cast("decimal(38,2)")).otherwise(F.col("stated"))
    summed = rows.withColumn("running_sum", F.try_sum(priced).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.lag("running_sum", 1, 0).over(in_order)
    stated = summed.where("is_subtotal").withColumn("page_sum", F.try_subtract("running_sum", before).cast("decimal(38,2)"))
    near = lambda c: F.abs(F.try_subtract(F.col("stated"), F.col(c))) <= F.lit(TOLERANCE).cast("decimal(3,2)")
    agrees = F.when(near("page_sum"), "page").when(near("running_sum"), "running").otherwise("none")
    return stated.select(*ROW_KEY, "project_id", "description", "stated", "page_sum", "running_sum", agrees.alias("agrees"))
