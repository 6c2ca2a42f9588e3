"""From sheet layouts to typed items.

The chain follows the order that decides results: blank rows are dropped and the rest numbered
(body_rows), mapped columns are read and rows without a description dropped (item_extract),
heading text is folded into the items below it (heading_merge), then the cost gate, the
defaults and the target's schema rules apply.

Cells are first gathered into rows, which are then joined to a one-row-per-sheet plan (header row and
the column of each field). Per-sheet windows run on row-level data; a sheet holds at most
1,048,576 rows (the workbook format's limit), so no window partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.numbers import is_number_text, parse_decimal, total_text
from tabulon.functions.text import (alnum_lower, file_stem, last_path_part, starts_with_letter, strip_ws,
                                    utf16_length)

SHEET_KEY = ["file_path", "sheet_index"]
ROW_KEY = ["file_path", "sheet_index", "row_idx"]

# Fields read from item rows, in output order, with their column names.
ITEM_FIELDS = {
    "ItemNumber": "item_number",
    "Description": "description",
    "Quantity": "quantity",
    "Unit": "unit",
    "UnitRate": "unit_rate",
    "TotalCost": "total_cost",
    "Discipline": "discipline",
}
# Fields whose absence means no item can load, reported in this order.
GATE_FIELDS = ["Quantity", "UnitRate", "Description", "ItemNumber", "TotalCost"]

EXTRACT_COLUMNS = [*ROW_KEY, "source_row", "project_id", "sheet_name", *ITEM_FIELDS.values()]
NORMALIZED_COLUMNS = [*ROW_KEY, "source_row", "project_id", "sheet_name", "item_number", "description",
                      "quantity", "unit", "unit_rate", "total_cost"]


def _maps(field: str):
    return F.exists(F.coalesce(F.col("mapping"), F.array()), lambda e: e["field"].eqNullSafe(F.lit(field)))


GATE_COLUMNS = [*SHEET_KEY, "has_quantity", "has_unit_rate", "accepted", "missing_fields"]


def with_gate(layouts: DataFrame) -> DataFrame:
    """Layouts with the required-fields verdict: a sheet is accepted when its parsed layout
    (status 'ok') maps both Quantity and UnitRate and has a header row. missing_fields names the
    fields no entry maps, among those any item needs."""
    missing = F.filter(F.array(*[F.lit(f) for f in GATE_FIELDS]),
                       lambda f: ~F.exists(F.coalesce(F.col("mapping"), F.array()), lambda e: e["field"].eqNullSafe(f)))
    return (
        layouts.withColumn("has_quantity", _maps("Quantity"))
        .withColumn("has_unit_rate", _maps("UnitRate"))
        .withColumn("accepted", (F.col("status") == "ok") & F.col("has_quantity") & F.col("has_unit_rate")
                    & F.col("header_row").isNotNull())
        .withColumn("missing_fields", missing)
    )


def required_fields_gate(layouts: DataFrame) -> DataFrame:
    """The required-fields verdict of every sheet whose layout parsed ('ok')."""
    return with_gate(layouts).where(F.col("status") == "ok").select(*GATE_COLUMNS)


def cell_rows(cells: DataFrame) -> DataFrame:
    """Every non-blank sheet row with its cells (col_idx, value). The cells are dealt out by sheet, so that
    steps that need whole rows share one shuffle, and joins and windows by sheet need no other."""
    cells = cells.select(*ROW_KEY, "col_idx", "value").repartition(*SHEET_KEY)
    return cells.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("col_idx", "value")).alias("cells"))


def header_resolve(accepted: DataFrame, cells: DataFrame) -> DataFrame:
    """Column of each mapped header in the header row: exact (trimmed) text first, then a case-
    and punctuation-blind match; leftmost wins; for a repeated field the greatest ord wins.

    Entries and header cells meet in an equi-join on the normalized text, which every exact
    match also satisfies, so no per-sheet cross product is formed.
    """
    entries = (
        accepted.select(*SHEET_KEY, F.explode("mapping").alias("e"))
        .select(*SHEET_KEY, "e.ord", "e.header", "e.field", alnum_lower("e.header").alias("norm"))
        .where(F.col("field").isNotNull())
    )
    # Compared by difference, as Spark would take equal columns for join keys and deal all rows out again by them.
    header_cells = (
        cell_rows(cells).join(accepted.select(*SHEET_KEY, "header_row"), SHEET_KEY)
        .where(F.col("row_idx") - F.col("header_row") == 0)
        .select(*SHEET_KEY, F.inline("cells"))
        .select(*SHEET_KEY, "col_idx", "value", alnum_lower("value").alias("norm"))
    )
    candidates = entries.join(header_cells, [*SHEET_KEY, "norm"])
    tier = F.when(strip_ws("value") == F.col("header"), 0).otherwise(1)
    per_entry = (
        candidates.groupBy(*SHEET_KEY, "ord", "field")
        .agg(F.min(F.struct(tier.alias("tier"), F.col("col_idx"))).alias("m"))
    )
    return (
        per_entry.groupBy(*SHEET_KEY, "field")
        .agg(F.max(F.struct("ord", "m")).alias("w"))
        .select(*SHEET_KEY, "field", F.col("w.m.col_idx").alias("col_idx"), F.col("w.ord").alias("ord"),
                F.when(F.col("w.m.tier") == 0, F.lit("exact")).otherwise(F.lit("normalized")).alias("tier"))
    )


def sheet_plan(sheets_with_header: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per sheet: its header row, context columns and the column of each item field
    (``col_<field>``, null when unresolved)."""
    pivot = columns.groupBy(*SHEET_KEY).agg(
        *[F.max(F.when(F.col("field") == f, F.col("col_idx"))).alias(f"col_{c}") for f, c in ITEM_FIELDS.items()])
    return sheets_with_header.join(pivot, SHEET_KEY, "left")


def body_values(cells: DataFrame, plan: DataFrame, context: list[str] = ()) -> DataFrame:
    """Every non-blank row below the header with its 1-based source_row and the trimmed text of
    each mapped field. A row counts as non-blank if any of its cells does, mapped or not.
    ``context`` names per-sheet plan columns carried onto each row."""
    def text(column: str):  # the greatest, should a column have several cells
        mapped = F.filter("cells", lambda c: c["col_idx"] == F.col(f"col_{column}"))
        return F.array_max(F.transform(mapped, lambda c: strip_ws(c["value"]))).alias(column)

    rows = (
        cell_rows(cells).join(plan, SHEET_KEY)
        .where(F.col("row_idx") > F.col("header_row"))
        .select(*ROW_KEY, *context, *[text(c) for c in ITEM_FIELDS.values()])
    )
    order = Window.partitionBy(*SHEET_KEY).orderBy("row_idx")
    return rows.withColumn("source_row", F.row_number().over(order))


def body_rows(body: DataFrame) -> DataFrame:
    return body.select(*ROW_KEY, "source_row")


def item_extract(body: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Raw item text of body rows that have a description, in workbooks with a project id.
    ``body`` carries project_id and sheet_name (see body_values' context)."""
    return body.where(F.col("description").isNotNull() & F.col("project_id").isNotNull()) \
        .select(*EXTRACT_COLUMNS, *keep)


#: What makes a row an item, by its number: "letter" wants a letter of any script at the start,
#: "numbered" any letter or digit, so that rows numbered 1.1 or (a) are items too.
ITEM_RULES = {
    "letter": starts_with_letter,
    "numbered": lambda number: F.coalesce(F.col(number).rlike(r"[\p{L}\p{N}]"), F.lit(False)),
}


def heading_rows(extracted: DataFrame, item_rule: str = "letter") -> DataFrame:
    """The rows that heading_merge folds into others."""
    return extracted.where(~ITEM_RULES[item_rule]("item_number")).select(*ROW_KEY)


def heading_merge(extracted: DataFrame, item_rule: str = "letter") -> DataFrame:
    """Fold each run of heading rows into the descriptions of the items after it; drop headings.

    ``item_rule`` (see ITEM_RULES) tells items from headings. A run is a stretch of
    headings with the items after it, numbered by a running count of run starts. Each run's
    non-empty heading texts are joined once, whatever its length, and put in the place of its first
    heading, from where the items below take them. So the items' texts are shuffled only once.
    Items before any heading keep their text; an all-empty run clears the prefix.
    """
    by_row = Window.partitionBy(*SHEET_KEY).orderBy("row_idx")
    so_far = by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_item = ITEM_RULES[item_rule]("item_number")
    marked = (
        extracted.select(*ROW_KEY, is_item.alias("is_item"), F.when(~is_item, F.col("description")).alias("heading"))
        .withColumn("run_start", (~F.col("is_item") & F.coalesce(F.lag("is_item").over(by_row), F.lit(True))).cast("int"))
        .withColumn("run_id", F.sum("run_start").over(so_far))
    )
    texts = F.sort_array(F.collect_list(F.when(F.col("heading") != "", F.struct("row_idx", "heading"))))
    prefixes = (
        marked.where(~F.col("is_item")).groupBy(*SHEET_KEY, "run_id")
        .agg(F.min("row_idx").alias("row_idx"), F.array_join(F.transform(texts, lambda t: t["heading"]), " ").alias("own_prefix"))
        .drop("run_id")
    )
    with_prefix = (
        extracted.where(is_item).unionByName(prefixes, allowMissingColumns=True)
        .withColumn("prefix", F.coalesce(F.last("own_prefix", ignorenulls=True).over(so_far), F.lit("")))
        .where(F.col("own_prefix").isNull())
    )
    own = F.col("description")
    merged = (F.when(F.col("prefix") == "", own)
              .when(own == "", F.col("prefix"))
              .otherwise(F.concat_ws(" ", "prefix", own)))
    keep = [c for c in extracted.columns if c not in EXTRACT_COLUMNS]
    return with_prefix.withColumn("description", merged).select(*EXTRACT_COLUMNS, *keep)


def without_separators(merged: DataFrame) -> DataFrame:
    """Quantities and rates without commas, so that '1,200' is read as 1200."""
    return merged.withColumns({c: F.replace(c, F.lit(","), F.lit("")) for c in ("quantity", "unit_rate")})


GATE_RESULT_COLUMNS = [*ROW_KEY, "accepted", "reason", "total_value"]


def with_cost_gate(merged: DataFrame) -> DataFrame:
    """Add the cost-gate verdict to merged items: accepted only with a finite numeric total
    (commas ignored) and a project id; reason says why not; total_value is the exact total.
    too_large names the numbers that no decimal holds."""
    t = total_text("total_cost")
    valid = is_number_text(t)
    reason = (
        F.when(F.col("total_cost").isNull(), F.lit("missing_total"))
        .when(~valid, F.lit("invalid_total"))
        .when(F.col("project_id").isNull(), F.lit("missing_id"))
    )
    return (
        merged.withColumn("accepted", valid & F.col("project_id").isNotNull())
        .withColumn("reason", reason)
        .withColumn("total_value", F.when(valid, t.try_cast("decimal(38,2)")))
        .withColumn("too_large", F.array_compact(F.array(
            *[F.when(is_number_text(strip_ws(c)) & strip_ws(c).try_cast(f"decimal(38,{scale})").isNull(), F.lit(c))
              for c, scale in (("quantity", 4), ("unit_rate", 2))],
            F.when(valid & F.col("total_value").isNull(), F.lit("total_cost")))))
    )


def item_cost_gate(merged: DataFrame) -> DataFrame:
    return with_cost_gate(merged).select(*GATE_RESULT_COLUMNS)


def item_normalize(gated: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Typed accepted items (rows of with_cost_gate): unparseable quantity and rate become 0
    (commas not accepted), null texts become '', a unit 'nan' becomes ''."""
    unit = F.col("unit")
    return gated.where("accepted").select(
        *ROW_KEY, "source_row", "project_id", "sheet_name",
        F.coalesce("item_number", F.lit("")).alias("item_number"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce(parse_decimal(strip_ws("quantity"), 4), F.lit(0).cast("decimal(38,4)")).alias("quantity"),
        F.when(unit.isNull() | (unit == "nan"), F.lit("")).otherwise(unit).alias("unit"),
        F.coalesce(parse_decimal(strip_ws("unit_rate"), 2), F.lit(0).cast("decimal(38,2)")).alias("unit_rate"),
        F.col("total_value").alias("total_cost"), "too_large",
        *keep,
    )


# Target column limits: (column, longest text in UTF-16 units) and (column, decimal bound).
TEXT_LIMITS = [("project_id", 100), ("sheet_name", 100), ("item_number", 50), ("unit", 50)]
DECIMAL_LIMITS = [("quantity", "1e14"), ("unit_rate", "1e16"), ("total_cost", "1e16")]


def with_conform(items: DataFrame) -> DataFrame:
    """Add the list of target rules each typed item breaks, in column order; valid when none."""
    checks = []
    for name, limit in TEXT_LIMITS:
        too_long = F.coalesce(utf16_length(name) > limit, F.lit(False))
        if name == "project_id":
            too_long = F.col(name).isNull() | too_long
        checks.append(F.when(too_long, F.lit(name)))
    for name, bound in DECIMAL_LIMITS:
        beyond = F.coalesce(F.abs(F.col(name)) >= F.lit(bound).cast("decimal(38,0)"), F.lit(False))
        checks.append(F.when(beyond | F.array_contains("too_large", name), F.lit(name)))
    return items.withColumn("violations", F.array_compact(F.array(*checks))) \
        .withColumn("valid", F.size("violations") == 0)


def schema_conform(items: DataFrame) -> DataFrame:
    return with_conform(items).select(*ROW_KEY, "valid", "violations")


BY_NAME_COLUMNS = [*ROW_KEY, "project_id", "sheet_name", *ITEM_FIELDS.values()]


def header_exact(accepted: DataFrame, cells: DataFrame) -> DataFrame:
    """Column of each mapped header found by exact, untrimmed text in the header row; leftmost
    wins, entries without a match are dropped, and for a repeated field the greatest ord wins."""
    entries = (
        accepted.select(*SHEET_KEY, F.explode("mapping").alias("e"))
        .select(*SHEET_KEY, "e.ord", F.col("e.header").alias("value"), "e.field")
        .where(F.col("field").isNotNull())
    )
    header_cells = (
        cells.join(accepted.select(*SHEET_KEY, "header_row"), SHEET_KEY)
        .where(F.col("row_idx") == F.col("header_row"))
        .select(*SHEET_KEY, "col_idx", "value")
    )
    per_entry = entries.join(header_cells, [*SHEET_KEY, "value"]) \
        .groupBy(*SHEET_KEY, "ord", "field").agg(F.min("col_idx").alias("col_idx"))
    return (
        per_entry.groupBy(*SHEET_KEY, "field")
        .agg(F.max(F.struct("ord", "col_idx")).alias("w"))
        .select(*SHEET_KEY, "field", F.col("w.col_idx").alias("col_idx"), F.col("w.ord").alias("ord"))
    )


def item_extract_by_name(accepted: DataFrame, sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Item columns of accepted sheets projected by exact header name: one row per row index from
    the row below the header to the sheet's last used row, blank rows included, with the untrimmed
    cell text (null for blank or missing-value cells) and the file stem as project id.

    The last used row is the bottom of the sheet's grid (``n_rows`` of ``sheets``), which counts
    rows holding only missing-value markers. ``cells`` holds only counted cells (markers already
    dropped). Cell values are folded per row with one aggregate and left-joined to a spine of row
    indexes generated per sheet, so blank rows need not be stored anywhere.
    """
    plan = sheet_plan(
        accepted.select(*SHEET_KEY, "header_row", "sheet_name",
                        file_stem(last_path_part("file_path")).alias("project_id")),
        header_exact(accepted, cells),
    )
    col_names = [f"col_{c}" for c in ITEM_FIELDS.values()]
    text = F.when(strip_ws("value") != "", F.col("value"))
    rows = (
        cells.select(*ROW_KEY, "col_idx", "value")
        .join(plan.select(*SHEET_KEY, "header_row", *col_names), SHEET_KEY)
        .where(F.col("row_idx") > F.col("header_row"))
        .groupBy(*ROW_KEY)
        .agg(*[F.max(F.when(F.col("col_idx") == F.col(f"col_{c}"), text)).alias(c) for c in ITEM_FIELDS.values()])
    )
    last = sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY, (F.col("n_rows") - 1).alias("last_row"))
    spine = plan.join(last, SHEET_KEY).where(F.col("last_row") > F.col("header_row")).select(
        *SHEET_KEY, "project_id", "sheet_name",
        F.explode(F.sequence(F.col("header_row") + 1, F.col("last_row"))).alias("row_idx"))
    return spine.join(rows, ROW_KEY, "left").select(*BY_NAME_COLUMNS)
