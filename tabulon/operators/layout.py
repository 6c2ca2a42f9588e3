"""Rule-based sheet layout: find the header row of each sheet, the column of each item field,
the section a sheet describes and the project a workbook describes. These rules stand in for the
layout model and give the same tables, deterministically.

Everything here is keyed by the sheet key ``(file_path, sheet_index)``. Cells are joined to small
per-sheet tables and aggregated per sheet or per (sheet, row); nothing is grouped by file alone,
so a very large workbook spreads over as many tasks as it has sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import is_number_text, numeric_cell
from tabulon.functions.text import file_stem, header_key, strip_ws
from tabulon.sources.tables import by_key, inline_table

SHEET_KEY = ["file_path", "sheet_index"]

# The seven item fields, in the order they are reported.
FIELDS = ["Quantity", "UnitRate", "ItemNumber", "Description", "Unit", "TotalCost", "Discipline"]

# Header words of each field, as normalized by header_key (letters and digits, lower-case).
FIELD_VOCABULARY = {
    "Quantity": ["quantity", "qty", "nos", "units"],
    "UnitRate": ["rate", "unitrate", "price", "unitprice", "cost", "unitcost"],
    "ItemNumber": ["itemno", "itemnumber", "slno", "srno", "item", "code"],
    "Description": ["description", "desc", "workdescription", "itemdescription", "particulars", "details"],
    "Unit": ["unit", "uom", "unitofmeasure", "measure"],
    "TotalCost": ["total", "totalcost", "totalamount", "totalprice"],
    "Discipline": ["discipline", "trade", "category", "type", "worktype"],
}
# Words that name two fields: 'amount' is a total or a quantity, 'no' an item number or a quantity.
AMBIGUOUS_WORDS = {"amount": "TotalCost", "no": "ItemNumber"}

# Discipline keywords, in priority order.
DISCIPLINES = ["electrical", "mechanical", "civil", "plumbing", "hvac"]

# Words that mark a cell as naming the project.
PROJECT_WORDS = ["project", "construction", "building", "development"]

# A bill title such as "BILL NO.3 - DRAINAGE"; group 1 is the title.
BILL_TITLE = r"(?is)^\s*BILL NO\.?\s*[0-9]+\s*[-–]\s*(.*\S)\s*$"

HEADER_SCAN_ROWS = 20


def vocabulary(spark: SparkSession) -> DataFrame:
    """The header vocabulary as a small table (word, field, ambiguous)."""
    rows = [(w, f, False) for f, ws in FIELD_VOCABULARY.items() for w in ws]
    rows += [(w, f, True) for w, f in AMBIGUOUS_WORDS.items()]
    return inline_table(spark, ["word", "field", "ambiguous"], rows)


def header_candidates(cells: DataFrame) -> DataFrame:
    """Per (sheet, row) among the first 20 rows: the cell chosen for each field, and n_fields.

    Each field takes its leftmost unambiguous match; 'amount' then fills TotalCost and 'no'
    ItemNumber if still open; the leftmost leftover ambiguous cell fills Quantity if open. Each
    field column is a struct (col_idx, value) or null.
    """
    spark = cells.sparkSession
    vocab = F.broadcast(vocabulary(spark))  # 42 fixed rows
    matched = (
        cells.where(F.col("row_idx") < HEADER_SCAN_ROWS)
        .select(*SHEET_KEY, "row_idx", "col_idx", "value", header_key("value").alias("word"))
        .join(vocab, "word")
    )
    cell = F.struct("col_idx", "value")
    aggs = [F.min(F.when(~F.col("ambiguous") & (F.col("field") == f), cell)).alias(f"plain_{f}") for f in FIELDS]
    aggs += [F.array_sort(F.collect_list(F.when(F.col("word") == w, cell))).alias(f"amb_{w}") for w in AMBIGUOUS_WORDS]
    per_row = matched.groupBy(*SHEET_KEY, "row_idx").agg(*aggs)

    amount, no = F.col("amb_amount"), F.col("amb_no")
    total = F.coalesce(F.col("plain_TotalCost"), F.get(amount, 0))
    item = F.coalesce(F.col("plain_ItemNumber"), F.get(no, 0))
    left_amount = F.when(F.col("plain_TotalCost").isNotNull(), F.get(amount, 0)).otherwise(F.get(amount, 1))
    left_no = F.when(F.col("plain_ItemNumber").isNotNull(), F.get(no, 0)).otherwise(F.get(no, 1))
    leftover = F.when(left_amount.isNull(), left_no).when(left_no.isNull(), left_amount).otherwise(F.least(left_amount, left_no))
    chosen = {f: F.col(f"plain_{f}") for f in FIELDS}
    chosen["TotalCost"] = total
    chosen["ItemNumber"] = item
    chosen["Quantity"] = F.coalesce(F.col("plain_Quantity"), leftover)
    out = per_row.select(*SHEET_KEY, "row_idx", *[v.alias(f) for f, v in chosen.items()])
    n_fields = sum((F.col(f).isNotNull().cast("int") for f in FIELDS), F.lit(0))
    return out.withColumn("n_fields", n_fields)


def _best_header_rows(candidates: DataFrame) -> DataFrame:
    """The row with most fields (at least two) per sheet, earliest on ties, with its field cells."""
    best = F.max(F.struct(F.col("n_fields"), (-F.col("row_idx")).alias("neg_row"),
                          *[F.col(f) for f in FIELDS]))
    return (
        candidates.where(F.col("n_fields") >= 2)
        .groupBy(*SHEET_KEY).agg(best.alias("b"))
        .select(*SHEET_KEY, (-F.col("b.neg_row")).alias("header_row"), F.col("b.n_fields").alias("n_fields"),
                *[F.col(f"b.{f}").alias(f) for f in FIELDS])
    )


def header_detect(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sheet: whether it holds a priced table and which of its first 20 rows is the header."""
    best = _best_header_rows(header_candidates(cells))
    return (
        sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY)
        .join(by_key(best.select(*SHEET_KEY, "header_row", "n_fields")), SHEET_KEY, "left")
        .select(*SHEET_KEY, F.col("header_row").isNotNull().alias("table_found"), "header_row",
                F.coalesce("n_fields", F.lit(0)).alias("n_fields"))
    )


def column_roles(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sheet with a header row: one row per field filled in it, with its column and header text."""
    best = _best_header_rows(header_candidates(cells)).join(
        by_key(sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY)), SHEET_KEY, "left_semi")
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("cell")) for f in FIELDS]))
    return (
        best.select(*SHEET_KEY, stacked.alias("e"))
        .where(F.col("e.cell").isNotNull())
        .select(*SHEET_KEY, F.col("e.field").alias("field"), F.col("e.cell.col_idx").alias("col_idx"),
                F.col("e.cell.value").alias("header"))
    )


def rule_layouts(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Rule layouts in the shape of parsed model layouts: header_row and an ordered mapping of
    (ord, header, field) with ord by column, plus the resolved field columns."""
    roles = column_roles(sheets, cells)
    detected = header_detect(sheets, cells).where(F.col("table_found"))
    mapping = roles.groupBy(*SHEET_KEY).agg(
        F.array_sort(F.collect_list(F.struct("col_idx", "header", "field"))).alias("m"))
    return (
        detected.join(by_key(mapping), SHEET_KEY, "left")
        .select(*SHEET_KEY, "header_row",
                F.transform(F.coalesce("m", F.array()), lambda e, i: F.struct(
                    i.alias("ord"), e["header"].alias("header"), e["field"].alias("field"),
                    e["col_idx"].alias("col_idx"))).alias("mapping"))
    )


def _first_discipline(text):
    """The first discipline keyword, in priority order, contained in ``text`` (ignoring case)."""
    lowered = F.lower(text)
    out = F.lit(None).cast("string")
    for d in reversed(DISCIPLINES):
        out = F.when(F.contains(lowered, F.lit(d)), F.lit(d)).otherwise(out)
    return out


def section_extract(sheets: DataFrame, cells: DataFrame, paths: DataFrame) -> DataFrame:
    """One section per sheet whose rule layout maps Quantity and UnitRate, in a valid-path workbook.

    Name: the first bill title above the header (without its number) and the sheet name, or the
    sheet name alone. Discipline: first keyword in the sheet name, else in rows 0-19 in reading
    order. Cost is unknown (null).
    """
    roles = column_roles(sheets, cells)
    accepted = (
        roles.groupBy(*SHEET_KEY)
        .agg(F.bool_or(F.col("field") == "Quantity").alias("q"), F.bool_or(F.col("field") == "UnitRate").alias("r"))
        .where(F.col("q") & F.col("r")).select(*SHEET_KEY)
        .join(by_key(header_detect(sheets, cells).select(*SHEET_KEY, "header_row")), SHEET_KEY)
        .join(sheets.select(*SHEET_KEY, "sheet_name"), SHEET_KEY)
        .join(by_key(paths.where(F.col("status") == "ok").select("file_path", "project_id")), "file_path")
    )
    accepted = by_key(accepted)
    top = cells.where(F.col("row_idx") < HEADER_SCAN_ROWS).join(
        accepted.select(*SHEET_KEY, "header_row"), SHEET_KEY, "left_semi")
    title = (
        top.join(accepted.select(*SHEET_KEY, "header_row"), SHEET_KEY)
        .where((F.col("row_idx") < F.col("header_row")) & F.col("value").rlike(BILL_TITLE))
        .groupBy(*SHEET_KEY)
        .agg(F.min(F.struct("row_idx", "col_idx", F.regexp_extract("value", BILL_TITLE, 1).alias("t"))).alias("m"))
        .select(*SHEET_KEY, strip_ws(F.col("m.t")).alias("title"))
    )
    cell_discipline = (
        top.withColumn("d", _first_discipline(F.col("value")))
        .where(F.col("d").isNotNull())
        .groupBy(*SHEET_KEY).agg(F.min(F.struct("row_idx", "col_idx", "d")).alias("m"))
        .select(*SHEET_KEY, F.col("m.d").alias("cell_discipline"))
    )
    return (
        accepted.join(by_key(title), SHEET_KEY, "left").join(by_key(cell_discipline), SHEET_KEY, "left")
        .select(
            *SHEET_KEY, "project_id",
            F.when(F.col("title").isNotNull(), F.concat_ws("_", "title", "sheet_name"))
            .otherwise(F.col("sheet_name")).alias("section_name"),
            F.coalesce(_first_discipline(F.col("sheet_name")), F.col("cell_discipline")).alias("discipline"),
            F.lit(None).cast("decimal(18,2)").alias("cost"),
        )
    )


def project_info_extract(current: DataFrame, sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Project name, description, category and cost read from the top of each workbook's first sheet.

    One row per current readable workbook with sheets. Name: the first cell (rows 0-14, reading
    order) mentioning a project word, else the file stem. Description: the other non-blank cells
    above the header row. Category and cost: the cell right of a 'category' / 'total cost' or
    'budget' label.
    """
    unreadable = sheets.where(F.col("sheet_index").isNull()).select("file_path")
    first_sheet = (
        sheets.where(F.col("sheet_index").isNotNull())
        .join(current.select("file_path"), "file_path", "left_semi")
        .join(unreadable, "file_path", "left_anti")
        .groupBy("file_path").agg(F.min("sheet_index").alias("sheet_index"))
    )
    headers = header_detect(sheets, cells).select(*SHEET_KEY, "header_row")
    top = (
        cells.where(F.col("row_idx") < 15)
        .join(first_sheet, SHEET_KEY, "left_semi")
        .select(*SHEET_KEY, "row_idx", "col_idx", strip_ws("value").alias("text"))
        .where(F.col("text") != "")
        .join(headers, SHEET_KEY, "left")
    )
    lowered = F.lower("text")
    mentions = F.lit(False)
    for w in PROJECT_WORDS:
        mentions = mentions | F.contains(lowered, F.lit(w))
    pos = F.struct("row_idx", "col_idx")
    marks = top.select(
        *SHEET_KEY, "row_idx", "col_idx", "text", "header_row",
        mentions.alias("is_name"),
        lowered.startswith("category").alias("is_category"),
        (lowered.startswith("total cost") | lowered.startswith("budget")).alias("is_cost"),
    )
    name = marks.where("is_name").groupBy(*SHEET_KEY).agg(F.min(F.struct("row_idx", "col_idx", "text")).alias("n"))
    labels = (
        marks.groupBy(*SHEET_KEY).agg(
            F.min(F.when(F.col("is_category"), pos)).alias("cat_pos"),
            F.min(F.when(F.col("is_cost"), pos)).alias("cost_pos"))
    )
    right = marks.select(*SHEET_KEY, F.struct("row_idx", (F.col("col_idx") - 1).alias("col_idx")).alias("left_pos"),
                         F.col("text").alias("right_text"))
    category = labels.join(right, (labels.file_path == right.file_path) & (labels.sheet_index == right.sheet_index)
                           & (labels.cat_pos == right.left_pos)).select(labels.file_path, F.col("right_text").alias("project_category"))
    cost_text = F.regexp_replace("right_text", ",", "")
    cost = labels.join(right, (labels.file_path == right.file_path) & (labels.sheet_index == right.sheet_index)
                       & (labels.cost_pos == right.left_pos)).select(
        labels.file_path, F.when(is_number_text(cost_text), cost_text.try_cast("double")).alias("total_cost"))
    described = (
        marks.join(name.select(*SHEET_KEY, F.col("n.row_idx").alias("n_row"), F.col("n.col_idx").alias("n_col")),
                   SHEET_KEY, "left")
        .where((F.col("header_row").isNull() | (F.col("row_idx") < F.col("header_row")))
               & ~((F.col("row_idx") == F.col("n_row")) & (F.col("col_idx") == F.col("n_col"))).eqNullSafe(True))
        .groupBy("file_path")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row_idx", "col_idx", "text"))),
                                      lambda e: e["text"]), " ").alias("project_description"))
    )
    return (
        first_sheet.select("file_path")
        .join(name.select("file_path", F.col("n.text").alias("name_text")), "file_path", "left")
        .join(described, "file_path", "left")
        .join(category, "file_path", "left")
        .join(cost, "file_path", "left")
        .select(
            "file_path",
            F.coalesce("name_text", file_stem(F.element_at(F.split("file_path", "/"), -1))).alias("project_name"),
            F.coalesce("project_description", F.lit("")).alias("project_description"),
            "project_category",
            "total_cost",
        )
    )


def sheet_profile(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Cell counts, populated extent and numeric share of each decoded sheet."""
    stats = cells.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("row_idx").alias("n_rows_used"),
        F.min("row_idx").alias("first_row"),
        F.max("row_idx").alias("last_row"),
        F.max("col_idx").alias("max_col"),
        F.count_if(numeric_cell("value")).alias("n_numeric"),
    )
    return (
        sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY, "sheet_name")
        .join(stats, SHEET_KEY, "left")
        .select(*SHEET_KEY, "sheet_name",
                F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
                F.coalesce("n_rows_used", F.lit(0)).alias("n_rows_used"),
                "first_row", "last_row", "max_col",
                F.coalesce("n_numeric", F.lit(0)).alias("n_numeric"),
                F.coalesce(F.col("n_cells") == 0, F.col("n_cells").isNull()).alias("is_empty"))
    )


def sheet_preview(sheets: DataFrame, cells: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of each sheet as text: row number, then a tab and the cell text for
    every column up to the sheet's last used column; lines joined by newlines."""
    extent = cells.groupBy(*SHEET_KEY).agg((F.max("col_idx") + 1).alias("n_cols"), F.max("row_idx").alias("last_row"))
    rows = (
        cells.where(F.col("row_idx") < n)
        .groupBy(*SHEET_KEY, "row_idx").agg(F.map_from_entries(F.collect_list(F.struct("col_idx", "value"))).alias("vals"))
    )
    base = (
        sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY, "sheet_name")
        .join(extent, SHEET_KEY, "left")
    )
    grid = (
        base.where(F.col("n_cols").isNotNull())
        .select(*SHEET_KEY, "n_cols",
                F.explode(F.sequence(F.lit(0), F.least(F.lit(n), F.col("last_row") + 1) - 1)).alias("row_idx"))
        .join(rows, [*SHEET_KEY, "row_idx"], "left")
        .select(*SHEET_KEY, "row_idx", F.concat(
            F.col("row_idx").cast("string"),
            F.array_join(F.transform(F.sequence(F.lit(0), F.col("n_cols") - 1),
                                     lambda c: F.concat(F.lit("\t"), F.coalesce(F.try_element_at("vals", c), F.lit("")))), "")
        ).alias("line"))
        .groupBy(*SHEET_KEY).agg(F.array_sort(F.collect_list(F.struct("row_idx", "line"))).alias("lines"))
    )
    return (
        base.join(grid, SHEET_KEY, "left")
        .select(*SHEET_KEY, "sheet_name",
                F.coalesce(F.array_join(F.transform("lines", lambda e: e["line"]), "\n"), F.lit("")).alias("preview"),
                F.when(F.col("lines").isNull(), F.lit(0)).otherwise(F.size("lines")).cast("int").alias("n_lines"))
    )


def layout_agreement(rule_headers: DataFrame, rule_roles: DataFrame, model_layouts: DataFrame) -> DataFrame:
    """Rule layout against model layout for every sheet both describe: header rows and field sets."""
    rule_fields = rule_roles.groupBy(*SHEET_KEY).agg(F.array_sort(F.collect_set("field")).alias("rule_fields"))
    model = model_layouts.select(
        *SHEET_KEY,
        F.when(F.col("status") == "ok", F.col("header_row")).alias("model_header_row"),
        F.array_sort(F.array_distinct(F.transform(F.coalesce("mapping", F.array()), lambda e: e["field"]))).alias("model_fields"),
    )
    empty = F.array().cast("array<string>")
    return (
        rule_headers.select(*SHEET_KEY, F.col("header_row").alias("rule_header_row"))
        .join(model, SHEET_KEY)
        .join(rule_fields, SHEET_KEY, "left")
        .select(*SHEET_KEY, "rule_header_row", "model_header_row",
                F.col("rule_header_row").eqNullSafe(F.col("model_header_row")).alias("same_header"),
                F.coalesce("rule_fields", empty).alias("rule_fields"),
                F.coalesce(F.filter("model_fields", lambda f: f.isNotNull()), empty).alias("model_fields"))
        .withColumn("same_fields", F.col("rule_fields") == F.col("model_fields"))
    )
