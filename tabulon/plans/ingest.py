"""The ingest job: landed workbooks to projects, sections and items targets, with a report row for
every sheet and file and a reject row, with stage and reason, for every item lost on the way.

``IngestRun`` builds each intermediate table once, lazily, so a single query (say heading_merge)
plans only what it needs, while the full job reuses them. Layouts and extracted rows, from which all
later steps start, are written to the run's folder, so that the cells are gone through once. Layouts come from the model's stored
replies (``layouts="model"``) or from the rules (``layouts="rules"``).
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import extract as X
from tabulon.operators import files, layout, replies
from tabulon.session import run_dir
from tabulon.sources.tables import Tables, by_key
from tabulon.sources.targets import exists, insert_if_absent, read_target, write_table

SHEET_KEY = ["file_path", "sheet_index"]
ROW_KEY = ["file_path", "sheet_index", "row_idx"]
ID_SEPARATOR = "\u001f"
# Sheet outcomes that count as failures; the others succeed even when they load nothing.
FAILED_SHEET_REASONS = ["empty", "model_error", "malformed", "no_table", "null_analysis"]

PROJECT_COLUMNS = ["project_id", "total_cost", "project_description", "project_date", "project_category",
                   "source_filename", "project_oriented_country", "project_name", "file_path",
                   "created_date", "last_modified"]
SECTION_COLUMNS = ["section_id", "project_id", "section_name", "cost", "discipline", "source_file",
                   "created_date", "last_modified", "file_path", "sheet_index"]
ITEM_COLUMNS = ["item_id", "project_id", "section_id", "sheet_name", "source_row", "item_number", "description",
                "quantity", "unit", "unit_rate", "total_cost", "processed_at", "file_path", "sheet_index", "row_idx"]


def section_id(file_path="file_path", content_hash="content_hash", sheet_index="sheet_index"):
    """Deterministic section key (32 hex characters) of the workbook version and sheet."""
    return F.md5(F.concat_ws(ID_SEPARATOR, F.col(file_path), F.col(content_hash), F.col(sheet_index).cast("string")))


def item_id():
    """Deterministic item key (32 hex characters): the section's inputs and the row."""
    return F.md5(F.concat_ws(ID_SEPARATOR, F.col("file_path"), F.col("content_hash"),
                             F.col("sheet_index").cast("string"), F.col("row_idx").cast("string")))


class IngestRun:
    """One ingest run over the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layouts: str = "model",
                 run_ts: dt.datetime | None = None, tables: Tables | None = None,
                 events: DataFrame | None = None, item_rule: str = "letter", thousands: bool = False):
        """``item_rule`` tells items from headings (extract.ITEM_RULES); ``thousands`` reads commas in
        quantities and rates as thousands separators instead of taking such numbers as 0."""
        if layouts not in ("model", "rules"):
            raise ValueError("layouts must be 'model' or 'rules'")
        if item_rule not in X.ITEM_RULES:
            raise ValueError(f"item_rule must be one of {', '.join(X.ITEM_RULES)}")
        self.spark = spark
        self.tables = tables or Tables(spark, root)
        self.mode = layouts
        self.run_ts = run_ts
        self.item_rule = item_rule
        self.thousands = thousands
        self._events = events

    @cached_property
    def folder(self) -> str:
        """Where the run writes its intermediate tables."""
        return run_dir(self.spark, "run")

    def _written(self, rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows, os.path.join(self.folder, name))

    # ---- files and paths -------------------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        return self._events if self._events is not None else self.tables.landed_files()

    @cached_property
    def workbooks(self) -> DataFrame:
        """Current version of every workbook path with its path metadata (one aggregate)."""
        return by_key(files.path_metadata(files.current_workbooks(self.events), keep=["modified_at", "content_hash"]))

    @cached_property
    def current(self) -> DataFrame:
        return self.workbooks.select("file_path", "modified_at", "content_hash")

    @cached_property
    def paths(self) -> DataFrame:
        return self.workbooks.select(*files.PATH_COLUMNS)

    def _scoped(self, df: DataFrame) -> DataFrame:
        """Restrict a per-file table to the files of the given events (streaming micro-batches);
        over the whole event table, sheets and cells already describe the current versions."""
        if self._events is None:
            return df
        return df.join(self.current.select("file_path"), "file_path", "left_semi")

    @cached_property
    def sheets(self) -> DataFrame:
        """Sheet rows of current workbooks (error rows included)."""
        return by_key(self._scoped(self.tables.sheets()))

    @cached_property
    def cells(self) -> DataFrame:
        return self._scoped(self.tables.cells())

    @cached_property
    def stored_projects(self) -> DataFrame:
        return by_key(self.tables.stored_projects())

    @cached_property
    def new_projects(self) -> DataFrame:
        return files.new_projects(self.paths, self.current, self.stored_projects)

    # ---- layouts ---------------------------------------------------------------------------
    @cached_property
    def layouts(self) -> DataFrame:
        """Parsed layouts with the required-fields verdict: sheet key, status, header_row,
        mapping (ord, header, field), section details, sheet_name, accepted."""
        if self.mode == "model":
            return by_key(self._written(X.with_gate(replies.layout_reply_parse(self.tables.layout_replies(), self.sheets)), "layouts"))
        rules = layout.rule_layouts(self.sheets, self.cells)
        return by_key(self._written(X.with_gate(
            self.sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY, "sheet_name")
            .join(rules, SHEET_KEY, "left")
            .select(*SHEET_KEY, "sheet_name", F.lit("ok").alias("status"),
                    F.col("header_row").isNotNull().alias("table_found"), "header_row",
                    F.transform(F.coalesce("mapping", F.array()),
                                lambda e: F.struct(e["ord"].alias("ord"), e["header"].alias("header"),
                                                   e["field"].alias("field"))).alias("mapping"),
                    F.col("mapping").alias("rule_mapping"))
        ), "layouts"))

    @cached_property
    def gate(self) -> DataFrame:
        return self.layouts.where(F.col("status") == "ok").select(*X.GATE_COLUMNS)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.layouts.where("accepted")

    @cached_property
    def resolved(self) -> DataFrame:
        """Column of each field in accepted sheets."""
        if self.mode == "model":
            return by_key(X.header_resolve(self.accepted, self.cells))
        return (
            self.accepted.select(*SHEET_KEY, F.explode("rule_mapping").alias("e"))
            .select(*SHEET_KEY, "e.field", "e.col_idx", "e.ord", F.lit("rule").alias("tier"))
        )

    @cached_property
    def sheet_context(self) -> DataFrame:
        """Accepted sheets with header row, sheet name, project and workbook version."""
        return (
            self.accepted.select(*SHEET_KEY, "header_row", "sheet_name")
            .join(self.workbooks.select("file_path", F.when(F.col("status") == "ok", F.col("project_id")).alias("project_id"),
                                        "file_name", "content_hash"), "file_path", "left")
        )

    @cached_property
    def plan(self) -> DataFrame:
        return by_key(X.sheet_plan(self.sheet_context, self.resolved))

    # ---- items ----------------------------------------------------------------------------
    @cached_property
    def body(self) -> DataFrame:
        return X.body_values(self.cells, self.plan, context=["project_id", "sheet_name", "content_hash"])

    @cached_property
    def extracted(self) -> DataFrame:
        """Item text rows, carrying the workbook version for ids."""
        return self._written(X.item_extract(self.body, keep=["content_hash"]), "extracted")

    @cached_property
    def merged(self) -> DataFrame:
        return X.heading_merge(self.extracted, self.item_rule)

    @cached_property
    def gated(self) -> DataFrame:
        return X.with_cost_gate(X.without_separators(self.merged) if self.thousands else self.merged)

    @cached_property
    def cost_gate(self) -> DataFrame:
        return self.gated.select(*X.GATE_RESULT_COLUMNS)

    @cached_property
    def normalized(self) -> DataFrame:
        return X.item_normalize(self.gated, keep=["content_hash"])

    @cached_property
    def owned(self) -> DataFrame:
        """Gated items with what there is above them: has_section and has_parent (the section's project).
        Found per sheet, as all items of a sheet share both, and joined while the items still lie by sheet."""
        above = self.section_candidates.select(*SHEET_KEY, "project_id").join(
            self.parent_projects.withColumn("has_parent", F.lit(True)), "project_id", "left")
        above = above.select(*SHEET_KEY, F.lit(True).alias("has_section"), "has_parent")
        return self.gated.join(by_key(above), SHEET_KEY, "left")

    @cached_property
    def checked(self) -> DataFrame:
        """Typed items with their schema violations and, for schema-valid ones, orphan reason."""
        return (
            X.with_conform(X.item_normalize(self.owned, keep=["content_hash", "has_section", "has_parent"]))
            .withColumn("orphan_reason", F.when(F.col("valid"), F.when(F.col("has_parent").isNull(), F.lit("no_project"))
                                                .when(F.col("has_section").isNull(), F.lit("no_section"))))
        )

    @cached_property
    def conform(self) -> DataFrame:
        return self.checked.select(*ROW_KEY, "valid", "violations")

    # ---- sections and orphans --------------------------------------------------------------
    @cached_property
    def section_candidates(self) -> DataFrame:
        """One section per accepted sheet: id, project, name, discipline, cost."""
        ctx = self.sheet_context
        if self.mode == "model":
            details = self.accepted.select(*SHEET_KEY, "section_name", "discipline",
                                           F.round(F.col("cost").try_cast("decimal(38,6)"), 2).try_cast("decimal(18,2)").alias("cost"))
        else:
            details = layout.section_extract(self.sheets, self.cells, self.paths).select(
                *SHEET_KEY, "section_name", "discipline", "cost")
        return (
            ctx.join(by_key(details), SHEET_KEY, "left")
            .select(section_id().alias("section_id"), "project_id", "section_name",
                    F.coalesce("cost", F.lit(0).cast("decimal(18,2)")).alias("cost"), "discipline",
                    F.col("file_name").alias("source_file"), *SHEET_KEY, "content_hash")
        )

    @cached_property
    def parent_projects(self) -> DataFrame:
        return by_key(self.stored_projects.select("project_id").unionByName(self.new_projects.select("project_id")).distinct())

    @cached_property
    def orphans(self) -> DataFrame:
        """Sections without a project, and schema-valid items without their project or section."""
        parents = self.parent_projects.withColumn("has_parent", F.lit(True))
        sections = (
            self.section_candidates.select(*SHEET_KEY, "project_id")
            .join(parents, "project_id", "left")
            .select(F.lit("section").alias("kind"), *SHEET_KEY, F.lit(None).cast("int").alias("row_idx"),
                    F.when(F.col("has_parent").isNull(), F.lit("no_project")).alias("reason"))
        )
        items = self.checked.where("valid").select(F.lit("item").alias("kind"), *ROW_KEY,
                                                   F.col("orphan_reason").alias("reason"))
        return sections.unionByName(items).select("kind", *ROW_KEY, F.col("reason").isNull().alias("valid"), "reason")

    # ---- rows to load ----------------------------------------------------------------------
    def _stamp(self):
        if self.run_ts is None:
            raise ValueError("run_ts is needed to stamp loaded rows")
        return F.lit(self.run_ts).cast("timestamp")

    @cached_property
    def project_rows(self) -> DataFrame:
        ts = self._stamp()
        return self.new_projects.select(
            "project_id", F.lit(None).cast("decimal(18,2)").alias("total_cost"),
            F.lit("").alias("project_description"), F.col("start_year").alias("project_date"),
            F.lit("").alias("project_category"), F.col("file_name").alias("source_filename"),
            F.col("country").alias("project_oriented_country"), "project_name", "file_path",
            ts.alias("created_date"), ts.alias("last_modified"))

    @cached_property
    def section_rows(self) -> DataFrame:
        ts = self._stamp()
        bad = self.orphans.where((F.col("kind") == "section") & ~F.col("valid")).select(*SHEET_KEY)
        return (
            self.section_candidates.where(F.col("project_id").isNotNull())
            .join(by_key(bad), SHEET_KEY, "left_anti")
            .select("section_id", "project_id", "section_name", "cost", "discipline", "source_file",
                    ts.alias("created_date"), ts.alias("last_modified"), *SHEET_KEY)
        )

    @cached_property
    def item_rows(self) -> DataFrame:
        ts = self._stamp()
        return (
            self.checked.where(F.col("valid") & F.col("orphan_reason").isNull())
            .select(item_id().alias("item_id"), "project_id", section_id().alias("section_id"), "sheet_name",
                    "source_row", "item_number", "description",
                    F.col("quantity").try_cast("decimal(18,4)").alias("quantity"), "unit",
                    F.col("unit_rate").try_cast("decimal(18,2)").alias("unit_rate"),
                    F.col("total_cost").try_cast("decimal(18,2)").alias("total_cost"),
                    ts.alias("processed_at"), *ROW_KEY)
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Every extracted row and section that does not load, with the stage and reason that stopped
        it. Heading rows count as lost rows too: their text lives on in the items below them.
        Sections have no row_idx."""
        headings = X.heading_rows(self.extracted, self.item_rule).select(*ROW_KEY, F.lit("heading_merge").alias("stage"), F.lit("heading").alias("reason"))
        gate = self.gated.where(~F.col("accepted")).select(*ROW_KEY, F.lit("cost_gate").alias("stage"), "reason")
        schema = self.checked.where(~F.col("valid")).select(
            *ROW_KEY, F.lit("schema").alias("stage"), F.array_join("violations", ",").alias("reason"))
        orphan = self.checked.where(F.col("orphan_reason").isNotNull()).select(
            *ROW_KEY, F.lit("orphan").alias("stage"), F.col("orphan_reason").alias("reason"))
        return headings.unionByName(gate).unionByName(schema).unionByName(orphan).unionByName(self.section_rejects)

    @cached_property
    def section_rejects(self) -> DataFrame:
        """Sections that do not load for want of their project."""
        return self.orphans.where((F.col("kind") == "section") & ~F.col("valid")).select(*ROW_KEY, F.lit("section").alias("stage"), "reason")

    # ---- reports ---------------------------------------------------------------------------
    def sheet_report(self, loaded_items: DataFrame | None = None) -> DataFrame:
        """Outcome, reason and item counts of every sheet of current valid-path workbooks."""
        loaded = self.item_rows if loaded_items is None else loaded_items
        counted = self.cells.select(*SHEET_KEY).distinct().withColumn("has_cells", F.lit(True))
        processed = self.merged.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("n_merged"))
        n_loaded = loaded.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("n_loaded"))
        lay = self.layouts.select(*SHEET_KEY, "status", "header_row", "mapping", "accepted")
        ok_paths = self.paths.where(F.col("status") == "ok").select("file_path")
        reason = (
            F.when(F.col("has_cells").isNull(), F.lit("empty"))
            .when(F.col("status").isNull(), F.lit("model_error"))
            .when(F.col("status") != "ok", F.col("status"))
            .when(F.col("header_row").isNull(), F.lit("no_header"))
            .when(F.size(F.coalesce("mapping", F.array())) == 0, F.lit("empty_mapping"))
            .when(~F.coalesce("accepted", F.lit(False)), F.lit("missing_required"))
            .otherwise(F.lit("ok"))
        )
        return (
            self.sheets.where(F.col("sheet_index").isNotNull()).select(*SHEET_KEY, "sheet_name")
            .join(ok_paths, "file_path", "left_semi")
            .join(by_key(counted), SHEET_KEY, "left").join(lay, SHEET_KEY, "left")
            .join(by_key(processed), SHEET_KEY, "left").join(by_key(n_loaded), SHEET_KEY, "left")
            .withColumn("reason", reason)
            .select(*SHEET_KEY, "sheet_name",
                    (~F.col("reason").isin(*FAILED_SHEET_REASONS)).alias("success"),
                    "reason",
                    F.when(F.col("reason") == "ok", F.coalesce("n_merged", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("records_processed"),
                    F.coalesce("n_loaded", F.lit(0)).cast("bigint").alias("records_loaded"))
        )

    def file_report(self, sheet_report: DataFrame | None = None, loaded_sections: DataFrame | None = None) -> DataFrame:
        """One outcome per current workbook: ok, storage_failed, no_data, unreadable or bad_path."""
        report = self.sheet_report() if sheet_report is None else sheet_report
        sections = self.section_rows if loaded_sections is None else loaded_sections
        n_sheets = self.sheets.where(F.col("sheet_index").isNotNull()).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_sheets"))
        unreadable = self.sheets.where(F.col("sheet_index").isNull()).select("file_path").distinct().withColumn("unreadable", F.lit(True))
        n_sections = sections.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_sections"))
        sums = report.groupBy("file_path").agg(F.sum("records_processed").alias("rp"), F.sum("records_loaded").alias("rl"))
        zero = F.lit(0).cast("bigint")
        outcome = (
            F.when(F.col("status") == "bad_path", F.lit("bad_path"))
            .when(F.col("unreadable").isNotNull(), F.lit("unreadable"))
            .when((F.col("n_sections") == 0) & (F.col("records_processed") == 0), F.lit("no_data"))
            .when((F.col("records_processed") > 0) & (F.col("records_loaded") == 0), F.lit("storage_failed"))
            .otherwise(F.lit("ok"))
        )
        return (
            self.workbooks.select("file_path", "status")
            .join(n_sheets, "file_path", "left").join(unreadable, "file_path", "left")
            .join(by_key(n_sections), "file_path", "left").join(by_key(sums), "file_path", "left")
            .select("file_path", "status", "unreadable",
                    F.coalesce("n_sheets", zero).alias("n_sheets"),
                    F.coalesce("n_sections", zero).alias("n_sections"),
                    F.coalesce(F.col("rp").cast("bigint"), zero).alias("records_processed"),
                    F.coalesce(F.col("rl").cast("bigint"), zero).alias("records_loaded"))
            .withColumn("outcome", outcome)
            .select("file_path", (F.col("outcome") == "ok").alias("success"), "outcome", "n_sheets", "n_sections",
                    "records_processed", "records_loaded")
        )

    def reject_counts(self, loaded_items: DataFrame | None = None) -> DataFrame:
        """Per file: items merged, lost at each check, and loaded; the parts add up to n_merged."""
        loaded = self.item_rows if loaded_items is None else loaded_items
        merged = self.merged.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_merged"))
        gate = self.gated.groupBy("file_path").agg(
            F.count_if(F.col("reason") == "missing_total").alias("n_missing_total"),
            F.count_if(F.col("reason") == "invalid_total").alias("n_invalid_total"),
            F.count_if(F.col("reason") == "missing_id").alias("n_missing_id"))
        checks = self.checked.groupBy("file_path").agg(
            F.count_if(~F.col("valid")).alias("n_schema"),
            F.count_if(F.col("orphan_reason").isNotNull()).alias("n_orphan"))
        n_loaded = loaded.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_loaded"))
        zero = F.lit(0).cast("bigint")
        cols = ["n_missing_total", "n_invalid_total", "n_missing_id", "n_schema", "n_orphan", "n_loaded"]
        out = merged.join(self.paths.where(F.col("status") == "ok").select("file_path"), "file_path", "left_semi")
        for t in (gate, checks, n_loaded):
            out = out.join(by_key(t), "file_path", "left")
        return out.select("file_path", F.col("n_merged").cast("bigint").alias("n_merged"),
                          *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in cols])

    def compare_options(self, folder: str) -> DataFrame:
        """Per workbook what loads under each combination of item rule and thousands separators: number of
        items, their stated total, and quantity times rate, rounded per item. The cells are read once:
        layouts, extracted rows and section keys are written under ``folder`` and shared by all
        combinations. Workbooks that load nothing have zeros."""
        self.folder = folder
        shared = {name: self._written(getattr(self, name), name) for name in ("section_candidates", "parent_projects")}
        shared["extracted"] = self.extracted
        priced = F.round(F.col("quantity") * F.col("unit_rate"), 2)
        total = lambda value: F.sum(value).cast("decimal(38,2)")
        loaded = None
        for rule in X.ITEM_RULES:
            for thousands in (False, True):
                run = IngestRun(self.spark, "", self.mode, self.run_ts, self.tables, self._events, rule, thousands)
                run.__dict__.update(shared)
                sums = run.item_rows.groupBy("file_path").agg(
                    F.count(F.lit(1)).alias("n_items"), total("total_cost").alias("total_cost"), total(priced).alias("priced_cost"))
                sums = sums.select("file_path", F.lit(rule).alias("item_rule"), F.lit(thousands).alias("thousands"), "n_items", "total_cost", "priced_cost")
                loaded = sums if loaded is None else loaded.unionByName(sums)
        options = F.array(*[F.struct(F.lit(r).alias("item_rule"), F.lit(t).alias("thousands")) for r in X.ITEM_RULES for t in (False, True)])
        zero = F.lit(0).cast("decimal(38,2)")
        return (
            self.paths.where("status = 'ok'").select("file_path", F.inline(options))
            .join(by_key(loaded), ["file_path", "item_rule", "thousands"], "left")
            .select("file_path", "item_rule", "thousands", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("total_cost", zero).alias("total_cost"), F.coalesce("priced_cost", zero).alias("priced_cost"))
        )

    # ---- the whole job ---------------------------------------------------------------------
    def materialize(self, folder: str) -> None:
        """Write the run's intermediate tables under ``folder``, gated items and item ledger included, and
        use the written tables from here on: every load and report reads them instead of recomputing the
        chain, and a lost executor recomputes from these files, not from the raw cells."""
        self.folder = folder
        if "owned" not in self.__dict__:
            self.owned = write_table(self.owned, os.path.join(folder, "gated"))
            self.gated = self.merged = self.owned
        if "checked" not in self.__dict__:
            self.checked = write_table(self.checked, os.path.join(folder, "checked"))

    def run(self, target: str) -> dict[str, DataFrame]:
        """Load projects, sections and items into the targets under ``target`` (parents first) and
        write this run's reports and rejects. Returns the targets and reports as read back."""
        spark = self.spark
        run_tag = self.run_ts.strftime("%Y%m%dT%H%M%S") if self.run_ts else "run"
        scratch = os.path.join(target, "_runs", run_tag)
        self.materialize(os.path.join(scratch, "work"))
        projects_path = os.path.join(target, "projects")
        sections_path = os.path.join(target, "sections")
        items_path = os.path.join(target, "items")
        if not exists(spark, projects_path):
            self.stored_projects.select(*PROJECT_COLUMNS).write.mode("append").parquet(projects_path)
        insert_if_absent(spark, self.project_rows, projects_path, ["project_id"])
        insert_if_absent(spark, self.section_rows, sections_path, ["section_id"])
        insert_if_absent(spark, self.item_rows, items_path, ["item_id"])
        items = read_target(spark, items_path)
        sections = read_target(spark, sections_path)
        this_run_items = items.join(self.item_rows.select("item_id").hint("merge"), "item_id", "left_semi")
        this_run_sections = sections.join(self.section_rows.select("section_id").hint("merge"), "section_id", "left_semi")
        sheet_report = write_table(self.sheet_report(this_run_items), os.path.join(scratch, "sheet_report"))
        file_report = write_table(self.file_report(sheet_report, this_run_sections), os.path.join(scratch, "file_report"))
        rejects = write_table(self.rejects, os.path.join(scratch, "rejects"))
        return {
            "projects": read_target(spark, projects_path),
            "sections": sections,
            "items": items,
            "sheet_report": sheet_report,
            "file_report": file_report,
            "rejects": rejects,
        }
