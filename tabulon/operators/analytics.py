"""Reports over the loaded targets and the item export: cost roll-ups, cubes, top items, price
checks and approximate statistics.

All are aggregates with partial (map-side) aggregation; grouping sets use Spark's Expand, and the
per-project top-k is a ranked window whose limit Spark applies before the shuffle, so one very
large project costs k rows per map task rather than all its items in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.text import normalize_description, normalize_unit, strip_ws


def unit_normalize_report(items: DataFrame) -> DataFrame:
    """Each raw unit spelling with its normalized unit and item count."""
    return items.groupBy("unit").agg(F.count(F.lit(1)).alias("n_items")).select(
        "unit", normalize_unit(F.col("unit")).alias("unit_norm"), "n_items")


def priced_like_work(items: DataFrame) -> DataFrame:
    """Items with a positive rate, keyed by normalized description and unit."""
    return items.where(F.col("unit_rate") > 0).withColumn("desc_norm", normalize_description("description")) \
        .withColumn("unit_norm", normalize_unit("unit"))


def unit_rate_stats(items: DataFrame) -> DataFrame:
    """Count, range, mean and exact median rate per (normalized description, normalized unit)."""
    rate = F.col("unit_rate")
    return priced_like_work(items).groupBy("desc_norm", "unit_norm").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(rate).cast("double").alias("min_rate"),
        F.max(rate).cast("double").alias("max_rate"),
        (F.sum(rate).cast("double") / F.count(F.lit(1))).alias("mean_rate"),
        F.percentile(rate.cast("double"), F.lit(0.5)).alias("median_rate"),
    )


def rate_outliers(items: DataFrame, factor: float = 10.0, min_n: int = 5) -> DataFrame:
    """Items priced more than ``factor`` times above or below the median rate of like work."""
    stats = unit_rate_stats(items).where(F.col("n") >= min_n).select("desc_norm", "unit_norm", "median_rate")
    rate = F.col("unit_rate").cast("double")
    return (
        priced_like_work(items).join(stats, ["desc_norm", "unit_norm"])
        .where((rate > factor * F.col("median_rate")) | (rate < F.col("median_rate") / factor))
        .select("file_path", "sheet_index", "row_idx", "project_id", "desc_norm", "unit_norm",
                rate.alias("unit_rate"), "median_rate", (rate / F.col("median_rate")).alias("ratio"))
    )


def unit_rate_quantiles_approx(items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile rate per normalized unit (rank error about
    1/accuracy), with the exact count."""
    q = F.percentile_approx("unit_rate", [0.1, 0.5, 0.9], accuracy)
    return (
        items.where(F.col("unit_rate") > 0).withColumn("unit_norm", normalize_unit("unit"))
        .groupBy("unit_norm").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("unit_norm", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def distinct_descriptions_approx(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact item count and HyperLogLog estimate of distinct trimmed descriptions per project."""
    return (
        items.where(F.col("description").isNotNull())
        .groupBy("project_id").agg(
            F.count(F.lit(1)).alias("n_items"),
            F.approx_count_distinct(strip_ws("description"), rsd).alias("n_distinct_est"))
    )


def top_cost_items(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive items of each project (ties by file, sheet, row)."""
    order = Window.partitionBy("project_id").orderBy(
        F.col("total_cost").desc(), "file_path", "sheet_index", "row_idx")
    return (
        items.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("project_id", F.col("rank").cast("int").alias("rank"), "file_path", "sheet_index", "row_idx",
                "item_number", "description", "total_cost")
    )


def total_mismatch(items: DataFrame, rel: float = 0.01, abs_tol: float = 0.01) -> DataFrame:
    """Items whose stated total differs from quantity times rate by more than both tolerances."""
    expected = F.round(F.col("quantity") * F.col("unit_rate"), 2).cast("decimal(38,2)")
    diff = (F.col("total_cost") - F.col("expected")).cast("decimal(38,2)")
    return (
        items.where((F.col("quantity") != 0) & (F.col("unit_rate") != 0))
        .withColumn("expected", expected)
        .withColumn("diff", diff)
        .where((F.abs("diff") > F.lit(abs_tol)) & (F.abs("diff") > F.lit(rel) * F.abs("expected")))
        .select("file_path", "sheet_index", "row_idx", "project_id", "quantity", "unit_rate", "total_cost",
                "expected", "diff")
    )


def project_cost_rollup(items: DataFrame, sections: DataFrame) -> DataFrame:
    """Item totals and priced totals per section, per project and overall (a rollup)."""
    priced = F.round(F.col("quantity") * F.col("unit_rate"), 2)
    rolled = (
        items.rollup("project_id", "section_id")
        .agg(F.count(F.lit(1)).alias("n_items"),
             F.sum("total_cost").cast("decimal(38,2)").alias("total_cost"),
             F.sum(priced).cast("decimal(38,2)").alias("priced_cost"),
             F.grouping_id().alias("gid"))
    )
    level = F.when(F.col("gid") == 0, "section").when(F.col("gid") == 1, "project").otherwise("all")
    names = sections.select("section_id", "section_name")
    return (
        rolled.join(names, "section_id", "left")
        .select(level.alias("level"), "project_id", "section_id",
                F.when(F.col("gid") == 0, F.col("section_name")).alias("section_name"),
                "n_items", "total_cost", "priced_cost")
    )


def discipline_cost_summary(items: DataFrame, sections: DataFrame, paths: DataFrame) -> DataFrame:
    """Loaded cost in all eight groupings of country, start year and section discipline."""
    joined = (
        items.select("section_id", "file_path", "project_id", "total_cost")
        .join(sections.select("section_id", F.coalesce(F.lower("discipline"), F.lit("unknown")).alias("discipline")),
              "section_id")
        .join(paths.select("file_path", "country", "start_year"), "file_path")
    )
    return (
        joined.cube("country", "start_year", "discipline")
        .agg(F.grouping("country").alias("gc"), F.grouping("start_year").alias("gy"), F.grouping("discipline").alias("gd"),
             F.count_distinct("project_id").alias("n_projects"), F.count(F.lit(1)).alias("n_items"),
             F.sum("total_cost").cast("decimal(38,2)").alias("total_cost"))
        .select("country", "start_year", "discipline",
                (F.col("gc") == 0).alias("country_grouped"), (F.col("gy") == 0).alias("year_grouped"),
                (F.col("gd") == 0).alias("discipline_grouped"), "n_projects", "n_items", "total_cost")
    )


def empty_projects(projects: DataFrame, sections: DataFrame, items: DataFrame, paths: DataFrame,
                   stored_projects: DataFrame) -> DataFrame:
    """Projects of the projects target without any loaded item, with file and section counts."""
    n_files = paths.where(F.col("status") == "ok").groupBy("project_id").agg(F.count(F.lit(1)).alias("n_files"))
    n_sections = sections.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_sections"))
    stored = stored_projects.select("project_id").withColumn("stored_before", F.lit(True))
    zero = F.lit(0).cast("bigint")
    return (
        projects.select("project_id").join(items.select("project_id"), "project_id", "left_anti")
        .join(n_files, "project_id", "left").join(n_sections, "project_id", "left").join(stored, "project_id", "left")
        .select("project_id", F.coalesce("n_files", zero).alias("n_files"),
                F.coalesce("n_sections", zero).alias("n_sections"),
                F.coalesce("stored_before", F.lit(False)).alias("stored_before"))
    )
