"""Sheet reports of the two layout sources."""

import os

from pyspark.sql import functions as F

from tabulon import jobs


def test_rule_sheet_report_agrees_with_rule_ingest(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    report = jobs.sheet_report_rules(spark, root)
    model_report = jobs.sheet_report(spark, root)
    assert report.columns == model_report.columns
    keys = lambda df: sorted((r.file_path, r.sheet_index) for r in df.select("file_path", "sheet_index").collect())
    assert keys(report) == keys(model_report)
    loaded = {r.reason: r.n for r in report.groupBy("reason").agg(F.sum("records_loaded").alias("n")).collect()}
    assert sum(loaded.values()) == loaded.get("ok", 0) == jobs.boq_ingest_rules(spark, root).count()
    assert {r.reason for r in report.collect()} <= {"ok", "empty", "no_header", "empty_mapping", "missing_required"}
