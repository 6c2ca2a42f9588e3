"""Laws on the shared tables: replays add nothing, every merged row is accounted for."""

import os

import pytest

from tabulon import jobs
from tabulon.plans.ingest import IngestRun


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reject_counts_add_up(spark, root):
    for r in jobs.reject_counts(spark, root).collect():
        assert r.n_merged == (r.n_missing_total + r.n_invalid_total + r.n_missing_id + r.n_schema + r.n_orphan + r.n_loaded)


def test_replay_adds_nothing(spark, root, tmp_path):
    run = IngestRun(spark, root, run_ts=jobs.DEFAULT_RUN_TS)
    first = run.run(str(tmp_path))
    n_items, n_sections, n_projects = first["items"].count(), first["sections"].count(), first["projects"].count()
    second = IngestRun(spark, root, run_ts=jobs.DEFAULT_RUN_TS).run(str(tmp_path))
    assert (second["items"].count(), second["sections"].count(), second["projects"].count()) == (n_items, n_sections, n_projects)
    assert n_items > 0


def test_every_file_has_one_report(spark, root):
    report = jobs.file_report(spark, root)
    assert report.count() == report.select("file_path").distinct().count() == jobs.path_metadata(spark, root).count()


def test_sheet_preview_lines(spark, root):
    # Cell text may itself hold line breaks, so lines are found by their leading row number.
    import re
    for r in jobs.sheet_preview(spark, root).collect():
        starts = re.findall(r"(?:^|\n)(\d+)\t", r.preview)
        assert r.n_lines <= 20 and (r.preview == "") == (r.n_lines == 0)
        assert [int(s) for s in starts][: r.n_lines] == list(range(r.n_lines))


def test_partitioned_tables_have_few_files(spark, tmp_path):
    from tabulon.sources.targets import write_table

    rows = spark.range(400).selectExpr("id", "concat('k', id % 5) AS key").repartition(8)
    assert write_table(rows, str(tmp_path / "t"), ["key"]).count() == 400
    assert len(list((tmp_path / "t").glob("key=*/*.parquet"))) < 5 + 8
