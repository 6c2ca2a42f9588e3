"""File events: current versions, late landings and path metadata against brute force."""

import datetime as dt

from builders import LANDED
from tabulon.operators import files


def ts(m):
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m)


EVENTS = [
    ("docs/A/2024/P/x.xlsx", ts(0), ts(1), 1, "h0"),
    ("docs/A/2024/P/x.xlsx", ts(10), ts(11), 1, "h1"),
    ("docs/A/2024/P/x.xlsx", ts(10), ts(11), 1, "h1"),    # replay
    ("docs/A/2024/P/x.xlsx", ts(5), ts(20), 1, "h5"),     # older revision arriving late
    ("docs/A/2024/P/y.XLSX", ts(0), ts(1), 1, "h0"),
    ("docs/A/2024/P/z.csv", ts(0), ts(1), 1, "hz"),
    ("docs/A/x.xlsx", ts(0), ts(1), 1, "hs"),
    ("docs/A/2024/P/Q/x.xlsm", ts(0), ts(1), 1, "hd"),
]


def test_latest_and_late(spark):
    events = spark.createDataFrame(EVENTS, LANDED)
    latest = {r.file_path: r for r in files.latest_file_versions(events).collect()}
    x = latest["docs/A/2024/P/x.xlsx"]
    assert (x.content_hash, x.n_events, x.n_versions) == ("h1", 4, 3)
    late = files.late_landings(events).collect()
    assert [(r.content_hash, r.newer_modified_at, r.lag_seconds) for r in late] == [("h5", ts(10).replace(tzinfo=None), 15 * 60)]


def test_scan_and_paths(spark):
    events = spark.createDataFrame(EVENTS, LANDED)
    assert files.workbook_scan(events).count() == 7
    paths = {r.file_path: r for r in files.path_metadata(files.current_workbooks(events)).collect()}
    assert paths["docs/A/2024/P/y.XLSX"].project_id == "A_2024_P"
    assert paths["docs/A/x.xlsx"].status == "bad_path" and paths["docs/A/2024/P/Q/x.xlsm"].status == "bad_path"
    assert "docs/A/2024/P/z.csv" not in paths
