"""Item rules and thousands separators of the ingest."""

import os
from collections import defaultdict
from decimal import Decimal as D

from builders import T0, grid_cells, layout_reply, tables

from tabulon import jobs

MAPPING = {"No": "ItemNumber", "Description": "Description", "Qty": "Quantity", "Rate": "UnitRate", "Total": "TotalCost"}


def test_hand_written_bill(spark, tmp_tables):
    path, empty = "docs/Qatar/2025/P1/a.xlsx", "docs/Qatar/2025/P1/empty.xlsx"
    grid = [list(MAPPING), ["1.1", "Dig", "2", "3", "6"], ["A", "Paint", "1,200", "0.335", "402"], ["-", "Heading", None, None, "5"], ["(b)", "Wall", "1", "1,000.5", "9"]]
    root = tmp_tables(**tables(
        spark, grid_cells(path, 0, "Bill", grid), [(path, 0, "Bill", 5, 5, None), (empty, 0, "None", 0, 0, None)], [layout_reply(path, 0, 0, MAPPING)],
        [(path, T0, T0, 1, "h"), (empty, T0, T0, 1, "e")]))
    got = {(os.path.basename(r.file_path), r.item_rule, r.thousands): (r.n_items, r.total_cost, r.priced_cost) for r in jobs.ingest_options_compare(spark, root).collect()}
    assert got == {
        # Rates are stored with two decimals: 0.335 is 0.34.
        ("a.xlsx", "letter", False): (1, D(402), D(0)),
        ("a.xlsx", "letter", True): (1, D(402), D(408)),
        ("a.xlsx", "numbered", False): (3, D(417), D(6)),
        ("a.xlsx", "numbered", True): (3, D(417), D("1414.50")),
        **{("empty.xlsx", rule, t): (0, D(0), D(0)) for rule in ("letter", "numbered") for t in (False, True)},
    }


def test_defaults_equal_the_load(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    loaded = defaultdict(lambda: [0, D(0)])
    for r in jobs.load_items(spark, root).collect():
        loaded[r.file_path][0] += 1
        loaded[r.file_path][1] += r.total_cost or 0
    rows = jobs.ingest_options_compare(spark, root).where("item_rule = 'letter' and not thousands").collect()
    assert {r.file_path: [r.n_items, r.total_cost] for r in rows if r.n_items} == dict(loaded)
