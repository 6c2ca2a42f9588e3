"""Peer rates against the plain median over all other projects' items."""

import os
import random
import re
from collections import defaultdict
from statistics import median

import pytest

from tabulon import jobs
from tabulon.operators.benchmark import project_benchmark

ITEMS = "item_id string, project_id string, description string, unit string, quantity double, unit_rate double"


def _brute_force(items):
    seen, work = {}, defaultdict(list)
    for r in items:
        if r.project_id is not None and 0 < (r.quantity or 0) < float("inf") and 0 < (r.unit_rate or 0) < float("inf"):
            seen.setdefault(r.item_id, r)
    unit = lambda u: "" if (u := (u or "").strip().lower().translate(str.maketrans("²³", "23"))) in ("nan", "n/a") else u
    key = lambda r: (" ".join(re.findall(r"[^\W_]+", (r.description or "").lower())), unit(r.unit))
    for r in seen.values():
        work[key(r)].append(r)
    out = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in seen.values():
        peers = [o.unit_rate for o in work[key(r)] if o.project_id != r.project_id] if key(r)[0] else []
        sums = out[r.project_id]
        sums[0] += 1
        if peers:
            sums[1] += 1
            sums[2] += r.quantity * r.unit_rate
            sums[3] += r.quantity * median(peers)
    return {p: (*s, s[2] / s[3] if s[1] else -1) for p, s in out.items()}


def _check(items):
    found = {r.project_id: tuple(-1 if v is None else v for v in r)[1:] for r in project_benchmark(items).collect()}
    expected = _brute_force(items.collect())
    assert found.keys() == expected.keys()
    for project, values in expected.items():
        assert found[project] == pytest.approx(values, rel=1e-9), project


def test_random_rates(spark):
    pick = random.Random(3)
    rows = [(f"i{i}", f"p{pick.choice('aaaabcdef')}", pick.choice(["Paint walls", "paint  WALLS!", "Dig", "", None, "--"]),
             pick.choice(["m2", " M² ", None]), pick.choice([1.0, 2.5, 0.0, None]), float(pick.choice([1, 2, 2, 3, 50, 0, -1]))) for i in range(600)]
    rows += rows[:50] + [("lone", "z", "Only here", "m", 2.0, 3.0), ("endless", "z", "Dig", "m2", float("inf"), 3.0), ("none", None, "Dig", "m2", 1.0, 3.0)]
    items = spark.createDataFrame(rows, ITEMS)
    _check(items.repartition(5))
    assert project_benchmark(items.limit(0)).count() == 0


def test_item_export(spark, data_dir):
    _check(jobs.items_csv_scan(spark, os.path.join(data_dir, "sf0.001")))
