"""Span search and containment against plain loops, on texts short and long enough to be cut into blocks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tabulon.llm.spans import match_spans, outermost


def test_matches_of_texts_of_any_length(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices("ab1é🙂\u0001 ", k=k)) for k in (0, 1, 5, 60, 130, 131, 900, 5000)] + ["a" * 3000, "1a" * 2000, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.m for r in rows.select("id", match_spans(F.col("text"), "a+b?").alias("m")).collect()}
    for i, text in enumerate(texts):
        expected = None if text is None else [(m.start(), m.end(), m[0]) for m in re.finditer("a+b?", text)]
        assert (found[i] if text is None else [tuple(m) for m in found[i]]) == expected


@pytest.mark.parametrize("n", [0, 1, 7, 400])
def test_outermost_spans(spark, n):
    pick = random.Random(n)
    spans = {(start, start + pick.randrange(1, 30), pick.randrange(5)) for start in (pick.randrange(n * 3 + 1) for _ in range(n))}
    inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and (b[1] - b[0] > a[1] - a[0] or b[2] < a[2])
    expected = sorted(a for a in spans if not any(inside(a, b) for b in spans))
    rows = spark.createDataFrame([(sorted(spans, key=hash),), (None,)], "s array<struct<start:int,end:int,rank:int>>")
    found = [r.o for r in rows.select(outermost(F.col("s")).alias("o")).collect()]
    assert [tuple(s) for s in next(o for o in found if o is not None)] == expected
    assert None in found
