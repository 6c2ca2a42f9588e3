"""Resampling, toxicity and source divergence, each against a plain computation over small tables."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import divergence, resampling, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \n", "Éa ÉA Straße_42x", "one", "x-y-z", "word " * 30_000]


def texts(n, seed=1):
    pick = random.Random(seed)
    return [" ".join(pick.choices(["river", "Stone", "cloud,", "tree", "idea", "42", "été"], k=pick.randrange(5, 80))) for _ in range(n)]


def runs(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), Counter(crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1))


@pytest.mark.parametrize("target", [["river stone", None], []])
def test_resampling_matches_plain_sums(spark, target):
    rows = [*enumerate([*texts(150), *ODD_TEXTS]), (None, "river " * 40)]
    counted = [(key, *runs(text)) for key, text in rows]
    corpus, wanted = Counter(), Counter()
    for _, _, found in counted:
        corpus.update(found)
    for text in target:
        wanted.update(runs(text)[1])
    whole, size = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * whole / ((corpus[b] + 1) * size)))
    expected, scored = {}, []
    for key, n, found in counted:
        weight, score = sum(gain(b) * k for b, k in found.items()), None
        if key is not None:
            part = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32)))
            scored += [(-score, key)] if n >= 20 else []
        expected[key] = (found.total(), weight, score)
    ranks = {key: i for i, (_, key) in enumerate(sorted(scored)[: 20 * len(scored) // 100], 1)}
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    found = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in found} == expected
    assert {r.doc_id: r["rank"] for r in found if r["rank"]} == ranks and ranks


def test_resampling_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(nothing, nothing).collect() == []


def test_segments_are_maximal():
    """Against the definition: the best segment, then the same to its left and right."""

    def plain(scores, offset=0):
        best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        first = -best[2]
        last = first - best[1]
        return [*plain(scores[:first], offset), (offset + first, offset + last - 1, best[0]), *plain(scores[last:], offset + last)]

    pick = random.Random(3)
    for _ in range(60):
        scores = [pick.choice([-7, -5, -3, -2, 1, 2, 3, 4, 6]) + pick.random() / 64 for _ in range(pick.randrange(0, 25))]
        found = toxicity.maximal_segments(np.array(scores))
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in plain(scores)]
        assert [x for *_, x in found] == pytest.approx([x for *_, x in plain(scores)])


def test_toxicity_of_unseen_documents(spark):
    """Made-up texts; the invented stem 'grumf' stands for abuse, with endings that mostly differ."""
    pick, rows = random.Random(5), []
    for key in range(900):
        toxic = key % 5 == 0
        words = [pick.choice(["river", "stone", "cloud", "tree", "idea", "house", "water"]) + str(pick.randrange(50)) for _ in range(pick.randrange(40, 200))]
        for i in pick.sample(range(len(words)), 6) if toxic else ():
            words[i] = "Grumf" + "".join(pick.choices("abcdefgh", k=3))
        rows.append((key, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.filter("doc_id < 600").select("doc_id", "toxic").union(spark.createDataFrame([(1, None), (None, 1), (7777, 1)], "doc_id long, toxic int"))
    model = toxicity.learn_toxicity(table, labels)
    odd = spark.createDataFrame([(1000 + i, text, 0) for i, text in enumerate(ODD_TEXTS)], table.schema)
    found = toxicity.find_toxic_passages(table.union(odd), model).filter("doc_id >= 600").collect()
    assert len(found) == 300 + len(ODD_TEXTS)
    wrong = [r.doc_id for r in found if (r.toxicity.score >= 0.7) != bool(r.toxic)]
    assert len(wrong) <= 3 and all(0 <= r.toxicity.score <= 1 for r in found)
    for row in found:
        words = WORDS.findall((row.text or "").translate(LOWER))
        assert row.toxicity.n_words == len(words)
        for passage in row.toxicity.passages if row.toxic else ():
            assert words[passage.first].startswith("grumf") and words[passage.last].startswith("grumf")


def test_toxicity_without_labels(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.learn_toxicity(table, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert model is None
    assert [r.toxicity.score for r in toxicity.find_toxic_passages(table, model).collect()] == [0.0, 0.0]


def test_source_divergence_matches_plain_sums(spark):
    rows = [(("en", "de")[i % 2], f"s{i % 5}", text) for i, text in enumerate(texts(120, 2))]
    rows += [("en", None, t) for t in ODD_TEXTS] + [("xx", "a", "rare"), ("xx", "b", None), (None, "s1", "x y"), ("en", "silent", None)]
    letters = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    had, counts = {}, {}
    for lang, source, text in rows:
        words = letters.findall((text or "").translate(LOWER))
        had.setdefault(lang or "", Counter()).update(set(words))
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
    expected = set()
    for lang, documents in had.items():
        terms = [t for t, n in documents.items() if n >= 12]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in terms) + 5 * len(terms)) for t in terms}
        own = {source: share(c) for (of, source), c in counts.items() if of == lang}
        whole = share(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in terms), other) for other, q in own.items() if other != source]
            marks = [(whole[t] - p[t], t) for t in terms if counts[lang, source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(marks)[:3])):
                expected |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)}
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("terms", F.lit(1))
    found = [tuple(r) for r in divergence.source_divergence(table, fewest=12, listed=3).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert divergence.source_divergence(table.limit(0)).collect() == []
