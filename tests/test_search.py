"""Search: hashed vectors, exact top-k and BM25 against brute-force Python versions."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tabulon.operators import search

DIM = 64
TEXTS = ["Excavate trench for pipe", "excavate TRENCH", "Concrete slab 150 mm", "concrete slab", "!!!",
         "Pipe pipe pipe", "توريد أنابيب", "Fourniture de câbles"]
ITEMS = "item_id string, description string"


def toks(t):
    return re.findall(r"[^\W_]+", t.lower())


def py_vector(text):
    v = np.zeros(DIM)
    for t in toks(text):
        v[int(hashlib.md5(t.encode()).hexdigest()[:16], 16) % DIM] += 1
    n = np.linalg.norm(v)
    return (v / n).astype(np.float32) if n else v.astype(np.float32)


def test_embed_matches_python(spark):
    items = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(TEXTS)], ITEMS)
    out = {r.item_id: r for r in search.embed_text(items, DIM).collect()}
    for i, t in enumerate(TEXTS):
        assert np.allclose(np.array(out[f"i{i}"].content_vector, dtype=np.float32), py_vector(t))
    assert out["i4"].embed_ok is False and out["i0"].embed_ok is True


def _docs(spark):
    items = spark.createDataFrame(
        [(f"i{i}", None, None, None, None, None, t, None, None, None, None) for i, t in enumerate(TEXTS)],
        "item_id string, project_id string, section_id string, sheet_name string, source_row int, item_number string, "
        "description string, unit string, quantity double, unit_rate double, total_cost double")
    return search.search_documents(items)


def test_vector_topk_brute_force(spark):
    probes = spark.createDataFrame([(1, "trench pipe", 3), (2, "slab", 2), (3, "the", 5)], "query_id long, query_text string, top_k int")
    hits = search.vector_topk(_docs(spark), probes, DIM).collect()
    got = {(h.query_id, h.rank): (h.id, round(h.score, 6)) for h in hits}
    for qid, text, k in [(1, "trench pipe", 3), (2, "slab", 2)]:
        q = py_vector(text).astype(np.float64)
        scored = [(-round(float(q @ py_vector(t).astype(np.float64)), 6), f"i{i}") for i, t in enumerate(TEXTS) if toks(t)]
        scored = sorted(s for s in scored if s[0] < 0)[:k]
        assert [got[(qid, r + 1)] for r in range(len(scored))] == [(i, -s) for s, i in scored]
    assert not [h for h in hits if h.query_id == 3]


def test_bm25_brute_force(spark):
    probes = spark.createDataFrame([(1, "concrete pipe", 10)], "query_id long, query_text string, top_k int")
    hits = {h.id: h.score for h in search.keyword_search(_docs(spark), probes).collect()}
    docs = {f"i{i}": toks(t) for i, t in enumerate(TEXTS)}
    n, avgdl = len(docs), sum(len(d) for d in docs.values()) / len(docs)
    expected = {}
    for d, words in docs.items():
        tf, s = Counter(words), 0.0
        for term in {"concrete", "pipe"}:
            df = sum(term in w for w in docs.values())
            if tf[term]:
                idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                s += idf * tf[term] * 2.2 / (tf[term] + 1.2 * (1 - 0.75 + 0.75 * len(words) / avgdl))
        if s > 0:
            expected[d] = s
    assert hits.keys() == expected.keys()
    assert all(abs(hits[k] - expected[k]) < 1e-9 for k in hits)


def test_batch_health_threshold(spark):
    rows = [("r", 0, f"d{i}", i >= 100) for i in range(500)] + [("r", 1, f"e{i}", i >= 101) for i in range(500)]
    out = {r.batch_id: r for r in search.batch_health(
        spark.createDataFrame(rows, "run_id string, batch_id long, id string, succeeded boolean")).collect()}
    assert out[0].batch_ok and not out[1].batch_ok and not out[0].run_ok


def test_same_hits_whatever_the_blocks(spark, monkeypatch):
    probes = spark.createDataFrame([(1, "concrete pipe", 2), (2, "trench pipe slab", 3), (3, "concrete", 1), (4, "slab", 0)],
                                   "query_id long, query_text string, top_k int")
    searches = (search.keyword_search, lambda d, p: search.vector_topk(d, p, DIM), lambda d, p: search.vector_ann(d, p, DIM))
    whole = [sorted(f(_docs(spark), probes).collect()) for f in searches]
    monkeypatch.setattr(search, "BLOCK_WORDS", 4)
    assert [sorted(f(_docs(spark), probes).collect()) for f in searches] == whole
    assert all(len(hits) == 6 for hits in whole)


def test_a_block_passes_on_only_the_best_hits():
    postings = pa.table({"id": [f"d{i}" for i in range(9, -1, -1)], "word": ["pipe"] * 10, "weight": [1.0] * 9 + [2.0]})
    asked = pa.table({"query_id": [7], "top_k": [3], "word": ["pipe"], "factor": [0.5], "seed": [True]})
    hits = search._block_hits(postings, asked).to_pylist()
    assert [(h["id"], h["score"]) for h in hits] == [("d0", 1.0), ("d1", 0.5), ("d2", 0.5)]
