"""Toxic passages of documents, found as segments whose words speak most for a toxic text.

* **Word scores** are log-odds learned from labelled documents. A word's share of toxic documents is
  estimated from all its beginnings: each longer beginning takes the estimate of the one before as its
  Dirichlet prior. So rare and unseen words, such as inflected forms, score like their relatives.
* **Segments.** One linear scan finds all maximal segments: those whose total score no longer or
  shorter neighbour exceeds.
* **Calibration.** The best segment of a harmless text grows with its length in a known way (an extreme
  value distribution). Measured against it, segments of short and long texts compare, and those that
  chance explains drop out. A logistic curve turns the remaining evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.hashing import mix

#: Labelled documents learned from, at most.
LABELLED = 50_000
#: Beginnings of words, in bytes; their counts share a table of this many entries.
SHORTEST, LONGEST = 3, 8
SLOTS = 1 << 18
#: Weight of a prior, in documents.
PRIOR = 30.0
#: Taken off every word's score, so that ordinary text scores below 0 and only telling words above.
DRIFT = 1.0
#: Segments expected by chance in a harmless text of the same length, from which on one is no passage.
CHANCE = 0.05
#: Shorter texts are judged as if they had this many words: chance has little room in them, but a single
#: doubtful word is no proof.
FEWEST_WORDS = 100
#: Evidence beyond these limits says no more about a text.
LEAST, MOST = -8.0, 25.0
#: Bytes of text handled at a time.
_CHUNK = 1 << 20

_COUNTS = "half int, slot int, toxic long, seen long"
_FOUND = "struct<score:double,n_words:bigint,passages:array<struct<first:bigint,last:bigint,evidence:double>>>"
_PASSAGE = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("evidence", pa.float64())])
_ARROW = pa.struct([("score", pa.float64()), ("n_words", pa.int64()), ("passages", pa.list_(_PASSAGE))])


def _letters() -> bytes:
    """Lower-cases A-Z; other ASCII than letters and digits becomes a space, further bytes stay."""
    return bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


_LETTERS = _letters()


def _words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cleaned bytes of a text, and where its words start and end."""
    codes = np.frombuffer(raw.translate(_LETTERS), dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = codes != 0x20
    edges = np.diff(inside)
    return codes, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _beginnings(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the table entry of every word's beginning, and whether it has one of that length.
    The end of a word counts as a byte of its own."""
    hashed = np.zeros(len(starts), dtype=np.uint64)
    for i in range(LONGEST):
        inside = starts + i < ends
        byte = np.where(inside, codes[np.minimum(starts + i, len(codes) - 1)], 0)
        hashed = hashed * np.uint64(0x100000001B3) + byte.astype(np.uint64) + np.uint64(1)
        if i + 1 >= SHORTEST:
            yield (mix(hashed) & np.uint64(SLOTS - 1)).astype(np.int64), starts + i <= ends


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """``first, last, total`` of all maximal scoring segments, left to right. Each positive score is
    visited once; a segment remembers the nearest one before it that starts on a lower running sum."""
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    rising = np.flatnonzero(scores > 0)
    found: list[tuple[float, float, int, int, int]] = []
    for i, low, high in zip(rising.tolist(), sums[rising].tolist(), sums[rising + 1].tolist(), strict=True):
        first, at = i, len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= low:
                at = found[at][4]
            if at < 0 or found[at][1] >= high:
                break
            low, _, first, _, before = found[at]
            del found[at:]
            at = before
        found.append((low, high, first, i, at))
    return [(first, last, high - low) for low, high, first, last, _ in found]


@dataclass
class ToxicityModel:
    """What scoring needs: how many toxic documents, and documents at all, have each beginning; the
    share of toxic ones; and the calibration. Its size does not depend on the corpus."""

    toxic: np.ndarray
    seen: np.ndarray
    share: float
    decay: float = 1.0
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def word_scores(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        estimate = np.full(len(starts), self.share)
        for slots, has in _beginnings(codes, starts, ends):
            estimate = np.where(has, (self.toxic[slots] + PRIOR * estimate) / (self.seen[slots] + PRIOR), estimate)
        return np.log(estimate / (1 - estimate)) - np.log(self.share / (1 - self.share)) - DRIFT

    def judge(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of words and maximal segments of each text."""
        begin = 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and (end == begin or size + len(texts[end]) <= _CHUNK):
                size += len(texts[end]) + 1
                end += 1
            codes, starts, ends = _words(b" ".join(texts[begin:end]))
            parts = (slice(i, i + _CHUNK) for i in range(0, len(starts), _CHUNK))
            scores = np.concatenate([np.empty(0), *(self.word_scores(codes, starts[part], ends[part]) for part in parts)])
            bounds = np.cumsum([len(t) + 1 for t in texts[begin:end]])
            cuts = np.concatenate([[0], np.searchsorted(starts, bounds)])
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                yield int(j - i), maximal_segments(scores[i:j])
            begin = end

    def evidence(self, n_words: int, total: float) -> float:
        """Minus the logarithm of how many segments of this total chance would give."""
        return self.decay * total - float(np.log(self.scale * max(n_words, FEWEST_WORDS)))

    def summed(self, n_words: int, segments: list[tuple[int, int, float]]) -> tuple[float, list[tuple[int, int, float]]]:
        """A text's evidence, and its passages: the segments that chance does not explain."""
        judged = [(first, last, self.evidence(n_words, total)) for first, last, total in segments]
        passages = [x for x in judged if x[2] >= -np.log(CHANCE)]
        whole = sum(x[2] for x in passages) if passages else max((x[2] for x in judged), default=LEAST)
        return float(np.clip(whole, LEAST, MOST)), passages

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-self.intercept - self.slope * evidence)))


def _fit_extremes(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Decay and scale under which the best segments of harmless texts are likeliest: the chance that
    none of ``n`` words starts a segment above ``s`` is ``exp(-scale * n * exp(-decay * s))``."""
    if not len(best) or best.max() <= 0:
        return 1.0, 1.0
    words = np.maximum(words, FEWEST_WORDS).astype(float)
    low, high = 0.02, 50.0
    for _ in range(60):
        decay = (low * high) ** 0.5
        weights = words * np.exp(-decay * best)
        if 1 / decay - best.mean() + (weights @ best) / weights.sum() > 0:
            low = decay
        else:
            high = decay
    return decay, len(best) / float((words * np.exp(-decay * best)).sum())


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, lightly drawn to a slope of 0."""
    columns = np.stack([np.ones(len(evidence)), evidence], 1)
    found, ridge = np.zeros(2), np.diag([1e-6, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ found, -30, 30)))
        step = np.linalg.solve(columns.T @ (columns * (p * (1 - p) + 1e-9)[:, None]) + ridge, columns.T @ (toxic - p) - ridge @ found)
        found = found + np.clip(step, -2, 2)
    return float(found[0]), float(max(found[1], 0.0))


def learn_toxicity(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel | None:
    """A model from the documents that ``labels`` (``key, label``; 1 for toxic) names.

    At most ``labelled`` labels are used, an even draw by hash. Rows without a key or label are left
    out. Without both toxic and harmless documents there is nothing to learn, and the result is None.

    The documents are dealt into halves. The curve is fitted to the scores that each half gets from
    what the other has taught, as a model always looks too sure about the texts it has seen.
    """
    spark = documents.sparkSession
    usable = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    usable = usable.select(F.col(key).alias("id"), (F.col(label) > 0).cast("int").alias("toxic"), F.xxhash64(key).alias("order")).dropDuplicates(["id"])
    drawn = F.broadcast(usable.orderBy("order", "id").limit(labelled).withColumn("half", F.pmod("order", F.lit(2)).cast("int")).drop("order"))
    known = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).join(drawn, "id").select("text", "toxic", "half")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, seen = np.zeros((2, SLOTS), np.int64), np.zeros((2, SLOTS), np.int64)
        whole = np.zeros((2, 2), np.int64)
        for batch in batches:
            for value, is_toxic, half in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                codes, starts, ends = _words(value)
                slots = np.unique(np.concatenate([np.empty(0, np.int64), *(s[has] for s, has in _beginnings(codes, starts, ends) if len(starts))]))
                seen[half, slots] += 1
                toxic[half, slots] += is_toxic
                whole[half] += (is_toxic, 1)
        halves, slots = np.nonzero(seen)
        columns = [np.append(halves, [0, 1]), np.append(slots, [-1, -1]), np.append(toxic[halves, slots], whole[:, 0]), np.append(seen[halves, slots], whole[:, 1])]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["half", "slot", "toxic", "seen"])

    # Two tables of SLOTS entries each, whatever the number of documents.
    counted = known.mapInArrow(count, _COUNTS).groupBy("half", "slot").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")).toArrow()
    half, slot, toxic, seen = (counted[name].to_numpy() for name in ("half", "slot", "toxic", "seen"))
    tables = np.zeros((2, 2, SLOTS), dtype=np.float32)
    tables[0, half[slot >= 0], slot[slot >= 0]], tables[1, half[slot >= 0], slot[slot >= 0]] = toxic[slot >= 0], seen[slot >= 0]
    n_toxic, n_all = int(toxic[slot < 0].sum()), int(seen[slot < 0].sum())
    if not 0 < n_toxic < n_all:
        return None
    share = n_toxic / n_all
    halves = spark.sparkContext.broadcast([ToxicityModel(*tables[:, 1 - i], share) for i in (0, 1)])

    # Each passage adds its evidence, which is clipped at MOST; further ones than these change nothing.
    enough = int(MOST / -np.log(CHANCE)) + 1

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks, sides = (column.to_pylist() for column in batch.columns)
            found = [next(halves.value[side].judge([value])) for value, side in zip(texts, sides, strict=True)]
            totals = [sorted((total for *_, total in segments), reverse=True)[:enough] for _, segments in found]
            columns = [pa.array(marks, pa.int32()), pa.array([n for n, _ in found], pa.int64()), pa.array(totals, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "words", "totals"])

    judged = known.mapInArrow(judge, "toxic int, words long, totals array<double>").toArrow().to_pylist()
    model = ToxicityModel(tables[0].sum(0), tables[1].sum(0), share)
    harmless = [row for row in judged if not row["toxic"]]
    model.decay, model.scale = _fit_extremes(np.array([max(r["totals"], default=0.0) for r in harmless]), np.array([r["words"] for r in harmless]))
    evidence = np.array([model.summed(r["words"], [(0, 0, total) for total in r["totals"]])[0] for r in judged])
    model.intercept, model.slope = _fit_curve(evidence, np.array([r["toxic"] for r in judged], dtype=float))
    return model


def find_toxic_passages(documents: DataFrame, model: ToxicityModel | None, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a struct of ``score`` (probability of a toxic text), ``n_words`` and ``passages``, each with
    its ``first`` and ``last`` word (from 0) and its evidence.

    Null and empty texts have no words and get the score of a text without evidence. Without a model
    every score is 0. Rows and other columns stay; a column named ``into`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make(texts: pa.Array) -> pa.Array:
        known, rows = shared.value, []
        if known is None:
            return pa.array([{"score": 0.0, "n_words": len(_words(t.as_py() or b"")[1]), "passages": []} for t in texts], _ARROW)
        for n, segments in known.judge([t.as_py() or b"" for t in texts]):
            evidence, passages = known.summed(n, segments)
            rows.append({"score": known.probability(evidence), "n_words": n, "passages": [{"first": a, "last": b, "evidence": e} for a, b, e in passages]})
        return pa.array(rows, _ARROW)

    return documents.withColumn(into, F.arrow_udf(make, _FOUND)(F.col(text).cast("binary")))
