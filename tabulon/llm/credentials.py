"""Secret scan: fixed credential forms, and tokens that a battery of randomness tests finds random.

A candidate is a run of 20 or more letters, digits and ``+/_=-``. Its encoding is inferred from its
characters: hexadecimal in either case, base 32 or base 64 (both alphabets). Over the positions of its characters
in that alphabet three tests ask whether it looks drawn at random:

* chi-squared: are all characters of the alphabet equally likely?
* runs: do upper and lower halves of the alphabet alternate as often as chance has it?
* serial correlation: is a character independent of the one before it?

A random token passes all three. Words pass by luck, the more easily the shorter they are, so each
token also gets the chance that written words of its own length reach so small a chi-squared value.
The Benjamini-Hochberg rule over all candidates of a text then keeps the expected share of false
finds below ``FALSE_SHARE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.spans import bind, match_spans, with_computed

#: Fixed forms: kind, pattern, the group whose length counts, and its smallest length.
FORMS = (
    (
        "assign",
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Encoding: its alphabet in order, the characters it may hold, and how far written words stray from
#: a uniform use of the alphabet (the alphabet's size times the chance that two letters agree, less 1).
ENCODINGS = (
    ("hex", "0123456789abcdef", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", 2.0),
    ("upper hex", "0123456789ABCDEF", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", 2.0),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^[A-Z2-7]+$", 1.1),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", r"", 3.2),
)
#: Largest expected share of ordinary tokens among those reported.
FALSE_SHARE = 0.01
#: A random token fails one of the tests with a chance of about 1 in 1000.
_LIMIT = 3.3


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) / 2.5066282746310002 * poly
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _tested(token: Column) -> Column:
    """``struct<random: boolean, luck: double>``: whether the token passes the battery, and the
    chance that words of its length would look as uniform."""
    plain = F.translate(token["match"], "-_", "+/")
    chosen = F.lit(None).cast("struct<letters:string,size:int,stray:double>")
    for _, letters, form, stray in reversed(ENCODINGS):
        encoding = F.struct(
            F.lit(letters).alias("letters"), F.lit(len(letters)).alias("size"), F.lit(stray).alias("stray")
        )
        chosen = F.when(plain.rlike(form), encoding).otherwise(chosen)

    def over(item: Column) -> Column:
        places = F.transform(F.split(item["plain"], ""), lambda c: F.instr(item["e"]["letters"], c) - 1)
        return bind(F.struct(item["e"].alias("e"), F.filter(places, lambda p: p >= 0).alias("at")), judge)

    def judge(item: Column) -> Column:
        at, size, stray = item["at"], item["e"]["size"], item["e"]["stray"]
        n = F.size(at).cast("double")
        squares = F.aggregate(
            F.array_distinct(at),
            F.lit(0.0),
            lambda total, p: total + F.pow(F.size(F.filter(at, lambda q: q == p)).cast("double"), F.lit(2.0)),
        )
        chi, free = size * squares / n - n, size - 1.0
        too_uneven = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        high = F.aggregate(at, F.lit(0.0), lambda total, p: total + F.when(p * 2 >= size, 1.0).otherwise(0.0))
        following = F.slice(at, F.lit(2), F.greatest(F.size(at) - 1, F.lit(1)))
        pairs = F.filter(F.arrays_zip(at.alias("a"), following.alias("b")), lambda p: p["b"].isNotNull())
        turns = F.aggregate(
            pairs, F.lit(1.0), lambda total, p: total + F.when((p["a"] * 2 >= size) != (p["b"] * 2 >= size), 1.0).otherwise(0.0)
        )
        even = 2 * high * (n - high)
        expected = even / n + 1
        spread = F.sqrt(F.greatest(even * (even - n) / (n * n * (n - 1)), F.lit(1e-9)))
        middle = (size - 1) / 2.0
        products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
        power = F.aggregate(at, F.lit(1e-9), lambda total, p: total + (p - middle) * (p - middle))
        random = (
            (too_uneven < _LIMIT)
            & (F.abs(turns - expected) < _LIMIT * spread)
            & (F.abs(products / power * F.sqrt(n)) < _LIMIT)
        )
        words = free + n * stray
        luck = _upper_tail((words - chi) / F.sqrt(2 * free + 4 * n * stray))
        return F.struct(random.alias("random"), luck.alias("luck"))

    return bind(F.struct(plain.alias("plain"), chosen.alias("e")), over)


def scan_secrets(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add to each row the secrets of its whole text.

    New columns: ``base_spans`` and ``random_spans``, arrays of ``struct<start, rank, end, kind>``
    ordered by start and then by kind as listed in ``FORMS`` (positions in code points, end
    exclusive). ``random_spans`` holds the tokens found random, be they part of a fixed form or not.

    Null text counts as empty and gives empty arrays. Rows, repeated ones included, and other
    columns stay as they are; columns of the same names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    kind_spans = [_form_spans(whole, rank, *form) for rank, form in enumerate(FORMS)]
    candidates = match_spans(whole, CANDIDATE)
    out = texts.withColumns({"base_spans": F.sort_array(F.concat(*kind_spans)), "random_spans": candidates})
    out = out.withColumn("random_spans", F.transform("random_spans", lambda m: F.struct(m.alias("m"), _tested(m).alias("t"))))
    # A step value that a lambda refers to is bound first, or it would be computed for each element.
    lucks = F.sort_array(F.transform("random_spans", lambda x: x["t"]["luck"]))
    kept = bind(lucks, lambda all: F.transform(all, lambda luck, i: F.when(luck * F.size(all) <= (i + 1) * FALSE_SHARE, luck)))
    found = bind(
        F.coalesce(F.array_max(kept), F.lit(-1.0)),
        lambda most: F.filter(
            "random_spans",
            lambda x: x["t"]["random"]
            & (x["t"]["luck"] <= most),
        ),
    )
    random = F.transform(found, lambda x: _span(x["m"], len(FORMS), "random"))
    return with_computed(out, {"base_spans": F.col("base_spans"), "random_spans": random})


def _form_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    found = match_spans(text, pattern)
    if group:
        found = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)
    return F.transform(found, lambda m: _span(m, rank, kind))


def _span(match: Column, rank: int, kind: str) -> Column:
    return F.struct(
        match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind")
    )


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
