"""Quality rules kept as a ledger: every rule is evaluated once per document and stored as one bit,
with the measurements behind it. Policies are versioned sets of rules applied to the stored bits,
so a new policy, or the effect of leaving a rule out, needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.spans import SPACE, covered, with_computed, words

#: Rules in the order of their bits: name and the SQL condition, over the measurements, of a failure.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("capitals", "n_words >= 10 and 2 * n_capitals > word_chars"),
    ("wordless_tokens", "n_words >= 10 and 10 * n_wordless > 4 * n_words"),
)
#: Rules that every policy holds.
BASE = ("few_words", "repeated_words")
#: Policies by version. Add a version for a change; never alter one that has been applied.
POLICIES = {
    1: BASE,
    2: tuple(name for name, _ in RULES),
}
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_capitals", "n_wordless", "n_lines", "n_dup_lines", "n_repeat_words",
)
_REPEAT = 5


def mask(names: tuple[str, ...]) -> int:
    """The bits of some rules."""
    order = [name for name, _ in RULES]
    return sum(1 << order.index(name) for name in names)


def quality_ledger(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each row's whole text and ``failed_bits``, one bit per failed rule.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line; ``n_repeat_words`` counts the words inside five-word windows
    that the text has twice or more. Null and empty texts have no words and fail ``few_words``.
    Rows and other columns stay; columns named like a measurement are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = whole
    for symbol in "#*$%&|<>":
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    out = texts.withColumns(
        {
            "_words": words(whole, SPACE),
            "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": (F.length(whole) - F.length(bare)).cast("long"),
            "n_capitals": F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")).cast("long"),
        }
    )
    at = lambda i: F.get("_words", i)
    windows = F.when(
        F.size("_words") >= _REPEAT,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - _REPEAT),
            lambda i: F.xxhash64(*[at(i + k) for k in range(_REPEAT)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_wordless": F.size(F.filter("_words", lambda w: ~w.rlike(r"\p{L}"))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": windows,
        }
    )
    out = out.withColumn(
        "_windows",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )
    same = lambda i, j: F.get("_windows", i)["h"] == F.get("_windows", j)["h"]
    repeated = F.filter(
        F.transform(
            "_windows",
            lambda w, i: F.when(
                F.coalesce(same(i, i + 1), F.lit(False)) | F.coalesce((i > 0) & same(i, F.greatest(i - 1, F.lit(0))), F.lit(False)),
                w["at"],
            ),
        ),
        lambda place: place.isNotNull(),
    )
    out = out.withColumn("_windows", F.sort_array(repeated))
    out = out.withColumn("n_repeat_words", F.coalesce(covered(F.col("_windows"), _REPEAT), F.lit(0)).cast("long"))
    bits = F.lit(0).cast("long")
    for bit, (_, fails) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    ledger = {name: F.col(name) for name in MEASURES} | {"failed_bits": bits}
    return with_computed(out.drop("_words", "_lines", "_windows"), ledger)


def passes(version: int, bits: str | Column = "failed_bits") -> Column:
    """Whether a ledger row passes a policy."""
    column = F.col(bits) if isinstance(bits, str) else bits
    return column.bitwiseAND(F.lit(mask(POLICIES[version])).cast("long")) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """One row per rule of a policy: ``rule``, ``n_failed``, and ``n_saved``, the documents that
    would pass if the rule were left out. One aggregation over the stored bits; an empty ledger
    gives zeros."""
    own = mask(POLICIES[version])
    bits = F.col("failed_bits").bitwiseAND(F.lit(own).cast("long"))
    count = lambda condition: F.coalesce(F.sum(condition.cast("long")), F.lit(0))
    rows = [
        F.struct(
            F.lit(name).alias("rule"),
            count(bits.bitwiseAND(F.lit(mask((name,))).cast("long")) != 0).alias("n_failed"),
            count(bits == mask((name,))).alias("n_saved"),
        )
        for name in POLICIES[version]
    ]
    return ledger.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))
