"""Column expressions that find and combine character spans inside texts, without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = "\u0001"


def match_spans(text: Column, pattern: Column | str) -> Column:
    """Leftmost non-overlapping matches of a regular expression, in order, as an array of
    ``struct<start: int, end: int, match: string>`` in code points, end exclusive.

    Null text gives null. The pattern must not match control characters: a mark character around
    each match cuts the text into gaps and matches, whose lengths then add up to positions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    clean = F.replace(text, F.lit(_MARK), F.lit("\u0002"))
    pieces = F.split(F.regexp_replace(clean, pattern, F.lit(f"{_MARK}$0{_MARK}")), _MARK, -1)

    def matches(parts: Column, start: Column) -> Column:
        """The matches among alternating gaps and matches, of which the first begins at ``start``."""

        def step(seen: Column, part: Column) -> Column:
            end = seen["at"] + F.length(part)
            here = F.array(F.struct(seen["at"].alias("start"), end.alias("end"), part.alias("match")))
            return F.struct(
                end.alias("at"),
                (~seen["inside"]).alias("inside"),
                F.when(seen["inside"], F.concat(seen["found"], here)).otherwise(seen["found"]).alias("found"),
            )

        none = F.array().cast("array<struct<start:int,end:int,match:string>>")
        first = F.struct(start.alias("at"), F.lit(False).alias("inside"), none.alias("found"))
        return F.aggregate(parts, first, step, lambda seen: seen["found"])

    return bind(pieces, lambda parts: F.when(F.size(parts) <= _BLOCK, matches(parts, F.lit(0))).otherwise(
        F.flatten(_in_blocks(parts, F.lit(0), lambda at, block: at + F.length(F.array_join(block, "")), matches))))


#: Longer arrays are folded in blocks of about the square root of their length: appending to an array
#: copies it, which would take time quadratic in the number of matches. Blocks have an even length, so that
#: each begins with a gap.
_BLOCK = 64


def _in_blocks(
    items: Column, start: Column, fold: Callable[[Column, Column], Column], use: Callable[[Column, Column], Column]
) -> Column:
    """``use(block, state)`` for each block of an array; the state is ``start`` folded over all blocks before."""
    width = (2 * F.ceil(F.sqrt(F.size(items)))).cast("int")

    def over(blocks: Column) -> Column:
        states = F.aggregate(
            blocks, F.array(start), lambda seen, block: F.concat(seen, F.array(fold(F.element_at(seen, -1), block))))
        return bind(states, lambda known: F.transform(blocks, lambda block, i: use(block, F.get(known, i))))

    cut = bind(width, lambda w: F.transform(F.sequence(F.lit(0), ((F.size(items) - 1) / w).cast("int")), lambda i: F.slice(items, i * w + 1, w)))
    return bind(cut, over)


def outermost(spans: Column) -> Column:
    """Spans that do not lie inside another one, in order. Of equal spans the one with the least rank stays.

    ``spans`` are structs with ``start``, ``end`` and ``rank``, null for null. Whatever holds a span comes
    before it when longer spans go first, so a span stays if it ends beyond all before it.
    """
    first = lambda a, b: F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).when(
        a["end"] != b["end"], F.when(a["end"] > b["end"], -1).otherwise(1)).otherwise(F.sign(a["rank"] - b["rank"]).cast("int"))

    def reach(at: Column, block: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(block, lambda span: span["end"])))

    def kept(block: Column, before: Column) -> Column:
        ends = F.transform(block, lambda span: span["end"])
        return bind(ends, lambda all: F.filter(
            block, lambda span, i: span["end"] > F.greatest(before, F.coalesce(F.array_max(F.slice(all, F.lit(1), i)), F.lit(-1)))))

    return bind(F.array_sort(spans, first), lambda all: F.when(F.size(all) > 0, F.flatten(_in_blocks(all, F.lit(-1), reach, kept))).otherwise(all))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def with_computed(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``rows.withColumns(columns)`` for costly columns: each is computed once per row.

    The optimizer copies the expression behind a plain column into every filter on it, there to be
    run again, inside lambdas even per element. It does not look into the generator used here.
    """
    others = [F.col("`" + name.replace("`", "``") + "`") for name in rows.columns if name not in columns]
    return rows.select(*others, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def words(text: Column, separators: str) -> Column:
    """The non-empty pieces of a text between runs of the separators (a character class)."""
    return F.array_remove(F.split(text, f"{separators}+"), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: Separators of word tokens made of ASCII letters, digits and all characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: White space within ASCII.
SPACE = r"[\x20\x09-\x0D]"


def covered(starts: Column, width: int) -> Column:
    """How many positions the windows ``[start, start + width)`` cover together; starts ascend."""
    steps = F.zip_with(
        starts,
        F.slice(starts, F.lit(2), F.greatest(F.size(starts), F.lit(1))),
        lambda here, following: F.coalesce(F.least(following - here, F.lit(width)), F.lit(width)),
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)
