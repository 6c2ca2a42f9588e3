"""Comparing the members of large buckets across the groups they already belong to.

Members of a bucket are dealt into blocks of bounded size in which every two groups meet (see
``near_duplicates._dealt_by_root``). In a block, signatures tell which members may be similar to one of
another group; only for these is the content fetched and compared, and a block reports no more links
than it takes to join its groups. So neither a large group nor many near misses multiply rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulon.llm.hashing import shared_share

_MEMBER = "key long, block int, node long, root long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """The rows, with the bounds of each run of one ``key`` and ``block``. A run that spans batches comes
    with the last of them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cuts = np.flatnonzero((np.diff(table["key"].to_numpy()) != 0) | (np.diff(table["block"].to_numpy()) != 0)) + 1
        cuts = [0, *cuts.tolist()]
        yield table, [*zip(cuts[:-1], cuts[1:], strict=True)]
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest, [(0, len(rest))]


def _sorted(members: DataFrame) -> DataFrame:
    return members.repartition("key", "block").sortWithinPartitions("key", "block")


def open_members(dealt: DataFrame, partners: Callable[[np.ndarray, int, np.ndarray], np.ndarray]) -> DataFrame:
    """The dealt rows (``key, block, node, root, values``) that may be similar to one of another root.
    ``partners(signatures, key, roots)`` gives their positions within a block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in _runs(batches):
            keys, roots = table["key"].to_numpy(), table["root"].to_numpy()
            signatures = np.frombuffer(b"".join(table["values"].to_pylist()), dtype=np.uint8).reshape(len(table), -1)
            found = [i + partners(signatures[i:j], int(keys[i]), roots[i:j]) for i, j in runs if j - i > 1]
            if found:
                yield from table.select(["key", "block", "node", "root"]).take(pa.array(np.concatenate(found))).to_batches()

    return _sorted(dealt).select("key", "block", "node", "root", "values").mapInArrow(find, _MEMBER)


def unpacked(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The 16-bit values of signatures of one length, a row each."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint16)
    return values.reshape(len(signatures), -1) if len(signatures) else values.reshape(0, 1)


def alike_members(dealt: DataFrame, furthest: int) -> DataFrame:
    """The dealt rows (``key, block, node, root, bits``) that may be similar to one of another root: whose
    64-bit sketches differ in ``furthest`` bits at most."""
    return _members(dealt, "bits", lambda bits: bits.to_numpy().view(np.uint64), lambda a, b: np.bitwise_count(a ^ b) <= furthest)


def agreeing_members(dealt: DataFrame, fewest: int) -> DataFrame:
    """The dealt rows (``key, block, node, root, values``) that may be similar to one of another root: whose
    signatures have ``fewest`` values in common at least."""
    return _members(dealt, "values", unpacked, lambda a, b: (a == b).sum(1) >= fewest)


def _members(
    dealt: DataFrame, column: str, as_array: Callable[[pa.ChunkedArray], np.ndarray], alike: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """The dealt rows that are alike, by a column, to one of another root in their block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in _runs(batches):
            if not runs:
                continue
            ends = np.repeat([j for _, j in runs], [j - i for i, j in runs])
            roots, values = table["root"].to_numpy(), as_array(table[column])
            wanted = np.zeros(len(ends), bool)
            # All rows are compared with the next of their block, then with the one after it, and so on.
            rows, step = np.arange(len(ends)), 1
            while len(rows := rows[rows + step < ends[rows]]):
                apart = rows[roots[rows] != roots[rows + step]]
                near = apart[alike(values[apart], values[apart + step])]
                wanted[near] = wanted[near + step] = True
                step += 1
            yield from table.select(["key", "block", "node", "root"]).take(pa.array(np.flatnonzero(wanted))).to_batches()

    return _sorted(dealt).select("key", "block", "node", "root", column).mapInArrow(find, _MEMBER)


def joined_roots(sets: list[np.ndarray], roots: np.ndarray, similar: int) -> list[tuple[int, int]]:
    """Pairs of roots that similar sets join, no more than it takes to connect them. Every two sets with
    different roots are compared, by counting the elements that a set shares with all others."""
    if len(sets) == 2:
        both, union = shared_share(*sets)
        return [(int(roots[0]), int(roots[1]))] if roots[0] != roots[1] and 100 * both >= similar * union else []
    sizes = np.array([len(x) for x in sets])
    _, elements, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(elements, kind="stable")]
    begins, starts = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    _, group, members = np.unique(roots, return_inverse=True, return_counts=True)
    found = []
    for i in np.flatnonzero(group != members.argmax()):
        own = elements[starts[i] : starts[i] + sizes[i]]
        n = counts[own]
        both = np.bincount(holders[np.repeat(begins[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        for j in np.flatnonzero((100 * both >= similar * (sizes + sizes[i] - both)) & (group != group[i])):
            if group[j] != group[i]:
                found.append((int(roots[i]), int(roots[j])))
                group[group == group[j]] = group[i]
    return found


def root_links(members: DataFrame, similar: int, as_set: Callable[[pa.Scalar], np.ndarray]) -> DataFrame:
    """Links ``a, b`` between the roots of rows (``key, block, root, content``) whose contents, as sets of
    distinct elements, are at least ``similar`` percent alike."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in _runs(batches):
            roots, contents = table["root"].to_numpy(), table["content"]
            links = [link for i, j in runs if j - i > 1 for link in joined_roots([as_set(x) for x in contents.slice(i, j - i)], roots[i:j], similar)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], ["a", "b"])

    return _sorted(members).select("key", "block", "root", "content").mapInArrow(find, "a long, b long")
