"""Vectorised 64-bit hashes of words, word shingles and character shingles.

All hashes depend only on the bytes hashed, never on their position, the batch or the process, so
rows hashed by different tasks can be compared.
"""

from __future__ import annotations

import numpy as np

_BYTE_CODES = np.random.default_rng(20240613).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once. Sorting is several times faster here than ``np.unique``, which
    hashes whole numbers and is slow where these share their lower bits."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word of a text, in order. A-Z are lower-cased; words are separated by the
    characters U+0020 and U+0009 to U+000D."""
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # A word's value is a polynomial of its bytes, highest power last; dividing by the power at
    # its start (multiplying by the inverse, as the base is odd) makes it independent of the place.
    totals = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _powers(_BASE, len(raw)), out=totals[1:])
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return mix((totals[ends] - totals[starts]) * _powers(inverse, len(raw))[starts])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``width`` words. A text with fewer words has
    one shingle, its whole word sequence; one without words has none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    span = min(width, len(words))
    out = np.full(len(words) - span + 1, span, dtype=np.uint64)
    for i in range(span):
        out = mix(out + words[i : len(words) - span + 1 + i]) * _BASE
    return distinct(out)


def char_shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` characters of a text (of the whole text if
    it is shorter)."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    span = min(width, len(codes))
    return distinct(run_hashes(codes, span)) if span else codes.astype(np.uint64)


def run_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` character codes. Longer runs are put together from two shorter
    ones, so the work grows with the logarithm of the width."""

    def plain(size: int) -> np.ndarray:
        if size == 1:
            return codes.astype(np.uint64) + np.uint64(1)
        first = plain(size // 2)
        second = first if size % 2 == 0 else plain(size - size // 2)
        n = len(codes) - size + 1
        return first[:n] * np.uint64(pow(int(_BASE), size - size // 2, 2**64)) + second[size // 2 :][:n]

    return mix(plain(width))


def shared_share(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both, len(a) + len(b) - both
