"""Byte-level BPE: exact token ids in linear time, and back to the bytes.

Byte-pair encoding merges the lowest-ranked neighbours first. Its result is the one way to cut the
bytes into tokens in which every two neighbours are *compatible*: encoding their joined bytes gives
the two tokens again. So no merges are simulated. An Aho-Corasick automaton finds all vocabulary
entries in the bytes (mapped to Latin-1 characters, one each); from the left the longest entry
compatible with the one before is taken, and where none fits the last choice is shortened. A table
remembers which entry that is for each token before and longest match.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cuts a text into the pieces that are encoded separately (the pattern published with the vocabulary).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters alone, for which the faster standard module will do.
ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded pieces, and pairs of tokens, that a worker remembers before it starts afresh.
PIECES, PAIRS = 400_000, 1_000_000
#: Tokens whose bytes are looked up at a time.
DECODED = 1 << 16
INFINITY = float("inf")
#: Stands for the token before the first one.
START = -1
#: What a search for an entry gives where there is none.
MISSING = (None, None)


class ByteBpe:
    """Encoder for a rank file: a line per token with its bytes in base 64 and its rank."""

    def __init__(self, rank_lines: bytes) -> None:
        rows = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._entries = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._entries.add_word(token, rank)
        self._entries.make_automaton()
        self._sizes = {rank: len(token) for token, rank in self.ranks.items()}
        self._shorter = {rank: self._next_shorter(token) for token, rank in self.ranks.items()}
        self._pieces, self._ascii_pieces = regex.compile(SPLIT), re.compile(ASCII_SPLIT)
        self._known: dict[str, tuple[int, ...]] = {}
        self._best: dict[int, int | None] = {}
        self._edges: dict[tuple[int, bool], list[tuple[str, float]]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        known = self._known
        if len(known) > PIECES:
            known.clear()
        pieces = (self._ascii_pieces if text.isascii() else self._pieces).findall(text)
        ids = [*map(known.get, pieces)]
        at = -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            piece = pieces[at]
            if piece not in known:
                known[piece] = tuple(self.encode_piece(piece.encode("utf-8", "replace").decode("latin-1")))
            ids[at] = known[piece]
        return [*chain.from_iterable(ids)]

    def encode_piece(self, raw: str) -> list[int]:
        """Token ids of one piece, given as one Latin-1 character for each byte."""
        longest, best, sizes, shorter = self._entries.iter_long, self._best, self._sizes, self._shorter
        chosen: list[int] = []
        # A place from which the rest cannot be encoded is never tried again, so that each place is
        # left at most once and the whole takes linear time.
        closed: set[int] = set()
        before, at, end = START, 0, len(raw)
        token = next(longest(raw), MISSING)[1]
        while True:
            if token is not None:
                pair = before << 32 | token
                token = best[pair] if pair in best else self._learn(pair, before, token)
            if token is None:
                if not chosen:
                    raise ValueError("the vocabulary lacks single bytes of this text")
                closed.add(at)
                token = chosen.pop()
                at -= sizes[token]
                before = chosen[-1] if chosen else START
                token = shorter[token]
                continue
            to = at + sizes[token]
            if to in closed:
                token = shorter[token]
                continue
            chosen.append(token)
            if to == end:
                return chosen
            at, before = to, token
            token = next(longest(raw, at), MISSING)[1]

    def _learn(self, pair: int, left: int, right: int) -> int | None:
        """The longest entry that may follow ``left``, of ``right`` and the entries it starts with."""
        if len(self._best) > PAIRS:
            self._best.clear()
        token: int | None = right
        while token is not None and left != START and not self.fits(left, token):
            token = self._shorter[token]
        self._best[pair] = token
        return token

    def _next_shorter(self, token: str) -> int | None:
        """The longest other entry that a token starts with."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def fits(self, left: int, right: int) -> bool:
        """Whether encoding the joined bytes of two tokens gives these two tokens."""
        return self._no_merge_across(self._edge(left, True), self._edge(right, False), INFINITY)

    def _no_merge_across(self, lefts: list, rights: list, before: float) -> bool:
        """Parts that border on each other merge if that merge ranks before those that take either
        of them away; of equal ranks the merge further left goes first."""
        for a, a_ends in lefts:
            for b, b_ends in rights:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends and rank < before:
                    return False
        return True

    def _edge(self, token: int, right: bool) -> list[tuple[str, float]]:
        """The parts that stand at one edge of a token while it is merged from bytes, each with the
        rank of the merge that ends it."""
        found = self._edges.get((token, right))
        if found is None:
            found = [(self.tokens[token], INFINITY)]
            halves = self._halves(token)
            if halves:
                (part, _), *rest = self._edge(halves[right], right)
                found += [(part, token), *rest]
            self._edges[token, right] = found
        return found

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for single bytes."""
        raw = self.tokens[token]
        for cut in range(1, len(raw)):
            a, b = self.ranks.get(raw[:cut], token), self.ranks.get(raw[cut:], token)
            if a < token and b < token and self._no_merge_across(self._edge(a, True), self._edge(b, False), token):
                return a, b
        return None


class ByteDecoder:
    """Bytes of many token ids at once."""

    def __init__(self, rank_lines: bytes) -> None:
        rows = [line.split() for line in rank_lines.splitlines() if line.strip()]
        size = max((int(rank) for _, rank in rows), default=-1) + 1
        tokens = [b""] * size
        for token, rank in rows:
            tokens[int(rank)] = base64.b64decode(token)
        self._bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """One binary value for each run ``ids[offsets[i]:offsets[i + 1]]``."""
        sizes = self._sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = np.empty(ends[-1], dtype=np.uint8)
        # Each byte's place takes eight bytes, so the places of a whole batch would need far more memory than its texts.
        for i in range(0, len(ids), DECODED):
            part, begins = sizes[i : i + DECODED], ends[i : i + DECODED + 1]
            moves = np.repeat(self._starts[ids[i : i + DECODED]] - begins[:-1], part)
            data[begins[0] : begins[-1]] = self._bytes[moves + np.arange(begins[0], begins[-1])]
        bounds = ends[offsets].astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ).cast(pa.binary())


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


@lru_cache(maxsize=2)
def _decoder(rank_lines: bytes) -> ByteDecoder:
    return ByteDecoder(rank_lines)


def read_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's contents; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _add_column(rows: DataFrame, column: str, kind: str, source: str, make) -> DataFrame:
    udf = F.arrow_udf(make, kind)
    return rows.withColumn(column, udf(F.col(source)))


def encode_texts(rows: DataFrame, rank_lines: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids, an array of int, of each row's whole text. Null and empty texts give an
    empty array. Rows and other columns stay; a column named ``into`` is replaced."""
    shared = _broadcast(rows.sparkSession, rank_lines)

    def make(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        ids = [np.array(encoder.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]))

    return _add_column(rows, into, "array<int>", text, make)


def decode_ids(rows: DataFrame, rank_lines: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; a null array gives no bytes. Rows and other
    columns stay; a column named ``into`` is replaced. An unknown id is an error."""
    shared = _broadcast(rows.sparkSession, rank_lines)

    def make(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = [0 if n is None else n for n in lists.value_lengths().to_pylist()]
        return _decoder(shared.value).decode(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    return _add_column(rows, into, "binary", ids, make)


def _broadcast(spark: SparkSession, rank_lines: bytes):
    """A vocabulary has a fixed size of about a megabyte."""
    return spark.sparkContext.broadcast(rank_lines)
