"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is split by the vocabulary's pattern, and each match is merged alone.
Short matches look for the lowest rank among all their possible merges. Longer
ones follow a rank queue: for every rank a bucket lists the positions where that
merge was possible, and a bitmap in two levels marks the ranks whose bucket is
filled. Find-first-set in the upper and then the lower level gives the lowest rank
at once; positions are linked, so a merge touches only its two neighbours; entries
that an earlier merge has made stale are skipped. The time is linear in the length
of a match, also for very long ones.

Matches repeat, so each worker remembers the ids of short ones, in two generations of
a fixed number of entries: when the younger is full, it replaces the older. Ids are
unsigned 32-bit little-endian integers in one binary value. NULL counts as the empty
text, which has no ids.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilant.llm.common import mapped

# How the vocabularies split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 1 << 16
REMEMBERED_CHARS = 64
SHORT_BYTES = 48  # up to here, the rank queue takes more time than it saves


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


# The bitmap of filled ranks has words of 256 bits, and one bit a word above them.
WORD_BITS = 8
BITS = [1 << bit for bit in range(1 << WORD_BITS)]
ID_BITS = 32


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values(), default=0) + 1  # no token has this rank
        self.single = [ranks.get(bytes([byte]), self.none) for byte in range(256)]
        # Two tokens that stand side by side, and the token that they merge to.
        self.pairs = {ranks[token[:cut]] << ID_BITS | ranks[token[cut:]]: rank for token, rank in ranks.items()
                      for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.words = [0] * ((self.none >> WORD_BITS) + 1)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.matches = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed."""
        known, out = self.known, []
        for piece in self.matches(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.older.get(piece)
                if ids is None:
                    ids = self.merge(piece.encode())
                if len(piece) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        self.older, self.known = known, {}
                        known = self.known
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return tokens_by_id(self.ranks)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return joined_tokens(self.tokens, ids)

    def merge(self, piece: bytes) -> bytes:
        """The ids of one match."""
        if (whole := self.ranks.get(piece)) is not None:
            return struct.pack("<I", whole)
        single, pair, none, words = self.single, self.pairs.get, self.none, self.words
        ids = [single[byte] for byte in piece]
        n = len(ids)
        if n <= SHORT_BYTES:
            return self.merge_short(ids)
        after = list(range(1, n + 1))  # where the next part starts
        before = list(range(-1, n))
        # The rank of merging the part that starts here with the next one; `none` if there is no
        # such merge, or no part starts here any more.
        offers = [pair(left << ID_BITS | right, none) for left, right in zip(ids, ids[1:])]
        offers.append(none)
        buckets: dict[int, list[int]] = {}
        filled = 0  # which words have a bit set
        fresh = [(rank, start) for start, rank in enumerate(offers) if rank != none]
        while True:
            for rank, start in fresh:
                if rank in buckets:
                    buckets[rank].append(start)
                else:
                    buckets[rank] = [start]
                    words[rank >> WORD_BITS] |= BITS[rank & 255]
                    filled |= 1 << (rank >> WORD_BITS)
            if not filled:
                break
            word = (filled & -filled).bit_length() - 1
            bits = words[word]
            lowest = bits & -bits
            words[word] = bits = bits ^ lowest
            if not bits:
                filled &= filled - 1
            rank = (word << WORD_BITS) + lowest.bit_length() - 1
            starts = buckets.pop(rank)
            if len(starts) > 1:
                starts.sort()
            fresh = []
            for at, start in enumerate(starts):
                if offers[start] != rank:
                    continue  # stale: a neighbour has merged since
                ids[start] = rank
                middle = after[start]
                right = after[start] = after[middle]
                offers[middle] = offers[start] = least = none
                if right < n:
                    before[right] = start
                    offers[start] = least = pair(rank << ID_BITS | ids[right], none)
                    if least != none:
                        fresh.append((least, start))
                if start:
                    left = before[start]
                    offers[left] = joined = pair(ids[left] << ID_BITS | rank, none)
                    if joined != none:
                        fresh.append((joined, left))
                        if joined < least:
                            least = joined
                if least < rank:  # that merge comes first; the other positions wait
                    fresh += [(rank, later) for later in starts[at + 1:]]
                    break
        out, start = [], 0
        while start < n:
            out.append(ids[start])
            start = after[start]
        return struct.pack(f"<{len(out)}I", *out)

    def merge_short(self, ids: list[int]) -> bytes:
        """The same for a match of few bytes, where looking through all offers takes less time than the queue."""
        pair, none = self.pairs.get, self.none
        offers = [pair(left << ID_BITS | right, none) for left, right in zip(ids, ids[1:])]
        while offers and (rank := min(offers)) != none:
            at = offers.index(rank)
            ids[at] = rank
            del ids[at + 1], offers[at]
            if at < len(offers):
                offers[at] = pair(rank << ID_BITS | ids[at + 1], none)
            if at:
                offers[at - 1] = pair(ids[at - 1] << ID_BITS | rank, none)
        return struct.pack(f"<{len(ids)}I", *ids)


def tokens_by_id(ranks: dict[bytes, int]) -> dict[int, bytes]:
    return {rank: token for token, rank in ranks.items()}


def joined_tokens(tokens: dict[int, bytes], ids: bytes) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


_encoder: Encoder | None = None


def encoder_for(ranks: dict[bytes, int]) -> Encoder:
    """This worker's encoder; it keeps what it remembers from one task to the next."""
    global _encoder
    if _encoder is None or _encoder.ranks is not ranks:
        _encoder = Encoder(ranks)
    return _encoder


def encoded(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
            ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the packed ids of each text in place of the text.

    ``decoded_col`` names a further column for the bytes that the ids stand for. The worker that
    encodes a text then also decodes its ids, which takes half the workers of :func:`decoded` after this.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary: of fixed size

    def values(texts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        encoder = encoder_for(shared.value)
        for column in texts:
            ids = [encoder.encode(v.as_py() or "") for v in column]
            made = [pa.array(ids, pa.binary())]
            if decoded_col is not None:
                made.append(pa.array(map(encoder.decode, ids), pa.binary()))
            yield made

    return _replaced(docs, text_col, [ids_col] if decoded_col is None else [ids_col, decoded_col], values)


def decoded(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids",
            bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ids stand for in place of the ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def values(packed: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        tokens = tokens_by_id(shared.value)
        for column in packed:
            yield [pa.array([joined_tokens(tokens, v.as_py() or b"") for v in column], pa.binary())]

    return _replaced(docs, ids_col, [bytes_col], values)


def _replaced(docs: DataFrame, column: str, out: list[str], values) -> DataFrame:
    """Put binary columns made from ``column`` in its place, and in that of columns named as in ``out``."""
    others = [c for c in docs.columns if c not in (column, *out)]
    rest = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(_quoted(c)).alias(f"c{i}")
                                                       for i, c in enumerate(others))).alias("rest"),
                       F.col(_quoted(column)).alias("value"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def inputs() -> Iterator[pa.Array]:
            for batch in batches:
                waiting.append(batch)
                yield batch.column(1)

        for made in values(inputs()):
            yield pa.RecordBatch.from_arrays([waiting.pop().column(0), *made], ["rest", *names])

    names = [f"value{i}" for i in range(len(out))]
    schema = T.StructType([rest.schema["rest"], *(T.StructField(name, T.BinaryType()) for name in names)])
    return rest.transform(mapped, rows, schema).select(
        *(F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)),
        *(F.col(name).alias(c) for name, c in zip(names, out)))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
