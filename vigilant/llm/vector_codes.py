"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to whole numbers and cut into equal parts. Every part position
has a codebook of its own, refined in rounds: assign each part to its nearest
entry, then move each entry to the mean of its parts. Sums and distances are whole
numbers, so the result does not depend on how rows are dealt to tasks.

The nearest entry is found by walking through neighbour lists. Every entry holds
all entries in order of distance. A search starts at some entry, reads its list,
and jumps to the list of any nearer entry it meets. It ends where the list is
beyond twice the distance to the part: by the triangle inequality, nothing there
can be nearer. Entries met before are marked and not measured again.

Rows whose vector is NULL or empty, or holds NULL or non-finite components, are
left out, and so are those whose length differs from the vector of the smallest id.
Parts of unequal length are filled up with zeros. Scaled components count as the
bound of :func:`largest` if they are beyond it, which keeps distances exact. Repeated
ids are rows of their own. Fewer rows than entries give smaller codebooks, and an
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilant.llm.common import mapped, staged

SCALE = 1024
# Places of a list that a search reads before its first jump, and the growth of later readings.
FIRST_READING, GROWTH = 32, 8


def largest(width: int) -> int:
    """Components of parts of this width have exact distances in doubles up to this size."""
    return int((2 ** 51 / max(width, 1)) ** 0.5)


class Neighbours:
    """One codebook, and for every entry all entries in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.squares = (entries ** 2).sum(axis=1)
        gaps = self.squares[:, None] - 2 * entries @ entries.T + self.squares
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part and its squared distance; of equal ones, the first.

        Parts that stand at the same place of the same list read on together.
        """
        count = len(self.entries)
        squares = (parts ** 2).sum(axis=1)
        at, place = np.zeros((2, len(parts)), dtype=np.int64)
        best = squares - 2 * parts @ self.entries[0] + self.squares[0]
        met = np.zeros((len(parts), count), dtype=bool)
        met[:, 0] = True
        reading, live = FIRST_READING, np.arange(len(parts))
        while live.size:
            where = at[live] * count + place[live]
            by = np.argsort(where, kind="stable")
            further = []
            for rows in np.split(live[by], np.flatnonzero(np.diff(where[by])) + 1):
                entry, first = at[rows[0]], place[rows[0]]
                reach = 4 * best[rows]
                end = min(first + reading, np.searchsorted(self.gaps[entry], reach.max(), "right"))
                near = self.order[entry, first:end]
                new = ~met[rows[:, None], near]
                near, new = near[new.any(axis=0)], new[:, new.any(axis=0)]
                place[rows] = end
                more = reach >= self.gaps[entry, end] if end < count else np.zeros(len(rows), dtype=bool)
                if near.size:
                    met[rows[:, None], near] = True
                    away = squares[rows, None] - 2 * parts[rows] @ self.entries[near].T + self.squares[near]
                    away[~new] = np.inf
                    least = away.min(axis=1)
                    to = np.where(away == least[:, None], near, count).min(axis=1)
                    jump = (least < best[rows]) | ((least == best[rows]) & (to < at[rows]))
                    at[rows[jump]], best[rows[jump]], place[rows[jump]] = to[jump], least[jump], 0
                    more |= jump
                further.append(rows[more])
            live, reading = np.concatenate(further), reading * GROWTH
        return at, best


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part position, as whole numbers: (parts, entries, width)."""

    entries: np.ndarray
    length: int

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scaled parts of a column of vectors: (parts, rows, width)."""
        parts, _, width = self.entries.shape
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        bound = largest(width)
        scaled = np.clip(np.floor(flat.reshape(len(vectors), self.length) * SCALE), -bound, bound)
        filled = np.pad(scaled, ((0, 0), (0, parts * width - self.length)))
        return np.ascontiguousarray(filled.reshape(len(vectors), parts, width).transpose(1, 0, 2))

    def search(self) -> Callable[[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
        lists = [Neighbours(entries.astype(np.float64)) for entries in self.entries]
        return lambda cut: [book.nearest(part) for book, part in zip(lists, cut)]

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def _first(rows: DataFrame, count: int) -> list:
    """The vectors of the ``count`` smallest ids; equal ids in order of their vectors."""
    return [r["_vector"] for r in rows.orderBy(F.col("_id").asc_nulls_last(), "_vector").limit(count).collect()]


def fit(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
        entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks that start as the vectors of the smallest ids; None if no vector is usable.

    Each round sums the parts of every entry within its task first, so no more than
    one row per entry and task is shuffled, and one per entry reaches the driver.
    """
    vectors = rows.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector")).where(
        _usable(F.col("_vector")))
    smallest = _first(vectors, 1)
    if not smallest:
        return None
    length = len(smallest[0])
    vectors = vectors.where(F.size("_vector") == length)
    width = -(-length // parts)
    start = Codebooks(np.zeros((parts, 0, width), dtype=np.int64), length)
    books = Codebooks(start.cut(pa.array(_first(vectors, entries), pa.list_(pa.float64()))).astype(np.int64), length)
    for _ in range(rounds):
        books = _moved(vectors.select("_vector"), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks with every used entry at the rounded-down mean of the parts nearest to it."""
    parts, count, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = books.search()
        totals, sizes = np.zeros((parts, count, width)), np.zeros((parts, count), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                cut = books.cut(batch.column(0))
                for part, (at, _) in enumerate(nearest(cut)):
                    order = np.argsort(at, kind="stable")
                    used, first = np.unique(at[order], return_index=True)
                    totals[part, used] += np.add.reduceat(cut[part][order], first)
                    sizes[part] += np.bincount(at, minlength=count)
        part, entry = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(sizes[part, entry]),
             pa.array(totals[part, entry].astype(np.int64).tolist(), pa.list_(pa.int64()))],
            names=["part", "entry", "size", "total"])

    moved = books.entries.copy()
    found = (mapped(vectors, sums, "part int, entry int, size long, total array<long>")
             .groupBy("part", "entry")
             .agg(F.sum("size").alias("size"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")))
    for row in found.collect():
        moved[row["part"], row["entry"]] = [total // row["size"] for total in row["total"]]
    return Codebooks(moved, books.length)


def encoded(rows: DataFrame, books: Codebooks, vector_col: str = "embedding", code_col: str = "code",
            error_col: str = "error") -> DataFrame:
    """The rows with usable vectors, the vector replaced by its code and its squared error.

    A code is the hexadecimal entry number of every part in order, in as many digits
    as the largest number needs. Columns of ``rows`` that are named like the two results
    are left out.
    """
    digits = len(f"{max(books.entries.shape[1] - 1, 0):x}") + 1 & ~1
    keep = [c for c in rows.columns if c not in (vector_col, code_col, error_col)]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = books.search()
        for batch in batches:
            if batch.num_rows:
                found = nearest(books.cut(batch.column(len(keep))))
                texts = ["".join(f"{n:0{digits}x}" for n in row) for row in zip(*[at.tolist() for at, _ in found])]
                errors = sum(away for _, away in found).astype(np.int64)
                yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(texts), pa.array(errors)],
                                                 names=keep + [code_col, error_col])

    vector = F.col(vector_col)
    usable = rows.where(_usable(vector) & (F.size(vector) == books.length)).select(*keep, vector)
    schema = T.StructType([rows.schema[c] for c in keep]).add(code_col, "string").add(error_col, "long")
    return mapped(usable, codes, schema)


def compressed(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
               **shape: int) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all usable vectors, with the summed error of each group, and the codebooks.

    NULL groups count as one group. ``shape`` goes to :func:`fit`.
    """
    rows = rows.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"), F.col(group_col).alias("_group"))
    books = fit(rows, "_id", "_vector", **shape)
    if books is None:
        none = rows.where("false").select("_id", "_group", *[F.lit(None).cast(t).alias(n) for n, t in (
            ("code", "string"), ("error", "long"), ("group_error", "long"))])
        return _named(none, id_col, group_col), None
    codes = staged(encoded(rows, books, "_vector"), "vector-codes")
    errors = codes.groupBy(F.col("_group").alias("_of")).agg(F.sum("error").alias("group_error"))
    joined = codes.join(staged(errors, "group-errors"), F.col("_group").eqNullSafe(F.col("_of")))
    return _named(joined, id_col, group_col), books


def _named(codes: DataFrame, id_col: str, group_col: str) -> DataFrame:
    return codes.select(F.col("_id").alias(id_col), F.col("_group").alias(group_col), "code", "error", "group_error")
