"""Exact duplicates by content-defined chunk recipes.

Each text is cut where a rolling hash of its last 16 bytes matches a mask, so
equal texts are cut alike. The chunks of the whole corpus meet once, where a
distinct aggregation checks that no two different chunks share an identifier.
From then on a text is its recipe, the ordered list of its chunk identifiers:
only recipes are grouped and compared, never the texts again.

Texts are equal when they agree after lower-casing A-Z. NULL counts as the
empty text. Of equal texts the row with the largest id stays; if ids repeat or
are all NULL, one row of the group stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import ROW_KEY, mapped, only_kept, row_key, staged

WINDOW = 16
AVERAGE_CHUNK = 2048
LONGEST_CHUNK = 1 << 16
GEAR = np.random.default_rng(20240607).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of ``text`` end; depends on the text alone.

    A cut follows each place whose last ``WINDOW`` bytes hash to the mask.
    Stretches without such a place are cut every ``LONGEST_CHUNK`` bytes.
    """
    if len(text) <= WINDOW:
        return [len(text)]
    ends: list[int] = []
    # Long texts are hashed a slice at a time, each with the window before it.
    for start in range(0, len(text), 1 << 20):
        lead = min(start, WINDOW - 1)
        data = np.frombuffer(text, np.uint8, count=min(len(text), start + (1 << 20)) - start + lead,
                             offset=start - lead)
        rolled, width = GEAR[data], 1
        while width < WINDOW:
            longer = rolled.copy()
            longer[width:] += rolled[:-width] << np.uint32(width)
            rolled, width = longer, 2 * width
        cuts = np.flatnonzero((rolled >> np.uint32(8)) % AVERAGE_CHUNK == 0)
        cuts = cuts + start - lead + 1
        ends += cuts[(cuts >= max(WINDOW, start + 1)) & (cuts < len(text))].tolist()
    ends.append(len(text))
    out, last = [], 0
    for end in ends:
        out += range(last + LONGEST_CHUNK, end, LONGEST_CHUNK)
        out.append(end)
        last = end
    return out


def chunk_id(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=id_bytes).digest()


def _chunk_rows(batches: Iterator[pa.RecordBatch], id_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[bytes, bytes] = {}
        repeats: list[tuple[bytes, bytes]] = []
        size = 0
        for value in batch.column(0):
            text, start = (value.as_py() or "").encode().lower(), 0
            for end in chunk_ends(text):
                chunk = text[start:end]
                start, name = end, chunk_id(text[start:end], id_bytes)
                if name not in seen:
                    seen[name] = chunk
                    size += len(chunk)
                elif seen[name] != chunk:
                    repeats.append((name, chunk))
            if size > 8 << 20:
                yield _chunk_batch(seen, repeats)
                seen, repeats, size = {}, [], 0
        if seen:
            yield _chunk_batch(seen, repeats)


def _chunk_batch(seen: dict[bytes, bytes], repeats: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([*seen, *(r[0] for r in repeats)], pa.binary()),
         pa.array([*seen.values(), *(r[1] for r in repeats)], pa.binary())], ["chunk_id", "chunk"])


def _recipe_rows(batches: Iterator[pa.RecordBatch], id_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        recipes, digests = [], []
        for value in batch.column("_text"):
            text, start, ids = (value.as_py() or "").encode().lower(), 0, []
            for end in chunk_ends(text):
                ids.append(chunk_id(text[start:end], id_bytes))
                start = end
            recipes.append(b"".join(ids))
            digests.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", *ROW_KEY)), pa.array(recipes, pa.binary()),
             pa.array(digests, pa.string())], ["doc_id", *ROW_KEY, "recipe", "text_sha256"])


def verified_id_bytes(docs: DataFrame, text_col: str = "text", id_bytes: int = 16) -> int:
    """The length at which every distinct chunk of the corpus has an identifier of its own.

    All distinct chunks are compared, content against content; should two
    share an identifier, identifiers of twice the length are tried.
    """
    while True:
        chunks = docs.select(text_col).transform(
            mapped,
            lambda batches, n=id_bytes: _chunk_rows(batches, n), "chunk_id binary, chunk binary")
        clashes = (chunks.groupBy("chunk_id", "chunk").agg(F.lit(1).alias("one"))
                   .groupBy("chunk_id").count().where("count > 1"))
        if staged(clashes, "chunk-clashes").isEmpty():
            return id_bytes
        if id_bytes >= 64:
            raise ValueError("different chunks share a 512-bit identifier")
        id_bytes = min(64, 2 * id_bytes)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     id_bytes: int = 16) -> DataFrame:
    """One row per document: its group's kept id, size, whether it stays, and the text's SHA-256."""
    id_bytes = verified_id_bytes(docs, text_col, id_bytes)
    id_type = docs.schema[id_col].dataType.simpleString()
    recipes = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"),
                          *row_key(id_col, text_col)).transform(
            mapped,
        lambda batches: _recipe_rows(batches, id_bytes),
        f"doc_id {id_type}, _key1 long, _key2 long, recipe binary, text_sha256 string")
    recipes = staged(recipes.withColumn("_row", F.monotonically_increasing_id()), "recipes")
    groups = staged(recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
        F.coalesce(F.max_by("_row", "doc_id"), F.max("_row")).alias("_keep_row")), "recipe-groups")
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("_row") == F.col("_keep_row")).alias("kept"),
        "text_sha256", *ROW_KEY)


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    decisions = staged(exact_duplicates(docs, id_col, text_col).select(*ROW_KEY, "kept"), "kept")
    return only_kept(docs, decisions, id_col, text_col)
