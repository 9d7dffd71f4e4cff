"""Remove passages that occur more than once, found through difference-cover anchors.

A window is ``WINDOW`` consecutive words of one document. Hashing every window
of a corpus would move as many rows as it has words. Instead, shorter anchors
are hashed only at positions that lie in a difference cover modulo a period:
for any two positions i and j there is a shift k below the period for which
i + k and j + k are both in the cover. Two equal windows therefore share an
anchor at the same place within them. Once the anchors that occur twice are
known, they are extended: only the windows around them are hashed and counted,
with 96 bits, over the whole corpus. Words of a window that also starts
anywhere else are removed.

Counts are summed before rows meet, so a passage that many documents share
costs no more than a rare one.

Words are runs without ASCII white space, unchanged. NULL and empty texts have
none. A document that is repeated, with its id or another one, loses all words
that its windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import ROW_KEY, blocks, mapped, row_key, staged
from vigilant.llm.wordhash import mixed, windows, word_hashes, word_spans

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every difference modulo 21 occurs between two of these
ANCHOR = WINDOW - PERIOD + 1

IN_COVER = np.zeros(PERIOD, bool)
IN_COVER[list(COVER)] = True


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in the cover at which an anchor of a window starts, and the anchors' hashes."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = windows(words, ANCHOR)
    places = np.flatnonzero(np.resize(IN_COVER, len(hashes)))
    return places, hashes[places]


def around(places: np.ndarray, words: int) -> np.ndarray:
    """The starts of all windows that hold an anchor at one of ``places``."""
    marks = np.zeros(words + PERIOD + 1, np.int64)
    np.add.at(marks, np.maximum(places - PERIOD + 1, 0), 1)
    np.add.at(marks, places + 1, -1)
    return np.flatnonzero(np.cumsum(marks)[:max(0, words - WINDOW + 1)])


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in blocks(batch.column(0)):
            found = np.concatenate([anchors(word_hashes(text))[1] for text in texts])
            values, counts = np.unique(found, return_counts=True)
            yield _batch(anchor=values.view(np.int64), n=counts)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch.column(2)):
            found = [anchors(word_hashes(text)) for text in texts]
            sizes = [len(places) for places, _ in found]
            keys = [np.repeat(batch.column(c).to_numpy()[first:first + len(texts)], sizes) for c in (0, 1)]
            yield _batch(anchor=np.concatenate([h for _, h in found]).view(np.int64), _key1=keys[0],
                         _key2=keys[1], place=np.concatenate([p for p, _ in found]).astype(np.int32))


def _window_hashes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the windows at ``starts``, of 64 and 32 bits."""
    other = windows(mixed(words + np.uint64(0xA5A5A5A5)), WINDOW)[starts] >> np.uint64(32)
    return windows(words, WINDOW)[starts].view(np.int64), other.astype(np.uint32).view(np.int32)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, texts, places = batch.columns
        for row in range(batch.num_rows):
            words = word_hashes((texts[row].as_py() or "").encode())
            starts = around(np.array(places[row].as_py(), np.int64), len(words))
            high, low = _window_hashes(words, starts)
            yield _batch(high=high, low=low, doc=np.full(len(starts), doc[row].as_py()),
                         start=starts.astype(np.int32))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], [*columns])


def repeated_windows(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(row key, starts): where windows start whose words also stand elsewhere."""
    keyed = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    repeated = staged(keyed.select("text").transform(mapped, _anchor_counts, "anchor long, n long")
                      .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"),
                      "repeated-anchors")
    found = keyed.transform(mapped, _anchor_rows, "anchor long, _key1 long, _key2 long, place int")
    places = staged(found.join(repeated, "anchor").groupBy(*ROW_KEY).agg(
        F.collect_set("place").alias("places"))  # as long as the document at most
        .withColumn("doc", F.monotonically_increasing_id()), "anchor-places")
    around_anchors = staged(keyed.join(places, ROW_KEY).select("doc", "text", "places").transform(
        mapped, _window_rows, "high long, low int, doc long, start int"), "windows")
    twice = staged(around_anchors.groupBy("high", "low").count().where("count > 1").select("high", "low"),
                   "repeated-windows")
    starts = around_anchors.join(twice, ["high", "low"]).groupBy("doc").agg(
        F.collect_set("start").alias("starts"))
    return staged(places.select("doc", *ROW_KEY).join(starts, "doc").drop("doc"), "repeated-starts")


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts in zip(batch.column("_text"), batch.column("starts")):
            data = (text.as_py() or "").encode()
            first, last = word_spans(data) if data else (np.zeros(0, int), np.zeros(0, int))
            if not starts.is_valid:
                kept = b" ".join(data.split())
                rows.append((len(first), 0, kept))
                continue
            marks = np.zeros(len(first) + 1, np.int64)
            begins = np.array(starts.as_py(), np.int64)
            np.add.at(marks, begins, 1)
            np.add.at(marks, begins + WINDOW, -1)
            stays = np.cumsum(marks[:-1]) == 0
            kept = b" ".join(data[a:b] for a, b in zip(first[stays].tolist(), last[stays].tolist()))
            rows.append((len(first), int((~stays).sum()), kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()),
             pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2].decode() for r in rows], pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document; kept words are joined by one space."""
    starts = repeated_windows(docs, text_col, id_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"), *row_key(id_col, text_col))
    return rows.join(starts, ROW_KEY, "left").select("doc_id", "_text", "starts").transform(
        mapped, _kept_rows, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
