"""Log probabilities of texts under models learned from a part of the corpus.

Two models share one pass over the training texts. The base model is a unigram
model over words, with half a count added to each. The main model is a weighted
context tree over bytes (see :mod:`vigilant.llm.context_tree`); it prices every
byte, known words or not, and an end mark.

All training words and byte contexts are counted. Words that make up at least
one in ``FREQUENT`` of all tokens are at most that many, so their counts are
sent to every task; only the others meet their documents in a join.

Every context seen ``LEAST`` times has a node of its own, so the tree grows with
the training texts. It is never held in one place: contexts that end in the same
three bytes are weighted together in one task, and only those of up to two
bytes, of which there are at most 65,793, are shared. Documents are scored in
portions. The distinct byte contexts of a portion are sent to their subtrees, and
come back with their prices to the portion's texts.

Texts are lower-cased in A-Z. NULL counts as the empty text: one end mark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm import context_tree
from vigilant.llm.common import blocks, mapped, staged
from vigilant.llm.context_tree import END
from vigilant.llm.wordhash import WHITE, word_hashes

DEPTH = 5
LEAST = 4
SHARED = 2  # the longest contexts whose nodes every task has
ROOT = (1 << 8 * (SHARED + 1)) - 1  # the bytes that name a context's subtree
PORTION_BYTES = 64 << 20
FREQUENT = 1 << 17
STEP = 1 << 13  # keys that are priced at a time, at least
WORD, GRAM = 0, 1
END_WORD = np.int64(-1)


def _padded(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts in a row, each after ``depth`` zero bytes and before an end mark; where each starts."""
    pad = bytes(depth)
    data = np.frombuffer(b"".join(part for t in texts for part in (pad, t, bytes([END]))), np.uint8)
    sizes = np.array([len(t) + depth + 1 for t in texts])
    return data, np.cumsum(sizes) - sizes


def _grams(texts: list[bytes], depth: int) -> np.ndarray:
    """Every byte with the ``depth`` bytes before it, oldest first."""
    data, starts = _padded(texts, depth)
    out = np.zeros(len(data) - depth, np.int64)
    for back in range(depth, -1, -1):
        out = (out << 8) | data[depth - back:len(data) - back]
    real = np.ones(len(data), bool)
    for k in range(depth):
        real[starts + k] = False
    return out[real[depth:]]


def words_by_text(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in order, and how many each text has."""
    joined = b" ".join(texts)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.diff(WHITE[np.frombuffer(joined, np.uint8)].astype(np.int8), prepend=1) < 0
    upto = np.concatenate(([0], np.cumsum(begins)))
    ends = np.minimum(np.cumsum(sizes), len(joined))
    return word_hashes(joined).view(np.int64), np.diff(upto[ends], prepend=0)


class _Counts:
    """Counts of 64-bit keys, merged whenever many have been added."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > 1_500_000:
            merged = self.merged()
            self.parts, self.size = [merged], 0

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in self.parts] or [np.zeros(0, np.int64)])
        counts = np.concatenate([c for _, c in self.parts] or [np.zeros(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, int)
        return keys[first], np.add.reduceat(counts, first) if len(first) else counts


@dataclass
class ShortContexts:
    """The nodes of contexts of up to ``SHARED`` bytes, and what the longest of them hand down."""

    contexts: list[np.ndarray]
    ones: list[np.ndarray]
    share: np.ndarray
    mixture: np.ndarray


@dataclass
class LanguageModel:
    words: DataFrame  # key, n: the count of every training word
    tokens: int
    distinct: int
    grams: DataFrame  # key, n: the count of every byte with its context in the training texts
    short: ShortContexts
    depth: int
    least: int

    def word_score(self, count: Column) -> Column:
        return F.log10((count + 0.5) / F.lit(self.tokens + 0.5 * (self.distinct + 1)))


def fit(texts: DataFrame, text_col: str = "text", depth: int = DEPTH, least: int = LEAST) -> LanguageModel:
    """Count the words and byte contexts of all ``texts``; ``depth`` is above ``SHARED``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams, ends = _Counts(), _Counts(), 0
        for batch in batches:
            for _, block in blocks(batch.column(0)):
                block = [t.lower() for t in block]
                words.add(words_by_text(block)[0])
                grams.add(_grams(block, depth))
                ends += len(block)
        for kind, (keys, counts) in ((WORD, words.merged()), (GRAM, grams.merged()),
                                     (WORD, (np.array([END_WORD]), np.array([ends])))):
            for at in range(0, len(keys), 1 << 17):
                part = slice(at, at + (1 << 17))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys[part]), kind, np.int32)), pa.array(keys[part]),
                     pa.array(counts[part].astype(np.int64))], ["kind", "key", "n"])

    counted = staged(texts.select(text_col).transform(mapped, count, "kind int, key long, n long")
                     .groupBy("kind", "key").agg(F.sum("n").alias("n")).where("n > 0"), "language-counts")
    words = counted.where(F.col("kind") == WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    grams = counted.where(F.col("kind") == GRAM).select("key", "n")
    return LanguageModel(words, int(tokens), int(distinct), grams, _short_contexts(grams, depth, least), depth, least)


def _by_subtree(grams: DataFrame) -> DataFrame:
    """Rows (key, n), those of contexts that end in the same bytes together."""
    root = F.shiftright("key", 8).bitwiseAND(F.lit(ROOT))
    return grams.select("key", "n").repartition(root).sortWithinPartitions(root)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of whole subtrees, several at a time."""
    held = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        held = [np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns)]
        roots = (held[0] >> 8) & ROOT
        whole = np.searchsorted(roots, roots[-1]) if len(roots) else 0
        if whole:
            yield held[0][:whole], held[1][:whole]
            held = [column[whole:] for column in held]
    if len(held[0]):
        yield held[0], held[1]


def _short_contexts(grams: DataFrame, depth: int, least: int) -> ShortContexts:
    """Weigh all subtrees, and from their sums the nodes of the contexts above them."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _subtrees(batches):
            contexts, counts, parents = context_tree.counted(keys, n, SHARED + 1, depth, least)
            weighted, _ = context_tree.weigh(counts, parents)
            every, totals, _ = context_tree.counted(keys, n, SHARED, SHARED, 0)
            table = np.zeros((len(every[0]), 256 + 256 + 255))
            table[:, :256] = totals[0]
            above = np.searchsorted(every[0], contexts[0] & ((1 << 8 * SHARED) - 1))
            np.add.at(table, above, np.concatenate((np.zeros_like(counts[0]), counts[0], weighted), axis=1))
            node, slot = np.nonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array(every[0][node]), pa.array(slot), pa.array(table[node, slot])], ["context", "slot", "value"])

    # At most 767 values for each of 65,536 contexts, however large the corpus is.
    sums = (_by_subtree(grams).transform(mapped, weigh, "context long, slot long, value double")
            .groupBy("context", "slot").agg(F.sum("value").alias("value")).toPandas())
    names, at = np.unique(sums["context"].to_numpy(np.int64), return_inverse=True)
    table = np.zeros((len(names), 767))
    table[at, sums["slot"].to_numpy(np.int64)] = sums["value"].to_numpy()
    node, byte = np.nonzero(table[:, :256])
    contexts, counts, parents = context_tree.counted(names[node] << 8 | byte, table[node, byte], 0, SHARED, least)
    if not len(contexts[0]):
        contexts[0], counts[0], parents[0] = np.zeros(1, np.int64), np.zeros((1, 256)), np.zeros(1, np.int64)
    own = table[np.searchsorted(names, contexts[-1])]
    nodes = context_tree.weigh(counts, parents, (own[:, 256:512], own[:, 512:]))[1]
    return ShortContexts(contexts, *context_tree.mix(nodes, parents, *context_tree.untouched(1)))


def _place(key: Column, asked: int, depth: int) -> Column:
    """A key as one number that orders keys by subtree, and in each the counted ones before the asked ones."""
    width = 8 * (depth - SHARED)
    root = F.shiftright(key, 8).bitwiseAND(F.lit(ROOT))
    older = F.shiftright(key, 8 * (SHARED + 2))
    return (F.shiftleft(root, width + 1).bitwiseOR(F.lit(asked << width).cast("long"))
            .bitwiseOR(F.shiftleft(older, 8)).bitwiseOR(key.bitwiseAND(F.lit(255))))


def _key(place: np.ndarray, depth: int) -> np.ndarray:
    """The keys at these places."""
    width = 8 * (depth - SHARED)
    older = (place & ((1 << width) - 1)) >> 8
    return older << 8 * (SHARED + 2) | place >> (width + 1) << 8 | place & 255


def _countable(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places, their values and whether they are asked for, with all counted keys of the subtrees that are asked for.

    The asked keys of a subtree may come in several parts, each with its counted keys.
    """
    def part(place: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return place, value, (place >> width & 1).astype(bool)

    place, value, again = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    waiting, size = [], 0
    for batch in batches:
        waiting.append([column.to_numpy() for column in batch.columns])
        size += batch.num_rows
        if size < max(STEP, again):
            continue
        place, value = (np.concatenate((old, *new)) for old, new in zip((place, value), zip(*waiting)))
        waiting, size = [], 0
        last = np.searchsorted(place, place[-1] >> (width + 1) << (width + 1))
        if place[-1] >> width & 1:
            yield part(place, value)
            counted = np.searchsorted(place, place[-1] >> width << width)
            place, value = place[last:counted], value[last:counted]
        else:
            if last:
                yield part(place[:last], value[:last])
            place, value = place[last:], value[last:]
        again = len(place)
    if size:
        yield part(*(np.concatenate((old, *new)) for old, new in zip((place, value), zip(*waiting))))


def priced(asked: DataFrame, model: LanguageModel) -> DataFrame:
    """Every key that a portion asks for, with the log2 probability (cost) of its last byte after the others.

    ``asked`` has rows (portion, key). Keys and costs come as lists, several for each portion.
    """
    shared = asked.sparkSession.sparkContext.broadcast(model.short)
    depth, least = model.depth, model.least
    width = 8 * (depth - SHARED)

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = shared.value
        for place, value, wanted in _countable(batches, width):
            if not wanted.any():
                continue
            roots = place >> (width + 1)
            counts = ~wanted & np.isin(roots, roots[wanted])
            first = np.diff(place[wanted], prepend=-1) != 0  # portions often ask for the same key
            keys = _key(place[wanted][first], depth)
            cost = np.zeros(len(keys), np.float32)
            context_tree.looked_up(keys, 0, short.contexts, short.ones, cost)
            if counts.any():
                contexts, tables, parents = context_tree.counted(
                    _key(place[counts], depth), value[counts], SHARED + 1, depth, least)
                above = np.searchsorted(short.contexts[-1], contexts[0] & ((1 << 8 * SHARED) - 1))
                nodes = context_tree.weigh(tables, parents)[1]
                ones = context_tree.mix(nodes, parents, short.share[above], short.mixture[above])[0]
                context_tree.looked_up(keys, SHARED + 1, contexts, ones, cost)
            order = np.argsort(value[wanted], kind="stable")
            portion, at = value[wanted][order], (np.cumsum(first) - 1)[order]
            starts = np.flatnonzero(np.diff(portion, prepend=portion[0] - 1))
            offsets = pa.array(np.append(starts, len(portion)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(portion[starts]), pa.ListArray.from_arrays(offsets, pa.array(keys[at])),
                 pa.ListArray.from_arrays(offsets, pa.array(cost[at]))], ["portion", "keys", "costs"])

    key = F.col("key")
    every = (model.grams.select(_place(key, 0, depth).alias("place"), F.col("n").alias("value"))
             .unionByName(asked.select(_place(key, 1, depth).alias("place"), F.col("portion").alias("value"))))
    return (every.repartition(F.shiftright("place", width + 1)).sortWithinPartitions("place")
            .transform(mapped, price, "portion long, keys array<long>, costs array<float>"))


def _in_portions(rows: DataFrame, depth: int) -> DataFrame:
    """``rows`` (row, text) with the number of their portion, and every portion's distinct keys."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, size, grams = TaskContext.get().partitionId() << 32, 0, _Counts()

        def keys() -> Iterator[pa.RecordBatch]:
            found = grams.merged()[0]
            for at in range(0, len(found), 1 << 17):
                part = found[at:at + (1 << 17)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), portion)), pa.array(part), pa.nulls(len(part), row_type),
                     pa.nulls(len(part), pa.string())], ["portion", "key", "row", "text"])

        for batch in batches:
            row_type = batch.column(0).type
            for first, block in blocks(batch.column(1)):
                grams.add(_grams([t.lower() for t in block], depth))
                size += sum(map(len, block))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), portion)), pa.nulls(len(block), pa.int64()),
                     batch.column(0).slice(first, len(block)), batch.column(1).slice(first, len(block))],
                    ["portion", "key", "row", "text"])
                if size >= PORTION_BYTES:
                    yield from keys()
                    portion, size, grams = portion + 1, 0, _Counts()
        if size or grams.size:
            yield from keys()

    schema = rows.select(F.lit(0).cast("long").alias("portion"), F.lit(None).cast("long").alias("key"),
                         F.when(F.lit(True), F.col("row")).alias("row"), "text").schema
    for field in schema:
        field.nullable = True
    return staged(rows.transform(mapped, split, schema), "language-portions")


def _with_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with a text, and the sorted keys and their costs of their portion, which come before them."""
    keys, costs, current, ready = [], [], None, None
    for batch in batches:
        portion, has_keys = batch.column(2).to_numpy(), batch.column(3).is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(portion) != 0) | (np.diff(has_keys.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(portion)]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if has_keys[start]:
                if portion[start] != current:
                    keys, costs, current = [], [], portion[start]
                keys.append(part.column(3).flatten().to_numpy())
                costs.append(part.column(4).flatten().to_numpy())
            else:
                if portion[start] != ready:
                    known, cost = np.concatenate(keys), np.concatenate(costs)
                    order = np.argsort(known)
                    keys, costs, ready = [known[order]], [cost[order]], portion[start]
                yield part, keys[0], costs[0]


def scored(docs: DataFrame, model: LanguageModel, text_col: str = "text",
           frequent: int = FREQUENT) -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, base_score and score (log10 probabilities)."""
    others = [c for c in docs.columns if c != text_col]
    limit = max(1.0, model.tokens / frequent)
    top = model.words.where(F.col("n") >= limit).toPandas().sort_values("key")  # at most `frequent` rows
    shared = docs.sparkSession.sparkContext.broadcast(
        (top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))
    depth = model.depth
    unit = model.tokens + 0.5 * (model.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = shared.value
        logs = np.log10((counts + 0.5) / unit)
        for batch, known, costs in _with_prices(batches):
            for first, block in blocks(batch.column(1)):
                block = [t.lower() for t in block]
                lengths = np.array([len(t) + 1 for t in block])
                bits = np.add.reduceat(costs[np.searchsorted(known, _grams(block, depth))].astype(np.float64),
                                       np.cumsum(lengths) - lengths)
                words, sizes = words_by_text(block)
                # Every text ends with an end mark, which is a word like any other.
                ends = np.cumsum(sizes)
                words = np.insert(words, ends, END_WORD)
                sizes = sizes + 1
                at = np.minimum(np.searchsorted(keys, words), max(0, len(keys) - 1))
                found = keys[at] == words if len(keys) else np.zeros(len(words), bool)
                value = np.where(found, logs[at], 0.0) if len(keys) else np.zeros(len(words))
                begins = np.cumsum(sizes) - sizes
                rare = [words[b:b + s][~found[b:b + s]] for b, s in zip(begins, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(block)), pa.array(sizes.astype(np.int64)),
                     pa.array(np.add.reduceat(found.astype(np.int64), begins)),
                     pa.array(np.add.reduceat(value, begins)), pa.array(bits * math.log10(2)),
                     pa.array(rare, pa.list_(pa.int64()))],
                    ["row", "n_tokens", "known", "base", "score", "rare"])

    rows = docs.select(F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(others)), F.lit(0).alias("_"))
                       .alias("row"), F.col(text_col).alias("text"))
    schema = rows.drop("text").select(
        "row", *(F.lit(0).cast(kind).alias(name) for name, kind in (
            ("n_tokens", "long"), ("known", "long"), ("base", "double"), ("score", "double"))),
        F.array().cast("array<long>").alias("rare")).schema
    portions = _in_portions(rows, depth)
    asked = portions.where("key is not null").select("portion", "key")
    together = priced(asked, model).unionByName(
        portions.where("key is null").select("portion", "row", "text"),
        allowMissingColumns=True).select("row", "text", "portion", "keys", "costs")
    parts = staged(together.repartition("portion").sortWithinPartitions("portion", F.col("keys").isNull())
                   .transform(mapped, score, schema).withColumn("id", F.monotonically_increasing_id()),
                   "language-scores")
    known = F.coalesce("n", F.lit(0))
    tail = (parts.select("id", F.explode("rare").alias("key"))
            .join(model.words.where(F.col("n") < limit), "key", "left")
            .groupBy("id").agg(F.sum(model.word_score(known)).alias("tail_base"),
                               F.count("n").alias("tail_known")))
    return parts.join(tail, "id", "left").select(
        *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)), "n_tokens",
        (F.col("known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("tail_base", F.lit(0.0))).alias("base_score"), "score")
