"""Near duplicates by SimHash fingerprints a few bits apart.

A fingerprint bit is 1 if it is set in more than half of the hashes of a
text's word shingles. Pairs within ``max_bits`` are found by the general
pigeonhole principle: the 64 bits are split into parts, bits that vary
together in the same part, and part i gets a threshold t_i with
``sum(t_i) = max_bits - parts + 1``. Two fingerprints within ``max_bits`` then
differ by at most t_i in some part i. A dynamic programme gives each part the
threshold that keeps the estimated number of probes and candidates lowest. One
side probes every value within t_i of its own, matches are verified on all 64
bits, and groups are the connected components of the verified pairs.

Words are runs without ASCII white space, after lower-casing A-Z. A text with
fewer words than a shingle has its whole sequence as one shingle; a text
without words, or NULL, has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import ROW_KEY, mapped, only_kept, row_key, staged
from vigilant.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
PARTS = 2
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate(([0], np.cumsum(lengths)))
    width = min(shingle_words, len(words))
    joined = memoryview(b" ".join(words))
    digest = xxhash.xxh64_intdigest
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # a bounded number of hashes at a time
        upto = min(n, at + (1 << 16))
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(
            starts[at:upto].tolist(), (starts[at + width:upto + width] - 1).tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint((v.as_py() or "").encode(), words) for v in batch.column("_text")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", *ROW_KEY)), pa.array(prints, pa.int64())],
            ["doc_id", *ROW_KEY, "fp"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row key, fp) of every row."""
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"),
                       *row_key(id_col, text_col)).transform(
            mapped,
        lambda batches: _fingerprint_rows(batches, shingle_words),
        f"doc_id {id_type}, _key1 long, _key2 long, fp long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many bits i and j are both set (64 x 64)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            both += np.rint(bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(64 * 64)), pa.array(both.ravel())], ["cell", "n"])

    cells = prints.select("fp").transform(mapped, count, "cell long, n long")
    table = np.zeros(64 * 64)
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():  # 4,096 rows at any size
        table[cell] = n
    return prints.count(), table.reshape(64, 64)


def correlated_parts(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each bit beside those it varies with most."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, out = set(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.remove(part[0])
        while len(part) < size:
            nearest = max(sorted(free), key=lambda b: related[b, part].mean())
            part.append(nearest)
            free.remove(nearest)
        out.append(sorted(part))
    return out


def allocate_thresholds(total: int, share: np.ndarray, parts: list[list[int]],
                        max_bits: int) -> list[int]:
    """The thresholds of least estimated cost that add up to ``max_bits - parts + 1``.

    The cost of a part at threshold t is the number of probes (every value
    within t bits, for every fingerprint) plus the candidates expected if bits
    differ between two fingerprints as often as their shares of ones imply. A
    part with threshold -1 is not probed.
    """
    def costs(part: list[int]) -> list[float]:
        apart = np.zeros(max_bits + 1)
        apart[0] = 1.0
        for q in 2 * share[part] * (1 - share[part]):
            apart[1:] = apart[1:] * (1 - q) + apart[:-1] * q
            apart[0] *= 1 - q
        out, probes = [0.0], 0
        for t in range(max_bits + 1):
            probes += math.comb(len(part), t)
            out.append(total * probes + total * total * apart[:t + 1].sum())
        return out

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, own in enumerate(costs(part), start=-1):
                now = (cost + own, [*chosen, t])
                if spent + t not in step or now < step[spent + t]:
                    step[spent + t] = now
        best = step
    return best[max_bits - len(parts) + 1][1]


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Every pair (a, b) of different fingerprints at most ``max_bits`` apart.

    ``prints`` holds each fingerprint once, in column ``fp``.
    """
    total, both = bit_statistics(prints)
    split = correlated_parts(total, both, parts)
    thresholds = allocate_thresholds(total, np.diag(both) / max(total, 1), split, max_bits)
    pairs = None
    for bits, threshold in zip(split, thresholds):
        if threshold < 0:
            continue
        mask = _signed(sum(1 << b for b in bits))
        flips = [_signed(sum(1 << b for b in chosen)) for t in range(threshold + 1)
                 for chosen in combinations(bits, t)]
        value = F.col("fp").bitwiseAND(F.lit(mask))
        probes = prints.select(F.col("fp").alias("a"), value.alias("v")).select(
            "a", F.explode(F.transform(F.array(*map(F.lit, flips)),
                                       lambda flip: F.col("v").bitwiseXOR(flip))).alias("value"))
        index = prints.select(F.col("fp").alias("b"), value.alias("value"))
        found = (probes.join(index, "value").where("a < b")
                 .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
                 .select("a", "b"))
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id, row key) of every row.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    reach, the row's own included; NULL ids are never the smallest.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle_words)
                  .withColumn("_row", F.monotonically_increasing_id()), "fingerprints")
    prints = staged(rows.groupBy("fp").agg(
        F.min("doc_id").alias("least"), F.min_by("_row", "doc_id").alias("least_row"),
        F.min("_row").alias("first_row")), "distinct-fingerprints")
    roots = staged(connected_components(near_pairs(prints, max_bits)), "roots")
    labelled = staged(prints.join(roots, prints["fp"] == roots["node"], "left")
                      .select("fp", F.coalesce("root", "fp").alias("root"), "least", "least_row",
                              "first_row"), "labels")
    linked = labelled.join(roots.select("root").distinct(), "root", "left_semi")
    groups = linked.groupBy("root").agg(
        F.min("least").alias("least"), F.coalesce(F.min_by("least_row", "least"), F.min("first_row"))
        .alias("keep_row"))
    alone = labelled.join(roots.select("root").distinct(), "root", "left_anti").select(
        "fp", F.col("least").alias("component_id"),
        F.coalesce("least_row", "first_row").alias("keep_row"))
    members = linked.select("fp", "root").join(groups, "root").select(
        "fp", F.col("least").alias("component_id"), "keep_row")
    components = staged(alone.unionByName(members), "components")
    return rows.join(components, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
        (F.col("_row") == F.col("keep_row")).alias("kept"), *ROW_KEY)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns as they were."""
    decisions = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    return only_kept(docs, staged(decisions.select(*ROW_KEY, "kept"), "kept"), id_col, text_col)
