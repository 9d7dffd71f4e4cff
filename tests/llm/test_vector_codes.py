"""Vector codes against a plain search of all entries, in whole numbers. All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from vigilant.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row string"


def vectors(count: int, length: int = 8) -> list[tuple]:
    rng = random.Random(3)
    near = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(9)]
    rows = []
    for i in range(count):
        centre = near[i % 9] if i % 5 else near[0]
        vector = [float(np.float32(x + rng.gauss(0, 0.2))) for x in centre] if i % 7 else near[0]
        rows.append((i * 2, vector, None if i % 4 == 0 else i % 3, "own", "r"))
    return rows


def by_hand(rows, parts, entries, rounds):
    """Codes by measuring every entry for every part."""
    usable = sorted((r[0], [math.floor(1024 * np.float32(x).item()) for x in r[1]], r[2]) for r in rows
                    if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and len(r[1]) == 8)
    width = 8 // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in usable[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((away(cut(v, p), e), i) for i, e in enumerate(books[p])) for p in range(parts)]
                      for _, v, _ in usable]
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                mine = [cut(v, p) for (_, v, _), f in zip(usable, found) if f[p][1] == i]
                if mine:
                    books[p][i] = [sum(column) // len(mine) for column in zip(*mine)]
    result = {u[0]: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f), u[2]) for u, f in zip(usable, assign())}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return result, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("entries,reading", [(40, 32), (40, 2), (200, 32)])
def test_codes_match_a_full_search(spark, monkeypatch, entries, reading):
    monkeypatch.setattr(vector_codes, "FIRST_READING", reading)
    rows = vectors(150)
    odd = [(-1, None, 1, "", ""), (-2, [], 1, "", ""), (-3, [None] * 8, 1, "", ""), (-4, [math.nan] * 8, 1, "", ""),
           (-5, [math.inf] * 8, None, "", ""), (500, [1.0, 2.0], 1, "", "")]
    codes, books = vector_codes.compressed(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), parts=4,
                                           entries=entries, rounds=2)
    want, digest = by_hand(rows + odd, 4, entries, 2)
    found = codes.collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label"]) for r in found} == want and len(found) == len(want)
    assert books.digest() == digest
    for row in found:
        assert row["group_error"] == sum(e for _, e, label in want.values() if label == row["label"])


def test_no_vectors_and_repeated_ids(spark):
    nothing, books = vector_codes.compressed(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA))
    assert books is None and nothing.count() == 0
    same = [(1, [1.0] * 8, 1, "", "")] * 3 + [(1, [2.0e30] * 8, None, "", "")]
    codes, books = vector_codes.compressed(spark.createDataFrame(same, SCHEMA))
    assert sorted(r["code"] for r in codes.collect()) == ["00000000"] * 3 + ["03030303"]


def test_encoding_keeps_other_columns(spark):
    rows = spark.createDataFrame(vectors(20), SCHEMA)
    books = vector_codes.fit(rows, entries=4, rounds=1)
    found = vector_codes.encoded(rows, books)
    assert found.columns == ["vec_id", "label", "row", "code", "error"]
    assert {len(r["code"]) for r in found.collect()} == {8}
