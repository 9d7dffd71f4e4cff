"""Shards: equal counts, gapless places, and equal texts side by side."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from vigilant.llm import sharding


def check(rows, shards, total):
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == total and set(counts) <= set(range(shards))
    sizes = [counts[s] for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    for shard, size in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))


def apart(rows):
    """For every text, in how many shards its rows stand."""
    seen = defaultdict(set)
    for row in rows:
        seen[row["row"]].add(row["shard"])
    return {text: len(found) for text, found in seen.items()}


def spread(spark, texts, shards):
    docs = spark.createDataFrame([(i, t, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string, slot string")
    rows = sharding.sharded(docs.repartition(3), shards).collect()
    check(rows, shards, len(texts))
    return apart(rows)


def test_odd_rows_keep_their_columns(docs, rows):
    found = sharding.sharded(docs, 4)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["shard", "slot"]
    check(found.collect(), 4, len(rows))


def test_small_groups_stay_whole(spark):
    texts = [f"copy {i % 12}" for i in range(60)] + [f"single {i}" for i in range(100)] + [None] * 4
    assert set(spread(spark, texts, 5).values()) == {1}


def test_groups_without_singles_are_cut_little(spark):
    found = spread(spark, [f"copy {i % 30}" for i in range(90)], 4)
    assert sum(found.values()) - len(found) <= 6


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    found = spread(spark, ["hot"] * 100 + [f"single {i}" for i in range(200)], 10)
    assert found["hot"] <= 5  # 100 rows need 4 shards of 30


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_shards(spark, count):
    spread(spark, ["a"] * count, 7)
