"""The hash tree against one built in plain loops. Rows and changes to them are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vigilant.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """Root of a list of hashes, and for each of them its runs on the way up, with its place in them."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, where):
            path.append((nodes[at // 8 * 8:at // 8 * 8 + 8], at % 8))
        where = [at // 8 for at in where]
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def by_hand(rows):
    """(id, leaf, presented) per group: what the operator should return."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r[1:] for r in rows if r[0] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for g in groups}
    grown = {g: grow([r[1] for r in tree]) for g, tree in trees.items()}
    root, above = grow([grown[g][0] for g in groups])
    for g, higher in zip(groups, above):
        for (key, leaf, presented), path in zip(trees[g], grown[g][1]):
            folded, siblings = presented, []
            for run, at in path + higher:
                siblings += run[:at] + run[at + 1:]
                folded = h(*run[:at], folded, *run[at + 1:])
            yield key, leaf, grown[g][0], root, h(*siblings), folded, folded == root


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 70, None: 9, "é": 1, "b": 8}, {"a": 4097, "b": 65},
                                   {f"g{i}": 1 for i in range(70)}])
def test_tree_matches_plain_loops(spark, sizes):
    rows = [(g, i // 2 * 3 if i else None, h(str(g), str(i)), h("changed") if i % 3 == 1 else h(str(g), str(i)))
            for g, size in sizes.items() for i in range(size)]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, presented string").repartition(3)
    found = manifest.proven(df, presented_col="presented")
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(by_hand(rows), key=key)


def test_records_tell_null_from_empty_and_dash(docs, rows, nothing):
    fields = ["doc_id", "text", "lang"]
    hashed = docs.select(*fields, manifest.record_hash(*map(F.col, fields)).alias("leaf"))
    for r in hashed.collect():
        want = "".join("-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in fields)
        assert r["leaf"] == h(want)
    found = manifest.proven(hashed).collect()
    assert len(found) == len(rows) and all(r["verified"] for r in found)
    assert manifest.proven(nothing.withColumn("leaf", F.lit(""))).count() == 0
