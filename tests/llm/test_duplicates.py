"""Exact duplicates, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from vigilant.llm import components, exact_dedup, passages, simhash


def low(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("id_bytes", [16, 1])  # one byte gives clashes, which must not matter
def test_equal_texts_form_groups(docs, rows, id_bytes):
    groups = defaultdict(list)
    for row in rows:
        groups[low(row[1])].append(row[0])
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), hashlib.sha256(text).hexdigest()) for i in ids)
    found = exact_dedup.exact_duplicates(docs, id_bytes=id_bytes).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_one_row_of_each_group_stays_with_its_columns(docs, rows):
    left = exact_dedup.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    left = left.collect()
    assert len(left) == len({low(r[1]) for r in rows}) == len({low(r["text"]) for r in left})
    assert {tuple(r) for r in left} <= set(rows)


def test_chunks_join_to_the_text_and_follow_its_content():
    data = random.Random(1).randbytes(3_000_000)
    ends = exact_dedup.chunk_ends(data)
    assert ends[-1] == len(data) and ends == sorted(set(ends))
    moved = exact_dedup.chunk_ends(b"new start" + data)
    assert len({e + 9 for e in ends} & set(moved)) > 0.95 * len(ends)


def print_of(text):
    words = low(text).split()
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [(r[0], print_of(r[1])) for r in rows]
    root = roots_of({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 2)
    least = defaultdict(list)
    for i, p in prints:
        least[root[p]] += [i] if i is not None else []
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == Counter(
        (i, f"{p:016x}", min(least[root[p]], default=None)) for i, p in prints)
    assert simhash.without_near_duplicates(docs).count() == len(set(root.values()))


def test_near_pairs_loses_none(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(6):
            for bit in rng.sample(range(64), rng.choice((1, 1, 2))):
                value ^= 1 << bit
            values.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    want = {tuple(sorted((signed(a), signed(b)))) for a in values for b in values
            if a < b and (a ^ b).bit_count() <= 2}
    for parts in (1, 2, 3):
        assert {tuple(r) for r in simhash.near_pairs(frame, 2, parts).distinct().collect()} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


def test_repeated_passages_match_counts_of_all_windows(docs, rows):
    words = [(r[0], (r[1] or "").encode().split()) for r in rows]
    counts = Counter(tuple(w[i:i + 35]) for _, w in words for i in range(len(w) - 34))
    want = Counter()
    for doc, w in words:
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[doc, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    assert Counter(map(tuple, passages.without_repeated_passages(docs).collect())) == want


def test_equal_windows_share_an_anchor():
    for shift in range(passages.PERIOD):
        for start in range(passages.PERIOD):
            assert any(passages.IN_COVER[(start + k) % passages.PERIOD]
                       and passages.IN_COVER[(start + shift + k) % passages.PERIOD] for k in range(passages.PERIOD))
    assert passages.around(np.array([30]), 100).tolist() == list(range(10, 31))


def test_empty_tables(nothing):
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert passages.without_repeated_passages(nothing).count() == 0
