"""Tokens, licences, fingerprints, mixing, web pages, toxicity and language scores."""

from __future__ import annotations

import math
import os
import random
import struct
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from vigilant.llm import (byte_bpe, context_tree, fingerprints, html_text, language_score, license_scan, mixing,
                          toxicity)
from vigilant.llm.html_dom import read_page


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_public_encoder_and_decode(docs, rows, ranks):
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter((r[0], tuple(public.encode_ordinary(r[1] or ""))) for r in rows if len(r[1] or "") < 50_000)
    ids = byte_bpe.encoded(docs.where("length(text) < 50000 or text is null"), ranks)
    assert "text" not in ids.columns and {"row", "value"} <= set(ids.columns)
    assert Counter((r["doc_id"], struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"])) for r in ids.collect()) == want
    back = byte_bpe.decoded(byte_bpe.encoded(docs, ranks), ranks).select("doc_id", "decoded").collect()
    assert Counter((r[0], bytes(r[1]).decode()) for r in back) == Counter((r[0], r[1] or "") for r in rows)


def test_one_pass_encodes_and_decodes(docs, ranks):
    both = byte_bpe.encoded(docs, ranks, decoded_col="decoded")
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    apart = byte_bpe.decoded(byte_bpe.encoded(docs, ranks).withColumn("packed", F.col("ids")), ranks, "packed")
    columns = ["doc_id", "ids", "decoded"]
    assert Counter(map(tuple, both.select(columns).collect())) == Counter(map(tuple, apart.select(columns).collect()))


def test_merges_of_made_up_ranks():
    # A later token may have a lower rank than the merge that makes it possible.
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"abc": 260, b"cd": 301, b"aa": 302, b"aaaa": 303}
    public = tiktoken.Encoding("made-up", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_bpe.Encoder(ranks), random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
        got = encoder.merge(text.encode())
        assert list(struct.unpack(f"<{len(got) // 4}I", got)) == public.encode_ordinary(text), text


@pytest.mark.parametrize("short", [0, byte_bpe.SHORT_BYTES])
def test_short_and_long_matches_merge_alike(monkeypatch, short):
    monkeypatch.setattr(byte_bpe, "SHORT_BYTES", short)
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"abc": 260, b"cd": 301, b"aa": 302, b"aaaa": 303}
    public = tiktoken.Encoding("made-up", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_bpe.Encoder(ranks), random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices("abcd", k=rng.randint(1, 120)))
        got = encoder.merge(text.encode())
        assert list(struct.unpack(f"<{len(got) // 4}I", got)) == public.encode_ordinary(text), text


def test_frequent_matches_are_merged_once(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 4)
    encoder, merged = byte_bpe.Encoder({bytes([b]): b for b in range(256)}), Counter()
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda piece: merged.update([piece]) or merge(piece))
    text = "".join(f" often {chr(97 + i)}" for i in range(20))
    assert struct.unpack(f"<{len(text)}I", encoder.encode(text)) == tuple(text.encode())
    assert merged[b" often"] == 1 and len(encoder.known) + len(encoder.older) <= 8


def test_licences_are_found_by_phrase_and_notice(spark):
    texts = {1: "x y. All rights\nreserved. all RIGHTS reserved", 2: "Released under the MIT License.",
             3: "a license under the sun", 4: None, 5: "Licensed under CC BY-NC 4.0.",
             6: "text Licensed under the Apache License,\nVersion 2.0 more"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.license_summary(license_scan.license_places(frame)).collect()}
    assert tuple(found[1])[1:7] == (8, 2, 2, 5, "reserved", "reserved")
    assert {i: r["labels"] for i, r in found.items()} == {
        1: "reserved", 2: "mit", 3: "", 4: "", 5: "cc-by,cc-by-nc", 6: "apache"}
    assert tuple(found[4])[1:] == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize("text, labels", [
    ("Creative Commons Attribution-NonCommercial 4.0", {"cc-by-nc"}),
    ("a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence", {"cc-by-nc-sa"}),
    ("Creative Commons Attribution 4.0 and CC BY-NC-SA", {"cc-by", "cc-by-nc-sa"}),
    ("Licensed under the Apache 2.0 license", {"apache"}), ("SPDX-License-Identifier: MIT", {"mit"}),
    ("Eclipse Public License and GNU Free Documentation License", {"epl", "gfdl"}), ("Boost Software License", {"boost"}),
])
def test_the_longest_name_at_a_place_gives_the_label(text, labels):
    index = license_scan.NoticeIndex(license_scan.NOTICES, 1000, {})
    assert {label for label, *_ in index.find(license_scan.words_of(text))} == labels


def test_a_common_notice_beside_a_rare_one_is_found():
    texts = {label: text for label, text, _ in license_scan.NOTICES}
    common = license_scan.words_of(texts["apache"])
    index = license_scan.NoticeIndex(license_scan.NOTICES, 1000, dict.fromkeys(common, 900))
    found = index.find(license_scan.words_of(f"{texts['bsd']}. {texts['apache']}"))
    assert {label for label, *_ in found} == {"apache", "bsd"}


def test_short_and_changed_notices_keep_their_label():
    index = license_scan.NoticeIndex(license_scan.NOTICES, 1000, {})
    find = lambda text: index.find(license_scan.words_of(text))
    for text, label in {
            "licensed under the Mozilla Public License 2.0": "mpl", "see the Apache License 2.0 for this": "apache",
            "licensed under the GNU Lesser General Public License": "lgpl", "CC0 1.0": "cc0", "The Unlicense": "unlicense",
            "redistribution and use in source and binary forms is fine": "bsd"}.items():
        assert {found[0] for found in find(text)} == {label}, text
    assert [found[1:] for found in find("MIT License MIT License")] == [(0, 1, 1.0), (2, 3, 1.0)]
    assert find("redistribution and use in source and binary forms")[0][3] < 0.5
    assert not find("the photo was released into the public domain")


def test_edited_texts_and_likeness(docs, rows):
    found = fingerprints.edited_fingerprints(docs).select(
        "doc_id", "text", "edited", "sketch", fingerprints.likeness("sketch", "edited_sketch").alias("near")).collect()
    assert len(found) == len(rows)
    ring = sorted({(r[0], r[1]) for r in rows if r[0] is not None and r[0] != 27}, key=lambda r: -r[0])
    edited = {r["doc_id"]: r["edited"] for r in found}
    for (doc, text), (_, after) in zip(ring, ring[1:]):
        if doc not in (30, 27):  # between these two, the id that occurs twice
            n = len(text or "") // 3
            assert edited[doc] == (text or "")[:len(text or "") - n] + (after or "")[:n]
    sketches = {}
    for r in found:
        assert sketches.setdefault(r["text"], r["sketch"]) == r["sketch"] and 0 <= r["near"] <= 1


def test_sketches_estimate_containment(spark):
    words = [f"w{i}" for i in range(9000)]
    frame = spark.createDataFrame([(" ".join(words[:1500]), " ".join(words))], "a string, b string")
    frame = fingerprints.with_sketch(fingerprints.with_sketch(frame, "a", "sa"), "b", "sb")
    inside, outside = frame.select(fingerprints.containment("sa", "sb"), fingerprints.containment("sb", "sa")).first()
    assert inside == 1 and abs(outside - 1 / 6) < 0.05


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = [(i, "w " * rng.choice((0, 5, 50, 400)), None if i % 4 == 3 else "abc"[i % 4]) for i in range(2000)]
    plan = mixing.mix_plan(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    again = mixing.mix_plan(spark.createDataFrame(docs[::-1], "doc_id long, text string, source string")).collect()
    assert {(r["doc_id"], r["copies"]) for r in plan} == {(r["doc_id"], r["copies"]) for r in again}
    sizes, taken, target = Counter(), Counter(), {}
    for r in plan:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert math.isclose(sum(target.values()), 1.5 * sum(sizes.values()), rel_tol=1e-9)
    assert all(target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] / target[s] - 1) < 0.02 for s in sizes)


def test_mixed_rows_keep_their_columns(docs, nothing):
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    copies = sum(r["copies"] for r in mixing.mix_plan(docs).collect())
    assert out.count() == copies
    assert mixing.mixed(nothing).count() == 0


def test_main_text_of_unseen_layouts(spark):
    rng, trees, right = random.Random(77), html_text.trained(spark), 0
    for _ in range(200):
        page = read_page(html_text.training_page(rng))
        want = [text for _, text in page.pieces if html_text.MAIN in text]
        right += html_text.main_texts([page], trees)[0] == "\n".join(want)
    assert right >= 160
    odd = [(1, "u", None), (2, "u", ""), (3, None, "plain < text"), (4, "u", "<div><p>cut <b off"), (5, "u", "<" * 5000)]
    found = html_text.extracted(spark.createDataFrame(odd, "page_id long, url string, html string")).collect()
    assert [r["page_id"] for r in found] == [1, 2, 3, 4, 5] and found[0]["text"] == found[1]["text"] == ""


@pytest.mark.parametrize("source, pieces", [
    ("<p title=it's>Hello, we don't stop <b>here</b> now</p>", ["Hello, we don't stop here now"]),
    ("<p title=\"a > b\" class='x'>one</p><p title=\"open>two <b>three", ["one", "two three"]),
    ("<div><button>Go</div><p>article</p><button><div>OK</div></button><p>more</p>", ["article", "more"]),
    ("<p>a<svg><g>x<p>b<select><option>y<p>c<noscript>z</noscript>d", ["a", "b", "cd"]),
    ("<p>a<template><div>x</div><template>y</template><p>z</template>b", ["ab"]),
    ("<p>a<!-->b<!-- x -->c<script>if (a<b) '<p>'</script >d<style>y<p>z", ["abcd"]),
    ("1 < 2 </3", ["1 < 2 </3"]),
])
def test_stray_quotes_and_missing_end_tags_lose_no_text(source, pieces):
    assert [text for _, text in read_page(source).pieces] == pieces


@pytest.mark.parametrize("part", ["<a ", "<!", "<svg>", "<a b='", "<p title=\"", "<button>", "</div>"])
def test_a_megabyte_of_broken_markup_is_read_at_once(part):
    start = time.process_time()
    read_page(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_kept_nodes_never_have_a_dropped_parent():
    rng = np.random.default_rng(1)
    for _ in range(50):
        parent = [-1] + [int(rng.integers(0, i)) for i in range(1, 9)]
        odds = rng.normal(size=9)
        kept = html_text.kept_nodes(parent, odds)
        assert all(not kept[i] or kept[parent[i]] for i in range(1, 9))
        best = max(sum(odds[i] for i in range(9) if bits >> i & 1) for bits in range(512)
                   if all(not bits >> i & 1 or bits >> parent[i] & 1 for i in range(1, 9)))
        assert math.isclose(sum(o for o, k in zip(odds, kept) if k), best, abs_tol=1e-9)


def test_clauses_weigh_by_target_negation_and_reported_speech():
    words = {w: s for s, listed in toxicity.WORDS.items() for w in listed.split()}
    lexicon = toxicity.Lexicon(words, {"idiot": 4.0, "kill": 4.0})
    score = lambda text: toxicity.clauses(text, lexicon)
    assert score("You are an idiot") == score("idiot, that is what you are, idiot you")[-1:] == [4.0]
    assert score("I will kill you") == score("you I kill") == [4.0] > score("the frost may kill seedlings") > []
    assert score("you are not an idiot") == score("She said: you are an idiot") == [2.0]
    assert score("She said so. You are an idiot") == [4.0]
    assert score("") == score("a plain text, you see") == []


def test_toxicity_on_held_out_texts(spark, docs):
    rng = random.Random(6)
    plain = [f"w{i}" for i in range(300)]
    bad = ["vorgak" + s for s in ("a", "en", "isch", "o", "um")]  # an insult's stem that no list has
    texts = []
    for i in range(800):
        words = rng.choices(plain, k=40)
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice([*bad, "idiot"])
        texts.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.where("doc_id < 600").select("doc_id", "toxic"))
    scores = toxicity.scored(frame.where("doc_id >= 600"), model).collect()
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in scores)
    assert all(0 <= r["score"] < 0.5 for r in toxicity.scored(docs, model).collect())
    empty = toxicity.fit(frame.select("doc_id", "text"), frame.where("false").select("doc_id", "toxic"))
    assert empty.score("you idiot") >= 0.5 > empty.score("")


def test_grammar_marks_negation_within_the_clause():
    lexicon = toxicity.Lexicon({"not": toxicity.NEGATION, "idiot": toxicity.INSULT}, {"idiot": 2.0})
    assert toxicity.matches("not an idiot", lexicon)[toxicity.NEGATED] == 2
    assert toxicity.matches("not so, idiot", lexicon)[0] == 2


def test_word_scores_match_counts(spark, docs, rows):
    train = [r for r in rows if r[0] is None or r[0] % 2]
    model = language_score.fit(docs.where("doc_id is null or doc_id % 2 = 1"), depth=3)
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(t for r in train for t in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    want = Counter()
    for r in rows:
        score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens(r[1]))
        want[r[0], len(tokens(r[1])), sum(t in counts for t in tokens(r[1])), round(score, 6)] += 1
    found = language_score.scored(docs.select("doc_id", "text"), model, frequent=20).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == want
    assert all(r["score"] < 0 for r in found)


def test_tree_gives_probabilities_and_learns():
    text = (b"the cat sat on the mat. " * 40)
    grams = language_score._grams([text], 3)
    level, gram, n = [], [], []
    for d in range(4):
        keys, counts = np.unique(grams & ((1 << 8 * (d + 1)) - 1), return_counts=True)
        level.append(np.full(len(keys), d)), gram.append(keys), n.append(counts)
    tree = context_tree.weighted_tree(3, *map(np.concatenate, (level, gram, n)))
    assert np.allclose(np.exp2(tree.cost.astype(float)).sum(axis=1), 1, atol=1e-3)
    bits = lambda t: -tree.log2(language_score._padded([t], 3)[0]).sum() / (len(t) + 1)
    assert bits(b"the cat sat on the mat. the mat") < 2 < bits(b"zq xv jkw pqz")


def test_scores_equal_those_of_one_whole_tree(docs, rows):
    depth, least = 4, 3
    lower = [(r[1] or "").encode().lower() for r in rows]
    grams = language_score._grams(lower, depth)
    level, gram, n = [], [], []
    for d in range(depth + 1):
        keys, counts = np.unique(grams & ((1 << 8 * (d + 1)) - 1), return_counts=True)
        _, at = np.unique(keys >> 8, return_inverse=True)
        often = np.bincount(at, counts)[at] >= least
        level.append(np.full(often.sum(), d)), gram.append(keys[often]), n.append(counts[often])
    tree = context_tree.weighted_tree(depth, *map(np.concatenate, (level, gram, n)))
    want = sorted(tree.log2(language_score._padded([t], depth)[0]).sum() * math.log10(2) for t in lower)
    model = language_score.fit(docs, depth=depth, least=least)
    found = language_score.scored(docs.select("doc_id", "text"), model).select("score").collect()
    assert np.allclose(sorted(r[0] for r in found), want, rtol=1e-4)


def test_rare_contexts_are_learned_from_a_large_corpus(spark):
    # The sentence is one in about 100,000 bytes; the other text is made up of random letters.
    rng, sentence = random.Random(8), "the quick xylophone jumps over my vase"
    noise = lambda: "".join(rng.choices("abcd ", k=100_000))
    train = spark.createDataFrame([(f"{noise()} {sentence}",) for _ in range(30)], "text string")
    found = language_score.scored(spark.createDataFrame([(sentence,)], "text string"), language_score.fit(train))
    assert -found.first()["score"] / math.log10(2) / len(sentence) < 2.5


def test_prices_shuffle_every_asked_key_once(spark):
    docs = spark.createDataFrame([(1, "made up words for a small test " * 4)], "doc_id long, text string")
    model = language_score.fit(docs, depth=3)
    asked = model.grams.select(F.lit(0).cast("long").alias("portion"), "key")
    plan = language_score.priced(asked, model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "Join" not in plan and "Aggregate" not in plan


def test_asked_keys_come_with_all_counted_keys_of_their_subtree(monkeypatch):
    monkeypatch.setattr(language_score, "STEP", 3)
    width = 8
    place = np.array([root << width + 1 | asked << width | byte for root, asked, byte in
                      [(1, 0, 5), (1, 0, 6), (2, 0, 7), (2, 0, 8), *((2, 1, b) for b in range(9)), (3, 1, 1), (4, 0, 2)]])
    batches = [pa.RecordBatch.from_arrays([pa.array(place[at:at + 2])] * 2, ["place", "value"]) for at in range(0, len(place), 2)]
    seen = []
    for part, _, wanted in language_score._countable(iter(batches), width):
        seen += part[wanted].tolist()
        if (part[wanted] >> width + 1 == 2).any():
            assert (part[~wanted] & 255).tolist()[-2:] == [7, 8]
    assert seen == place[place >> width & 1 == 1].tolist()
