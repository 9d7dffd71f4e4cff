"""Find licence notices by a positional index of rare words.

Every notice template is indexed by word: the labels and positions where the
word stands. The document frequency of those words is counted over the whole
corpus. In a document, every template whose key phrases stand there has its own
words of highest inverse frequency looked up; each occurrence proposes a place
where the template may begin. There the template's key phrases are verified
word for word, which gives the label; of key phrases that begin at one word, the
longest counts. The score is the share of the template's
words found in place, so a short or changed notice scores less but is not lost.

Beside the templates, short base phrases are located wherever their words
stand consecutively.

Words are runs of A-Z, a-z, 0-9 and non-ASCII characters, after lower-casing
A-Z. NULL counts as the empty text, which has no words.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import mapped

# Phrases that name a licence by themselves, and their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notice templates: label, text of the notice, phrases that must stand in it.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("apache", "Apache License 2.0", ["apache license"]),
    ("apache", "Licensed under the Apache 2.0 License", ["apache 2 0 license"]),
    ("apache", "SPDX-License-Identifier: Apache-2.0", ["license identifier apache"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "SPDX-License-Identifier: MIT", ["license identifier mit"]),
    ("mit", "MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
     " software and associated documentation files", ["permission is hereby granted free of charge"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are"
     " permitted provided that the following conditions are met",
     ["redistribution and use in source and binary forms"]),
    ("bsd", "Licensed under the BSD License", ["bsd license"]),
    ("bsd", "BSD 3-Clause License", ["bsd 3 clause"]),
    ("bsd", "BSD 2-Clause License", ["bsd 2 clause"]),
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause", ["license identifier bsd"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with"
     " or without fee is hereby granted", ["permission to use copy modify", "is hereby granted"]),
    ("isc", "Licensed under the ISC License", ["isc license"]),
    ("isc", "SPDX-License-Identifier: ISC", ["license identifier isc"]),
    ("gpl", "SPDX-License-Identifier: GPL-3.0-or-later", ["license identifier gpl"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3",
     ["gnu general public license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms"
     " of the GNU General Public License as published by the Free Software Foundation",
     ["gnu general public license"]),
    ("gpl", "GNU General Public License", ["gnu general public license"]),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms"
     " of the GNU Lesser General Public License", ["lesser general public license"]),
    ("lgpl", "Licensed under the GNU Lesser General Public License", ["lesser general public license"]),
    ("lgpl", "SPDX-License-Identifier: LGPL-2.1", ["license identifier lgpl"]),
    ("lgpl", "GNU Lesser General Public License", ["lesser general public license"]),
    ("agpl", "Licensed under the GNU Affero General Public License", ["affero general public license"]),
    ("agpl", "SPDX-License-Identifier: AGPL-3.0", ["license identifier agpl"]),
    ("agpl", "GNU Affero General Public License", ["affero general public license"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("mpl", "Licensed under the Mozilla Public License 2.0", ["mozilla public license"]),
    ("mpl", "Mozilla Public License", ["mozilla public license"]),
    ("mpl", "SPDX-License-Identifier: MPL-2.0", ["license identifier mpl"]),
    ("epl", "Eclipse Public License", ["eclipse public license"]),
    ("epl", "SPDX-License-Identifier: EPL-2.0", ["license identifier epl"]),
    ("boost", "Boost Software License", ["boost software license"]),
    ("boost", "SPDX-License-Identifier: BSL-1.0", ["license identifier bsl"]),
    ("gfdl", "GNU Free Documentation License", ["gnu free documentation license"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution"]),
    ("cc-by", "Creative Commons Attribution", ["creative commons attribution"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by-nc", "CC BY-NC", ["cc by nc"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-sa", "CC BY-SA", ["cc by sa"]),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", ["cc by nd"]),
    ("cc-by-nd", "CC BY-ND", ["cc by nd"]),
    ("cc-by-nc-sa", "CC BY-NC-SA", ["cc by nc sa"]),
    ("cc-by-nc-nd", "CC BY-NC-ND", ["cc by nc nd"]),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or"
     " neighboring rights to this work", ["has waived all copyright"]),
    ("cc0", "Licensed under CC0 1.0", ["cc0"]),
    ("cc0", "CC0", ["cc0"]),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ["unencumbered software released into the public domain"]),
    ("unlicense", "Released under the Unlicense", ["unlicense"]),
    ("unlicense", "Unlicense", ["unlicense"]),
]
# The conditions of Creative Commons licences as they are written out.
CONDITIONS = {"nc": ["NonCommercial", "Non-Commercial"], "sa": ["ShareAlike", "Share-Alike"],
              "nd": ["NoDerivatives", "No-Derivatives", "NoDerivs"]}
for _kind in ("nc", "sa", "nd", "nc-sa", "nc-nd"):
    for _names in itertools.product(*(CONDITIONS[part] for part in _kind.split("-"))):
        _title = "-".join(("Creative Commons Attribution", *_names))
        NOTICES.append((f"cc-by-{_kind}", _title, [_title.lower().replace("-", " ")]))

# Words looked up for each template in a document, those of highest inverse frequency first.
RAREST = 12
# Words that may be missing or inserted between the key phrases of one notice.
SLACK = 2

# Bytes that end a word become spaces; the others stay.
SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(SEPARATED).split()


@dataclass
class NoticeIndex:
    """Postings of the templates' words, and how rare each word is in the corpus."""

    notices: list[tuple[str, str, list[str]]]
    rows: int
    frequency: dict[bytes, int]
    words: list[list[bytes]] = field(init=False)
    keys: list[list[list[bytes]]] = field(init=False)
    needed: list[set[bytes]] = field(init=False)
    offsets: list[int] = field(init=False)
    postings: dict[bytes, list[tuple[int, int]]] = field(init=False)
    idf: dict[bytes, float] = field(init=False)

    def __post_init__(self):
        self.words = [words_of(text) for _, text, _ in self.notices]
        self.keys = [[words_of(key) for key in keys] for _, _, keys in self.notices]
        self.needed = [{w for key in keys for w in key} for keys in self.keys]
        self.offsets = [next(iter(_places(words, keys[0])), 0) for words, keys in zip(self.words, self.keys)]
        postings = defaultdict(list)
        for notice, words in enumerate(self.words):
            for position, word in enumerate(words):
                postings[word].append((notice, position))
        self.postings = dict(postings)
        self.idf = {w: math.log((self.rows + 1) / (self.frequency.get(w, 0) + 1)) for w in postings}

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, first word, last word, share of the notice found) of every notice in a document."""
        present = self.postings.keys() & set(words)
        possible = [n for n, needed in enumerate(self.needed) if needed <= present]
        if not possible:
            return []
        text = _spaced(words)
        rare = {n: self._looked_up(n, present) for n in possible if all(_spaced(key) in text for key in self.keys[n])}
        searched = set().union(*rare.values())
        starts: set[tuple[int, int]] = set()
        for at, word in enumerate(words):
            if word in searched:
                starts.update((notice, at - position) for notice, position in self.postings[word]
                              if word in rare.get(notice, ()))
        # Of the templates and positions that rest on one key phrase, the one with most words in place counts.
        best: dict[tuple[str, int], tuple[int, float, int, int]] = {}
        ends: dict[tuple[str, int], int] = {}  # of the key phrases
        for notice, start in starts:
            template = self.words[notice]
            low, high = max(0, start - SLACK), start + len(template) + SLACK
            window = words[low:high]
            places = [_places(window, key) for key in self.keys[notice]]
            if all(places):
                matched = sum(words[start + i] == w for i, w in enumerate(template)
                              if 0 <= start + i < len(words))
                found = (matched, matched / len(template), max(0, start),
                         min(len(words), start + len(template)) - 1)
                expected = start + self.offsets[notice] - low
                at = min(places[0], key=lambda place: abs(place - expected))
                key = self.notices[notice][0], low + at
                best[key] = max(best.get(key, found), found)
                ends[key] = max(ends.get(key, 0), low + at + len(self.keys[notice][0]))
        # A key phrase inside a longer one, such as "cc by nc" in "cc by nc sa", names no licence of its own.
        longest: dict[int, int] = {}
        for (_, at), end in ends.items():
            longest[at] = max(longest.get(at, 0), end)
        return sorted({(label, first, last, share) for (label, at), (_, share, first, last) in best.items()
                       if ends[label, at] == longest[at]})

    def _looked_up(self, notice: int, present: set[bytes]) -> set[bytes]:
        """The rarest word of each key phrase, so that no place of it is missed, and the rarest others."""
        order = lambda w: (-self.idf[w], w)
        rarest = sorted(present.intersection(self.words[notice]), key=order)[:RAREST]
        return {min(key, key=order) for key in self.keys[notice]}.union(rarest)


def _spaced(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    width = len(phrase)
    return [i for i in range(len(words) - width + 1) if words[i:i + width] == phrase]


def base_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, int, str]]:
    """(first word, last word, label) wherever a phrase's words stand consecutively."""
    out = []
    for phrase, label in phrases.items():
        parts = words_of(phrase)
        at = -1
        try:
            while True:
                at = words.index(parts[0], at + 1)
                if words[at:at + len(parts)] == parts:
                    out.append((at, at + len(parts) - 1, label))
        except ValueError:
            pass
    return sorted(out)


def word_frequencies(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> tuple[int, dict]:
    """The number of rows, and in how many of them each word of a fixed vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            found[b""] += batch.num_rows
            for value in batch.column(0):
                found.update(vocabulary.intersection(words_of(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([*found], pa.binary()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    rows = docs.select(text_col).transform(mapped, count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    counts = {bytes(word): n for word, n in rows.collect()}  # at most one row per template word
    return counts.pop(b"", 0), counts


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   notices: list[tuple[str, str, list[str]]] = NOTICES,
                   phrases: dict[str, str] = BASE_PHRASES) -> DataFrame:
    """Per document: n_words and ``places``, an array of (kind, label, first, last, score).

    ``kind`` is ``base`` for a base phrase and ``notice`` for a template.
    """
    vocabulary = {w for _, text, _ in notices for w in words_of(text)}
    index = NoticeIndex(notices, *word_frequencies(docs, vocabulary, text_col))
    place = pa.struct([("kind", pa.string()), ("label", pa.string()), ("first", pa.int64()),
                       ("last", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = [], []
            for value in batch.column(1):
                words = words_of(value.as_py())
                counts.append(len(words))
                places.append([("base", label, first, last, 1.0)
                               for first, last, label in base_places(words, phrases)]
                              + [("notice", *found) for found in sorted(index.find(words))])
            keys = ("kind", "label", "first", "last", "score")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array([[dict(zip(keys, p)) for p in row] for row in places], pa.list_(place))],
                ["doc_id", "n_words", "places"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).transform(
            mapped,
        scan, f"doc_id {id_type}, n_words long, places array<struct<kind: string, label: string, "
              "first: long, last: long, score: double>>")


def license_summary(places: DataFrame) -> DataFrame:
    """Per document the places' counts, bounds, labels and best score."""
    base = F.filter("places", lambda p: p["kind"] == "base")
    joined = lambda rows: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(rows, lambda p: p["label"]))))
    return places.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["first"])).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))
