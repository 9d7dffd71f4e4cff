"""A small corpus with odd rows. All texts, ids and labels are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, value int"


def corpus() -> list[tuple]:
    rng = random.Random(5)
    words = ["ka", "lo", "Mi", "ter", "sol", "été", "ñu", "drum", "pa,", "x."]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(("", "", str(rng.randint(0, 99)))) for _ in range(n))
    passage, long = prose(60), prose(3000)
    texts = [None, "", " \t\n ", "one", "ONE", "two words", " ", "é" * 40, "a" * 70_000, long, long.upper(),
             long + " end", prose(200) + " " + passage, passage + " " + prose(150), passage,
             *(prose(rng.choice((1, 3, 20, 90))) for _ in range(20))]
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", None, "r", i)
            for i, t in enumerate(texts)]
    return rows + [rows[9], rows[9], rows[0], (None, "no id", None, None, None, None, None),
                   (None, "no id", None, None, None, None, None), (27, "same id, other text", "en", "s1", 3, "r", 1)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
