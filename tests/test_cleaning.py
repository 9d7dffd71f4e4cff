"""Edge cases of the cleaning, parsing and decoding expressions.

The raw values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from vigilant.functions import cleaning as C

PRODUCT_CASES = [
    ("ADVIL 200MG", "advil"),
    ("Advil Liqui-Gel", "advil liqui-gel"),
    ("METFORMIN ER 500 MG", "metformin er"),
    ("ZORVEX 2.5MG", "zorvex 25mg"),
    ("ZORVEX 2.5 MG", "zorvex mg"),
    ("IRON, AND ZINC", "iron\\zinc"),
    ("IRON / ZINC", "iron \\ zinc"),
    ("VITAMIN B-12", "vitamin b"),
    ("VITAMIN B12", "vitamin b12"),
    (None, "unknown"),
    ("", "unknown"),
    ("123", "unknown"),
    ("???", "unknown"),
    ("/", "\\"),
    (" Zorvex XR ", "zorvex"),
    ("CAFÉ AND MILK", "caf\\milk"),
]

SUBSTANCE_CASES = [
    ("CALCIUM CHLORIDE\\DEXTROSE", "calcium chloride\\dextrose"),
    ("OMEGA-3 FATTY ACIDS", "omega- fatty acids"),
    ("ST. JOHN'S WORT", "st. john's wort"),
    ("MIX 70 BASE", "mix  base"),
    (None, "unknown"),
    ("42", "unknown"),
    ("ÉTHANOL AND WATER", "éthanol\\water"),
    ("ÉTHANOL2 5", "éthanol2"),
]

REACTION_CASES = [
    ("COVID-19", "covid-"),
    ("Type 2 diabetes mellitus", "type diabetes mellitus"),
    (None, None),
    ("123", ""),
    ("", ""),
    ("Nausea.", "nausea"),
]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("fn,cases", [
    (C.normalize_product, PRODUCT_CASES),
    (C.normalize_substance, SUBSTANCE_CASES),
    (C.normalize_reaction, REACTION_CASES),
], ids=["product", "substance", "reaction"])
def test_name_cleaning(spark, fn, cases):
    got = _apply(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_partial_dates(spark):
    values = ["20240229", "202402", "2024", "20240", "20230230", "2024-03-01", None]
    want = [dt.date(2024, 2, 29), dt.date(2024, 2, 1), dt.date(2024, 1, 1), None, None, None, None]
    assert _apply(spark, C.parse_partial_date, values) == want


def test_strict_dates(spark):
    assert _apply(spark, C.parse_date, ["20240102", "2024010", "20241301", None]) == \
        [dt.date(2024, 1, 2), None, None, None]


def test_lenient_float(spark):
    got = _apply(spark, C.parse_lenient_float, ["2.5", "1,5", "5d", "1e50", "n/a", "-3", "7.", None,
                                                "9" * 60])
    assert got == [2.5, None, None, None, None, -3.0, 7.0, None, None]


def test_flags_never_null(spark):
    assert _apply(spark, C.decode_flag, ["1", "2", None, "01"]) == [True, False, False, False]


def test_code_tables(spark):
    assert _apply(spark, C.decode_age_unit, ["801", "806", None]) == ["year", None, None]
    assert _apply(spark, C.decode_sex, ["1", "2", "0", None]) == ["male", "female", "unknown", "unknown"]
    assert _apply(spark, C.decode_dose_unit, ["003", "3", "012", "mg"]) == ["mg", None, None, None]
    assert _apply(spark, C.decode_drug_role, ["1", "3", "4", ""]) == \
        ["suspect", "interacting", "unknown", "unknown"]
    assert _apply(spark, C.decode_outcome, ["5", "6", None, "x", " 3", "03"]) == \
        ["fatal", "unknown", "unknown", "unknown", "not recovered", "not recovered"]


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (249, 2000), (2, 3), (0, 5)], "p long, t long")
    got = [r[0] for r in df.select(C.percent_rounded("p", "t")).collect()]
    assert got == [12.5, 12.5, 66.7, 0.0]


def test_plain_names_are_those_that_no_step_changes(spark):
    parts = ["and", "er", "ander", "zorvex", "xl", "mg", "sand", "5", "-", ""]
    names = spark.createDataFrame([(" ".join(p),) for p in itertools.product(parts, repeat=3)], "name string")
    plain = names.where(F.trim("name").rlike(C.PLAIN_NAME))
    assert plain.count() > 100
    for steps in (C.PRODUCT_STEPS, C.SUBSTANCE_STEPS, C.REACTION_STEPS):
        assert plain.where(C._apply_steps(F.trim("name"), steps) != F.trim("name")).count() == 0
