"""Builders for small landed-page rows used by the tests.

All reports, names and values built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

PAGE_DDL = "file_name string, landed_at timestamp, body string"


def report(rid, day="20240305", serious="2", drugs=None, reactions=None, **fields):
    patient = {k: v for k, v in fields.items() if k.startswith("patient")}
    top = {k: v for k, v in fields.items() if not k.startswith("patient")}
    if drugs is not None:
        patient["drug"] = drugs
    if reactions is not None:
        patient["reaction"] = reactions
    out = {"transmissiondate": day, "serious": serious, "patient": patient, **top}
    if rid is not None:
        out["safetyreportid"] = rid
    return out


def drug(product, substance=None, role="1", **fields):
    d = {"medicinalproduct": product, "drugcharacterization": role, **fields}
    if substance is not None:
        d["activesubstance"] = {"activesubstancename": substance}
    return d


def page(name, reports, landed=None, raw=None):
    landed = landed or dt.datetime(2024, 12, 1)
    body = raw if raw is not None else json.dumps({"meta": {}, "results": reports})
    return (name, landed, body)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_DDL)
