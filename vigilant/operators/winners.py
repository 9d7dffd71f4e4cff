"""Choosing the winning copy of each report.

Copies of one report id rank by (file day, page number, position in the
page); the greatest wins, so a later revision replaces an earlier one even
when its file lands out of order. File name and landing time only separate
copies that tie on those three.

The winner is found with a grouped ``max_by``: Spark aggregates partially on
the map side, so even an id with a great many copies is reduced to one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.cleaning import parse_report_id
from vigilant.schemas import RANK_FIELDS


def rank_of(prefix: str | None = None):
    cols = [F.col(f"{prefix}.{c}" if prefix else c) for c in RANK_FIELDS]
    return F.struct(*[c.alias(n) for c, n in zip(cols, RANK_FIELDS)])


def with_report_id(copies: DataFrame) -> DataFrame:
    """Add ``id``, the report id as an integer (NULL when absent or not a number)."""
    return copies.withColumn("id", parse_report_id(F.col("safetyreportid")))


def winning_copies(copies: DataFrame, within=()) -> DataFrame:
    """One row per non-NULL ``id``: the columns of its highest-ranked copy.

    With ``within``, there is one row per id and value of those columns.
    """
    keys = ["id", *within]
    payload = [c for c in copies.columns if c not in keys]
    return (copies.where(F.col("id").isNotNull())
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), rank_of()).alias("_w"))
            .select(*keys, "_w.*"))
