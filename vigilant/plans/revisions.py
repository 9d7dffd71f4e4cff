"""What each follow-up copy of a report changed against the copy before it.

Names are cleaned inside the nested lists, so a report stays one row and only its
names, outcomes and raw fields are shuffled, once, by report id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.functions.cleaning import decode_outcome, normalize_product, normalize_reaction
from vigilant.operators.staging import RAW_REPORT_COLUMNS
from vigilant.schemas import RANK_FIELDS

COMPARED = [name for name in RAW_REPORT_COLUMNS if name != "safetyreportid"]


def _names(values: Column) -> Column:
    """Distinct non-NULL values in code-point order; an absent list is empty."""
    return F.array_sort(F.array_compact(F.array_distinct(F.coalesce(values, F.array().cast("array<string>")))))


def _outcomes(reactions: Column) -> Column:
    """Each distinct reaction name with the alphabetically first of its outcomes."""
    every = F.transform(reactions, lambda x: F.struct(normalize_reaction(x["reactionmeddrapt"]).alias("name"),
                                                      decode_outcome(x["reactionoutcome"]).alias("outcome")))
    empty = F.array().cast("array<struct<name:string,outcome:string>>")
    named = F.coalesce(F.filter(every, lambda x: x["name"].isNotNull()), empty)
    return F.filter(F.array_distinct(named), lambda x: ~F.exists(
        named, lambda y: (y["name"] == x["name"]) & (y["outcome"] < x["outcome"])))


def revision_changes(copies: DataFrame) -> DataFrame:
    """One row per copy of a report but its first, by rank, with what differs from the one before.

    ``copies`` has an ``id``; copies without one are left out. Lists are sorted, and
    empty if nothing differs.
    """
    lists = (copies.where("id is not null")
             .select("id", *RANK_FIELDS, *COMPARED, _outcomes(F.col("reactions")).alias("outcomes"),
                     _names(F.transform("drugs", lambda d: normalize_product(d["medicinalproduct"]))).alias("products")))
    whole = F.struct("source_file", "position", *COMPARED, "outcomes", "products")
    order = Window.partitionBy("id").orderBy(*RANK_FIELDS)
    pairs = lists.select("id", whole.alias("new"), F.lag(whole).over(order).alias("old")).where("old is not null")
    fields = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED])
    only = lambda a, b: F.array_sort(F.array_except(a, b))
    names = lambda side: F.transform(f"{side}.outcomes", lambda x: x["name"])
    moved = F.filter("new.outcomes", lambda x: F.exists(
        "old.outcomes", lambda y: (y["name"] == x["name"]) & (y["outcome"] != x["outcome"])))
    return pairs.select(
        "id", F.col("old.source_file").alias("from_file"), F.col("old.position").alias("from_position"),
        F.col("new.source_file").alias("to_file"), F.col("new.position").alias("to_position"),
        _names(fields).alias("changed_fields"),
        only("old.products", "new.products").alias("products_dropped"),
        only("new.products", "old.products").alias("products_added"),
        only(names("old"), names("new")).alias("reactions_dropped"),
        only(names("new"), names("old")).alias("reactions_added"),
        _names(F.transform(moved, lambda x: x["name"])).alias("outcomes_changed"))
