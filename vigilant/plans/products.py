"""Spelling variants of brand names, grouped under one canonical product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.codes import UNKNOWN
from vigilant.operators.components import connected_components

NAME, SUBSTANCE = "medicinal_product", "active_substance"


def variant_links(dim: DataFrame) -> DataFrame:
    """Links (a, b) that connect the dimension rows whose names are variants of each other.

    Names of one substance are variants if they are one inserted, deleted or replaced
    character apart, or if one is the other followed by a space or hyphen and any text.
    No two names are compared: each is looked up by what is left of it without one
    character, or before a space or hyphen. Names that differ in one character agree
    in the rest and its place, so they are linked to the first of their group only.
    The joins are merge joins: the names without one character are many times as large
    as the dimension, which Spark cannot tell beforehand, so it might broadcast them.
    """
    names = dim.where((F.col(NAME) != UNKNOWN) & (F.col(SUBSTANCE) != UNKNOWN)).select("id", SUBSTANCE, NAME)
    rest = lambda at: F.concat(F.substring(NAME, F.lit(1), at - 1), F.substring(NAME, at + 1, F.length(NAME)))
    places = F.when(F.length(NAME) > 0, F.sequence(F.lit(1), F.length(NAME)))
    cut = names.select("id", SUBSTANCE, NAME, F.explode(places).alias("at"))
    shorter = cut.select("id", SUBSTANCE, NAME, "at", rest(F.col("at")).alias("rest"))

    group = shorter.groupBy(SUBSTANCE, "at", "rest").agg(
        F.min("id").alias("b"), F.min(NAME).alias("least"), F.max(NAME).alias("greatest"))
    replaced = shorter.join(group.where("least <> greatest").hint("merge"), [SUBSTANCE, "at", "rest"]).select(F.col("id").alias("a"), "b")

    stems = cut.where(F.substring(NAME, F.col("at"), F.lit(1)).isin(" ", "-")).select(
        "id", SUBSTANCE, F.substring(NAME, F.lit(1), F.col("at") - 1).alias(NAME))
    found = shorter.select("id", SUBSTANCE, F.col("rest").alias(NAME)).union(stems).withColumnRenamed("id", "a")
    extended = found.join(names.withColumnRenamed("id", "b").hint("merge"), [SUBSTANCE, NAME]).select("a", "b")
    return replaced.union(extended)


def canonical_products(dim: DataFrame, drugs: DataFrame) -> DataFrame:
    """Every dimension row with its reports, and the most reported name of its group of variants.

    Chains of variants form one group. Of names with equally many reports, the first by
    code point is taken. Rows without a variant, and those whose product or substance is
    unknown, are groups of their own.
    """
    reports = (drugs.where("event_id is not null").select("drug_id", "event_id").distinct()
               .groupBy("drug_id").agg(F.count(F.lit(1)).alias("reports")))
    roots = connected_components(variant_links(dim)).withColumnRenamed("node", "drug_id")
    rows = (dim.select(F.col("id").cast("long").alias("drug_id"), NAME, SUBSTANCE)
            .join(reports, "drug_id", "left").join(roots, "drug_id", "left")
            .select("drug_id", NAME, SUBSTANCE, F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
                    F.coalesce("root", "drug_id").alias("root")))
    groups = rows.groupBy("root").agg(
        F.min(F.struct(-F.col("reports"), NAME))[NAME].alias("canonical_product"),
        F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "root").drop("root")
