"""Reactions reported more often with two substances together than with either one alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.plans.signals import report_names
from vigilant.session import cut_lineage
from vigilant.sources.warehouse import GoldTables

LEAST_REPORTS = 3


def drug_interaction_signals(gold: GoldTables, least: int = LEAST_REPORTS) -> DataFrame:
    """One row per two substances and a reaction that share at least ``least`` serious reports.

    ``ratio`` compares the reaction's share among reports with both substances to the
    greater of its shares among reports with only one of them. Counting goes level by
    level: what is in too few reports alone cannot be in enough together, so rare
    substances and reactions leave before pairs are formed, and rare pairs before
    reactions join them.
    """
    serious = gold.events.where("serious and id is not null").select(F.col("id").alias("event_id")).distinct()
    substances, reactions = (cut_lineage(rows, "serious-reports") for rows in report_names(gold, serious))
    count = lambda rows, name, *by: rows.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    often = lambda rows, *by: rows.join(count(rows, "n", *by).where(F.col("n") >= least).select(*by), [*by], "left_semi")

    drugs, effects = often(substances, "active_substance"), often(reactions, "reaction_name")
    a = drugs.withColumnRenamed("active_substance", "drug_a")
    b = drugs.withColumnRenamed("active_substance", "drug_b")
    together = cut_lineage(a.join(b, "event_id").where("drug_a < drug_b"), "drug-pairs")
    pairs = count(together, "both", "drug_a", "drug_b").where(F.col("both") >= least)
    triples = count(together.join(pairs, ["drug_a", "drug_b"], "left_semi").join(effects, "event_id"),
                    "reports", "drug_a", "drug_b", "reaction_name").where(F.col("reports") >= least)

    one = count(drugs, "n", "active_substance")
    one_effect = count(drugs.join(effects, "event_id"), "n", "active_substance", "reaction_name")
    rows = triples.join(pairs, ["drug_a", "drug_b"])
    for end in "ab":
        rows = (rows.join(one.toDF(f"drug_{end}", f"n_{end}"), f"drug_{end}")
                .join(one_effect.toDF(f"drug_{end}", "reaction_name", f"hits_{end}"), [f"drug_{end}", "reaction_name"]))
    alone = lambda end: F.try_divide(F.col(f"hits_{end}") - F.col("reports"), F.col(f"n_{end}") - F.col("both"))
    return (rows.select("drug_a", "drug_b", "reaction_name", "reports", (F.col("reports") / F.col("both")).alias("rate_both"),
                        alone("a").alias("rate_a"), alone("b").alias("rate_b"))
            .withColumn("ratio", F.try_divide("rate_both", F.greatest("rate_a", "rate_b"))))
