"""Reports that probably describe the same case under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.plans.signals import report_names
from vigilant.session import cut_lineage
from vigilant.sources.warehouse import GoldTables

PATIENT = ["patient_sex", "patient_onset_age", "patient_onset_age_unit"]


def item_lists(gold: GoldTables) -> DataFrame:
    """(event_id, items): each report's distinct substances and reactions, rare ones first."""
    substances, reactions = report_names(gold)
    items = substances.select("event_id", F.concat(F.lit("s"), "active_substance").alias("item")).union(
        reactions.select("event_id", F.concat(F.lit("r"), "reaction_name")))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return (items.join(counts, "item").groupBy("event_id")
            .agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("items"))
            .select("event_id", F.col("items.item").alias("items")))


def duplicate_report_pairs(gold: GoldTables) -> DataFrame:
    """Pairs of reports on patients of equal sex and age that share at least half of their items.

    Reports of equal patients and items are compared as one. Two lists that share half of
    all their items also share one among the first half of each, in any common order. So
    lists meet only where they have such an item in common, and as items are ordered by
    how rare they are, few lists meet for nothing. Lists of which one is over twice as
    long as the other cannot match. A pair that meets at several items counts at the first.
    """
    patients = gold.events.select(F.col("id").alias("event_id"), *PATIENT).dropna().distinct()
    reports = cut_lineage(patients.join(item_lists(gold), "event_id"), "report-items")
    kinds = cut_lineage(reports.groupBy(*PATIENT, "items").agg(F.min("event_id").alias("kind")), "report-kinds")
    members = reports.join(kinds, [*PATIENT, "items"]).select("event_id", "kind", *PATIENT)

    half = F.slice("items", F.lit(1), F.floor(F.size("items") / 2).cast("int") + 1)
    a = kinds.select(*PATIENT, F.explode(half).alias("item"), F.col("kind").alias("kind_a"), F.col("items").alias("items_a"))
    b = a.withColumnsRenamed({"kind_a": "kind_b", "items_a": "items_b"})
    common, sizes = F.array_intersect("items_a", "items_b"), F.size("items_a") + F.size("items_b")
    alike = (a.join(b, [*PATIENT, "item"])
             .where("kind_a <= kind_b and size(items_a) <= 2 * size(items_b) and size(items_b) <= 2 * size(items_a)")
             .select(*PATIENT, "kind_a", "kind_b", "item", common.alias("common"), sizes.alias("sizes"))
             .where("item = common[0] and 3 * size(common) >= sizes")
             .select(*PATIENT, "kind_a", "kind_b", F.size("common").cast("long").alias("shared"),
                     (F.size("common") / (F.col("sizes") - F.size("common"))).alias("similarity")))

    of = lambda end: members.withColumnsRenamed({"kind": f"kind_{end}", "event_id": f"event_{end}"})
    pairs = (alike.join(of("a"), [*PATIENT, "kind_a"]).join(of("b"), [*PATIENT, "kind_b"])
             .where("kind_a <> kind_b or event_a < event_b"))
    # A report whose rows name several patients can match another one for each of them.
    return pairs.select(F.least("event_a", "event_b").cast("long").alias("id_a"),
                        F.greatest("event_a", "event_b").cast("long").alias("id_b"),
                        "shared", "similarity").where("id_a < id_b").distinct()
