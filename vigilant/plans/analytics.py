"""Drug-safety questions answered on the star schema.

Plan notes, for tables far larger than memory:

* Distinct report counts are computed by first reducing to distinct
  (substance, report) rows and then counting rows, instead of several
  ``count(distinct ...)`` in one aggregate (which Spark expands into one
  copy of every row per distinct expression).
* The report fact may hold an id twice; it is reduced to one row per id
  before joining so that the join cannot multiply drug rows.
* The dimension is joined without a hint. Spark broadcasts it when its
  measured size is under the broadcast threshold and falls back to a
  shuffle join (with skew splitting) when it is not.
* Co-reported pairs are formed per report from distinct (report, drug)
  rows of serious reports only, so duplicates and non-serious reports never
  reach the self join. The pairs of one report are inherent in the answer;
  a report with an extreme number of drugs is split across tasks by the
  skew handling of adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.cleaning import percent_rounded, truncate_month
from vigilant.sources.warehouse import GoldTables

TOP_K = 20


def _substance_of(dim: DataFrame) -> DataFrame:
    return dim.select(F.col("id").alias("drug_id"), "active_substance")


def serious_by_report(events: DataFrame) -> DataFrame:
    """One row per report id: whether any of its rows is serious."""
    return (events.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.bool_or(F.coalesce(F.col("serious"), F.lit(False))).alias("serious")))


def substance_report_counts(gold: GoldTables) -> DataFrame:
    """Distinct reports and distinct serious reports per active substance, with the share."""
    reports_per_substance = (gold.drugs.select("event_id", "drug_id")
                             .join(_substance_of(gold.dim), "drug_id")
                             .select("active_substance", "event_id")
                             .distinct())
    joined = reports_per_substance.join(
        serious_by_report(gold.events).withColumnRenamed("id", "event_id"), "event_id")
    counts = joined.groupBy("active_substance").agg(
        F.count(F.lit(1)).alias("total_reports"),
        F.count_if(F.col("serious")).alias("serious_reports"))
    return counts.select(
        "active_substance",
        F.col("total_reports").cast("long"),
        F.col("serious_reports").cast("long"),
        percent_rounded("serious_reports", "total_reports").alias("serious_pct"))


def top_k(df: DataFrame, count_col: str, names: list[str], k: int = TOP_K) -> DataFrame:
    """The k rows with the highest count, ties broken by the names ascending."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(n).asc() for n in names]).limit(k)


def top_substances(gold: GoldTables, k: int = TOP_K) -> DataFrame:
    return top_k(substance_report_counts(gold), "total_reports", ["active_substance"], k)


def monthly_report_volume(events: DataFrame) -> DataFrame:
    """Report rows per month of transmission date; NULL dates form one NULL month."""
    return (events.groupBy(truncate_month("transmission_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("report_count"))
            .orderBy(F.col("month").asc_nulls_last()))


def reports_with_substance(gold: GoldTables, substance: str) -> DataFrame:
    """Distinct report ids with at least one drug row of the given substance."""
    ids = gold.dim.where(F.col("active_substance") == F.lit(substance)).select(
        F.col("id").alias("drug_id"))
    return gold.drugs.join(ids, "drug_id", "left_semi").select(F.col("event_id").alias("id"))


def monthly_report_volume_for_substance(gold: GoldTables, substance: str) -> DataFrame:
    """Monthly volume counting only reports that mention the substance."""
    events = gold.events.join(reports_with_substance(gold, substance), "id", "left_semi")
    return monthly_report_volume(events)


def serious_report_drugs(gold: GoldTables) -> DataFrame:
    """Distinct (report, drug, substance) of serious reports whose drug is in the dimension."""
    serious_ids = (gold.events.where(F.col("serious"))
                   .select(F.col("id").alias("event_id")))
    return (gold.drugs.select("event_id", "drug_id")
            .join(serious_ids, "event_id", "left_semi")
            .join(_substance_of(gold.dim), "drug_id")
            .distinct())


def pair_report_rows(gold: GoldTables, substance: str | None = None) -> DataFrame:
    """(drug_a, drug_b, event_id) for every two drugs of a serious report, a.drug_id < b.drug_id.

    With ``substance``, only reports that hold it are paired.
    """
    d = serious_report_drugs(gold)
    if substance is not None:
        d = d.join(d.where(F.col("active_substance") == substance).select("event_id").distinct(),
                   "event_id", "left_semi")
    a = d.select(F.col("event_id"), F.col("drug_id").alias("a_id"),
                 F.col("active_substance").alias("drug_a"))
    b = d.select(F.col("event_id").alias("b_event"), F.col("drug_id").alias("b_id"),
                 F.col("active_substance").alias("drug_b"))
    pairs = a.join(b, (a["event_id"] == b["b_event"]) & (a["a_id"] < b["b_id"]))
    return pairs.select("drug_a", "drug_b", "event_id")


def co_reported_pairs_all(gold: GoldTables, substance: str | None = None) -> DataFrame:
    """Distinct serious reports per (substance of the lower drug id, substance of the higher)."""
    return (pair_report_rows(gold, substance).distinct()
            .groupBy("drug_a", "drug_b")
            .agg(F.count(F.lit(1)).cast("long").alias("co_reported_events")))


def co_reported_pairs(gold: GoldTables, k: int = TOP_K) -> DataFrame:
    return top_k(co_reported_pairs_all(gold), "co_reported_events", ["drug_a", "drug_b"], k)


def co_reported_pairs_for_substance(gold: GoldTables, substance: str) -> DataFrame:
    """Every pair that involves the substance on either side."""
    s = F.lit(substance)
    return co_reported_pairs_all(gold, substance).where((F.col("drug_a") == s) | (F.col("drug_b") == s))


def co_reported_pairs_canonical(gold: GoldTables, k: int = TOP_K) -> DataFrame:
    """Pairs of distinct substance names per serious report, each pair once, name order."""
    d = serious_report_drugs(gold).select("event_id", "active_substance").distinct()
    a = d.select("event_id", F.col("active_substance").alias("drug_a"))
    b = d.select(F.col("event_id").alias("b_event"), F.col("active_substance").alias("drug_b"))
    pairs = a.join(b, (a["event_id"] == b["b_event"]) & (a["drug_a"] < b["drug_b"]))
    counts = (pairs.groupBy("drug_a", "drug_b")
              .agg(F.count(F.lit(1)).cast("long").alias("co_reported_events")))
    return top_k(counts, "co_reported_events", ["drug_a", "drug_b"], k)


def drug_facts_named(gold: GoldTables) -> DataFrame:
    """Each drug row with its names and its report's date and seriousness (inner joins)."""
    dim = gold.dim.select(F.col("id").alias("drug_id"), "medicinal_product", "active_substance")
    events = gold.events.select(F.col("id").alias("event_id"), "transmission_date", "serious")
    return (gold.drugs.join(dim, "drug_id").join(events, "event_id")
            .select("event_id", "medicinal_product", "active_substance", "drug_role",
                    "dosage", "dosage_unit", "transmission_date", "serious"))


# Approximate variants: one HyperLogLog++ sketch per group instead of an
# exact distinct count, so no (group, report) deduplication shuffle is needed.
APPROX_RSD = 0.02


def approx_substance_report_counts(gold: GoldTables, rsd: float = APPROX_RSD) -> DataFrame:
    rows = (gold.drugs.select("event_id", "drug_id")
            .join(_substance_of(gold.dim), "drug_id")
            .join(serious_by_report(gold.events).withColumnRenamed("id", "event_id"), "event_id"))
    counts = rows.groupBy("active_substance").agg(
        F.approx_count_distinct("event_id", rsd).alias("total_reports"),
        F.approx_count_distinct(F.when(F.col("serious"), F.col("event_id")), rsd)
        .alias("serious_reports"))
    total = F.greatest(F.col("total_reports"), F.lit(1)).cast("long")
    serious = F.least(F.col("serious_reports"), total).cast("long")
    return counts.select(
        "active_substance",
        total.alias("total_reports"),
        serious.alias("serious_reports"),
        percent_rounded(serious, total).alias("serious_pct"))


def approx_monthly_distinct_reports(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return (events.groupBy(truncate_month("transmission_date").alias("month"))
            .agg(F.approx_count_distinct("id", rsd).cast("long").alias("distinct_reports"))
            .orderBy(F.col("month").asc_nulls_last()))


def approx_co_reported_pairs(gold: GoldTables, rsd: float = APPROX_RSD) -> DataFrame:
    return (pair_report_rows(gold)
            .groupBy("drug_a", "drug_b")
            .agg(F.greatest(F.approx_count_distinct("event_id", rsd), F.lit(1))
                 .cast("long").alias("co_reported_events")))
