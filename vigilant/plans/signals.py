"""Disproportionate reporting: which reactions are reported with a substance more than expected.

The screening needs four counts: of all reports, of those with a substance, of those
with a reaction, and of those with both. They are kept as tallies, which a load can
update from the reports that it changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.session import cut_lineage
from vigilant.sources.warehouse import GoldTables

LEAST_REPORTS, LEAST_RATIO, LEAST_CHI_SQUARE = 3, 2, 4
SUBSTANCE, REACTION = "active_substance", "reaction_name"


@dataclass(frozen=True)
class Tallies:
    """Distinct reports: in all, and by substance, reaction, and both (the last column is ``n``)."""

    reports: int
    substances: DataFrame
    reactions: DataFrame
    pairs: DataFrame

    def changed(self, without: Tallies, plus: Tallies) -> Tallies:
        """These tallies after some reports were taken out and others put in."""
        def summed(part: str) -> DataFrame:
            own, out, new = (getattr(t, part) for t in (self, without, plus))
            both = own.unionByName(new).unionByName(out.withColumn("n", -F.col("n")))
            return both.groupBy(*[c for c in own.columns if c != "n"]).agg(F.sum("n").alias("n")).where("n > 0")

        return Tallies(self.reports - without.reports + plus.reports,
                       *[summed(part) for part in ("substances", "reactions", "pairs")])


def report_names(gold: GoldTables, reports: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The distinct (event_id, substance) and (event_id, reaction) rows of ``reports`` (event_id), or of all reports."""
    if reports is None:
        reports = gold.events.select(F.col("id").alias("event_id")).where("event_id is not null").distinct()
    substances = (gold.drugs.select("event_id", "drug_id").join(reports, "event_id", "left_semi")
                  .join(gold.dim.select(F.col("id").alias("drug_id"), SUBSTANCE), "drug_id")
                  .select("event_id", SUBSTANCE).distinct())
    reactions = (gold.reactions.where("reaction_name is not null").select("event_id", REACTION)
                 .join(reports, "event_id", "left_semi").distinct())
    return substances, reactions


def tallies(gold: GoldTables, of: DataFrame | None = None) -> Tallies:
    """Count the reports of the fact table, or only those whose ids are in ``of`` (event_id)."""
    reports = gold.events.select(F.col("id").alias("event_id")).where("event_id is not null").distinct()
    if of is not None:
        reports = reports.join(of, "event_id", "left_semi")
    substances, reactions = report_names(gold, reports)
    count = lambda rows, *by: rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return Tallies(reports.count(), count(substances, SUBSTANCE), count(reactions, REACTION),
                   count(substances.join(reactions, "event_id"), SUBSTANCE, REACTION))


def _reaches(n: Column, distance: Column, below: Column, ratio: Column) -> Column:
    """Whether ``ratio``, n * distance**2 / below, is at least the threshold: exact near it, where 38 digits allow."""
    exact = F.try_multiply(F.try_multiply(n.cast("decimal(38,0)"), distance), distance) >= F.try_multiply(
        F.lit(LEAST_CHI_SQUARE).cast("decimal(38,0)"), below)
    enough = ratio >= LEAST_CHI_SQUARE
    return F.when(F.abs(ratio - LEAST_CHI_SQUARE) < 1e-6, F.coalesce(exact, enough)).otherwise(enough)


def signals(counted: Tallies) -> DataFrame:
    """One row per substance and reaction reported together, with its reporting ratio.

    ``prr`` compares how often the reaction occurs in reports with the substance and in
    the others; ``chi_square`` tells how far the counts are from independence. Both
    thresholds of ``signal`` are judged on whole numbers, not on the rounded ratios.
    """
    pairs = (counted.pairs.withColumnRenamed("n", "reports")
             .join(counted.substances.withColumnRenamed("n", "substance_reports"), SUBSTANCE)
             .join(counted.reactions.withColumnRenamed("n", "reaction_reports"), REACTION))
    a, s, r, n = (F.col("reports"), F.col("substance_reports"), F.col("reaction_reports"),
                  F.lit(counted.reports).cast("long"))
    whole = lambda c: c.cast("decimal(38,0)")
    distance = F.try_multiply(whole(a), whole(n)) - F.try_multiply(whole(s), whole(r))
    below = F.try_multiply(F.try_multiply(whole(s), whole(r)), F.try_multiply(whole(n - s), whole(n - r)))
    below_double = s.cast("double") * r * (n - s) * (n - r)
    prr = F.when(r != a, (a / s) / ((r - a) / F.nullif(n - s, F.lit(0))))
    chi_square = F.when(below_double > 0, n * distance.cast("double") * distance.cast("double") / below_double)
    signal = ((a >= LEAST_REPORTS) & (below_double > 0)
              & _reaches(n, distance, below, chi_square)
              & ((r == a) | (whole(a) * whole(n - s) >= LEAST_RATIO * whole(s) * whole(r - a))))
    return pairs.select(SUBSTANCE, REACTION, "reports", "substance_reports", "reaction_reports",
                        prr.alias("prr"), chi_square.alias("chi_square"), signal.alias("signal"))


def substance_reaction_signals(gold: GoldTables) -> DataFrame:
    """The signals of all reports; see :func:`signals`."""
    return signals(tallies(gold))


def new_signals(before: GoldTables, after: GoldTables, changed: DataFrame) -> DataFrame:
    """Pairs that became signals when the reports of ``changed`` (event_id) were inserted or replaced.

    The warehouse is counted once, as it was; the counts after the load follow from the
    changed reports. A drug row whose id the dimension lacked can gain a name from a new
    dimension row, so reports with such rows count as changed too.
    """
    added = after.dim.select(F.col("id").alias("drug_id")).join(
        before.dim.select(F.col("id").alias("drug_id")), "drug_id", "left_anti")
    named = before.drugs.join(added, "drug_id", "left_semi").select("event_id")
    touched = cut_lineage(changed.select(F.col("event_id").cast("long")).unionByName(named).distinct(), "changed-reports")
    old = tallies(before)
    old = Tallies(old.reports, *[cut_lineage(t, "signal-tallies") for t in (old.substances, old.reactions, old.pairs)])
    now = signals(old.changed(tallies(before, touched), tallies(after, touched))).where("signal")
    then = signals(old).select(SUBSTANCE, REACTION, F.col("reports").alias("reports_before"), F.col("signal").alias("was"))
    return (now.join(then, [SUBSTANCE, REACTION], "left").where("not coalesce(was, false)")
            .select(SUBSTANCE, REACTION, F.coalesce("reports_before", F.lit(0)).cast("long").alias("reports_before"),
                    "reports", "prr", "chi_square"))
