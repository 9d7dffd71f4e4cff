"""Unnesting parsed pages into report copies, drug entries and reactions.

A report that appears in several pages (a revision, or the same page landed
twice) gives several *copies*. Copies keep their lineage: file name, file
day, page number and position in ``results``, which together rank them.

Drugs and reactions are siblings under the report; they are never exploded
in the same plan, because the source does not say which drug caused which
reaction and a joint explosion would multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.schemas import DRUG_FIELDS, PATIENT_FIELDS, REACTION_FIELDS, REPORT_FIELDS

LINEAGE = ["source_file", "file_date", "page", "position"]
RAW_REPORT_COLUMNS = REPORT_FIELDS + PATIENT_FIELDS


def report_copies(parsed: DataFrame, keep_landing: bool = True, extra=()) -> DataFrame:
    """One row per element of ``results`` of every readable page.

    Columns: lineage (and ``landed_at``), the 14 raw report leaves, and the raw
    ``drugs`` and ``reactions`` lists, kept nested so that choosing a winning
    copy carries its children along without another shuffle.
    """
    lead = ["source_file", "landed_at", "file_date", "page"] if keep_landing else \
        ["source_file", "file_date", "page"]
    lead = [*lead, *extra]
    # ``results`` is NULL unless the page parsed. The outer explode plus a
    # filter on its own output keeps every filter above the parse: a filter
    # on ``status`` or ``results`` (including the one Spark infers for a
    # plain explode) would be pushed below the parsing projection and run the
    # JSON parser once more for every reference to it.
    exploded = (parsed.select(*lead, F.posexplode_outer("results").alias("position", "r"))
                .where(F.col("position").isNotNull()))
    return exploded.select(
        *lead, "position",
        *[F.col(f"r.{name}").alias(name) for name in REPORT_FIELDS],
        *[F.col(f"r.patient.{name}").alias(name) for name in PATIENT_FIELDS],
        F.col("r.patient.drug").alias("drugs"),
        F.col("r.patient.reaction").alias("reactions"),
    )


def stage_report_rows(copies: DataFrame) -> DataFrame:
    """Raw report rows: the 14 text leaves and the copy's lineage."""
    return copies.select(*RAW_REPORT_COLUMNS, *LINEAGE)


def _drug_leaf(name: str):
    if name == "activesubstancename":
        return F.col("d.activesubstance.activesubstancename").alias(name)
    return F.col(f"d.{name}").alias(name)


def explode_drugs(copies: DataFrame, extra=()) -> DataFrame:
    """One row per drug entry: report id text, the 9 drug leaves, lineage, drug_position."""
    keep = ["safetyreportid", *LINEAGE, *extra]
    return (copies.select(*keep, F.posexplode("drugs").alias("drug_position", "d"))
            .select("safetyreportid", *[_drug_leaf(n) for n in DRUG_FIELDS],
                    *LINEAGE, "drug_position", *extra))


def explode_reactions(copies: DataFrame, extra=()) -> DataFrame:
    """One row per reaction entry: report id text, term, outcome, lineage, reaction_position."""
    keep = ["safetyreportid", *LINEAGE, *extra]
    return (copies.select(*keep, F.posexplode("reactions").alias("reaction_position", "x"))
            .select("safetyreportid", *[F.col(f"x.{n}").alias(n) for n in REACTION_FIELDS],
                    *LINEAGE, "reaction_position", *extra))
