"""Building the star schema from landed pages.

Pure ``DataFrame -> DataFrame`` plans; the jobs in :mod:`vigilant.plans.load`
and :mod:`vigilant.plans.merge` decide what is written where.

Plan shape: pages are parsed and unnested on the map side; the only wide
step before the gold tables is the per-report-id aggregation that picks
each report's winning copy. The winner's drug and reaction lists travel
nested inside that row, so they are exploded afterwards, already
partitioned by report id, and their per-report deduplication reuses that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.operators import silver, staging, winners
from vigilant.operators.dimension import PAIR, assign_ids
from vigilant.schemas import DRUG_GRAIN, FACT_EVENT_DRUG_COLUMNS
from vigilant.sources.pages import latest_landings, parse_pages

REPLACE, ACCUMULATE = "replace", "accumulate"


def copies_with_id(parsed: DataFrame, extra=()) -> DataFrame:
    """Every report copy of every readable page, with its integer id (NULL if missing)."""
    return winners.with_report_id(staging.report_copies(parsed, extra=extra))


def fact_event_rows(winning: DataFrame) -> DataFrame:
    """Report-fact rows of the winning copies."""
    return winning.select(*silver.report_columns(id_col="id"))


def drug_entries(reports: DataFrame, within=()) -> DataFrame:
    """Cleaned, deduplicated drug entries of the given copies (names, not ids).

    Copies of one report that differ in a column of ``within`` keep entries of their own.
    """
    raw = staging.explode_drugs(reports, extra=["id", *within])
    return silver.dedupe_drugs(silver.clean_drug_rows(raw, event_id="id", keep=within), [*DRUG_GRAIN, *within])


def reaction_entries(reports: DataFrame, within=()) -> DataFrame:
    """Cleaned, deduplicated reactions of the given copies (``within`` as for drugs)."""
    raw = staging.explode_reactions(reports, extra=["id", *within])
    return silver.dedupe_reactions(silver.clean_reaction_rows(raw, event_id="id", keep=within), within)


def key_drugs(entries: DataFrame, dim: DataFrame, keep=()) -> DataFrame:
    """Swap the two names of each drug entry for the dimension's id.

    The dimension is joined on both names; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    keyed = entries.join(dim.select(F.col("id").alias("drug_id"), *PAIR), PAIR, "inner")
    return keyed.select(*FACT_EVENT_DRUG_COLUMNS, *keep)


def named_drugs(fact_drugs: DataFrame, dim: DataFrame) -> DataFrame:
    """Resolve ``drug_id`` back to product and substance names."""
    d = dim.select(F.col("id").alias("drug_id"), *PAIR)
    return fact_drugs.join(d, "drug_id", "inner")


class StarFrames:
    """Tables of one build from parsed pages, each defined on first use.

    ``revisions="replace"``: only the winning copy of a report supplies its
    drugs and reactions. ``revisions="accumulate"``: every copy with an id
    supplies them and they are deduplicated together, so entries that a
    revision dropped survive.
    """

    def __init__(self, parsed: DataFrame, revisions: str = REPLACE):
        self.parsed = parsed
        self.revisions = revisions

    @cached_property
    def copies(self) -> DataFrame:
        return copies_with_id(self.parsed)

    @cached_property
    def winners(self) -> DataFrame:
        return winners.winning_copies(self.copies)

    @cached_property
    def _children_of(self) -> DataFrame:
        if self.revisions == REPLACE:
            return self.winners
        return self.copies.where(F.col("id").isNotNull())

    @cached_property
    def fact_event(self) -> DataFrame:
        return fact_event_rows(self.winners)

    @cached_property
    def drug_entries(self) -> DataFrame:
        return drug_entries(self._children_of)

    @cached_property
    def reactions(self) -> DataFrame:
        return reaction_entries(self._children_of)

    def dimension(self, start: int = 0) -> DataFrame:
        return assign_ids(self.drug_entries.select(*PAIR), start)


def star_from_parsed(parsed: DataFrame, revisions: str = REPLACE) -> StarFrames:
    """Star-schema frames of parsed pages (see :class:`StarFrames`)."""
    return StarFrames(parsed, revisions)


def star_from_pages(pages: DataFrame, revisions: str = REPLACE) -> StarFrames:
    return star_from_parsed(parse_pages(latest_landings(pages)), revisions)
