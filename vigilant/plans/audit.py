"""Audits of the landing folder and of the raw values, for data stewards.

Every audit is a grouped count over staged rows; none of them collects rows
to the driver. Ordering numbers (the manifest's ``ordinal``) are assigned
with the same two-level scheme as the dimension ids, so no window runs over
all files in a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.functions import cleaning as C
from vigilant.functions.codes import AGE_UNIT_LABELS, DOSE_UNIT_LABELS, DRUG_ROLE_LABELS, SEX_LABELS
from vigilant.sources.pages import CORRUPT, DATED_NAME, EMPTY, NOT_A_PAGE, OK, PAGE_NAME
from vigilant.operators.numbering import dense_ordinal
from vigilant.operators.winners import rank_of


# ---------------------------------------------------------------- landing folder

def page_manifest(pages: DataFrame) -> DataFrame:
    """Dated landed files in processing order: day, then numeric page, then name.

    Only the file names are read, never the bodies.
    """
    name = F.col("file_name")
    dated = (pages.select("file_name").where(name.rlike(DATED_NAME)).distinct()
             .select(name.alias("source_file"),
                     F.try_to_date(F.regexp_extract(name, DATED_NAME, 1), "yyyy-MM-dd").alias("file_date"),
                     F.regexp_extract(name, DATED_NAME, 2).try_cast("long").alias("page"),
                     F.regexp_extract(name, DATED_NAME, 3).alias("ext")))
    return dense_ordinal(dated, ["file_date", "page", "source_file"]).select(
        "source_file", "file_date", "page", "ext", "ordinal")


class UnknownMark(ValueError):
    """The high-water mark names a file that is not in the manifest."""


def next_batch(manifest: DataFrame, mark: str | None = None, n: int = 50) -> DataFrame:
    """The first ``n`` manifest rows after the mark's (day, page); all from the start without one.

    Raises :class:`UnknownMark` for a mark that is not in the manifest.
    """
    rows = manifest
    if mark is not None:
        hit = manifest.where(F.col("source_file") == F.lit(mark)).select("file_date", "page").first()
        if hit is None:
            raise UnknownMark(f"high-water mark {mark!r} is not a landed file")
        after = (F.struct("file_date", "page") > F.struct(F.lit(hit["file_date"]).alias("file_date"),
                                                           F.lit(hit["page"]).cast("long").alias("page")))
        rows = manifest.where(after)
    return (rows.orderBy("ordinal").limit(n)
            .select("source_file", "file_date", "page", "ordinal"))


def unloaded_files(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Page files not in the ledger, with their latest landing time."""
    loaded = ledger.select("file_name").distinct()
    return (pages.select("file_name", "landed_at").where(F.col("file_name").rlike(PAGE_NAME))
            .join(loaded, "file_name", "left_anti")
            .groupBy("file_name").agg(F.max("landed_at").alias("landed_at")))


def skipped_files(parsed: DataFrame) -> DataFrame:
    """Files that give no report, with the reason: not_a_page, corrupt or empty."""
    return (parsed.where(F.col("status").isin(NOT_A_PAGE, CORRUPT, EMPTY))
            .select(F.col("source_file").alias("file_name"), F.col("status").alias("reason")))


def page_report_counts(pages_latest: DataFrame) -> DataFrame:
    """Per valid page (latest landing): report copies, drug entries and reaction entries."""
    def total(child):
        return F.coalesce(F.aggregate(
            "results", F.lit(0).cast("long"),
            lambda acc, r: acc + F.coalesce(F.size(r["patient"][child]), F.lit(0)).cast("long")),
            F.lit(0).cast("long"))
    return (pages_latest.where(F.col("status").isin(OK, EMPTY))
            .select("source_file", "file_date",
                    F.coalesce(F.size("results"), F.lit(0)).cast("long").alias("reports"),
                    total("drug").alias("drugs"),
                    total("reaction").alias("reactions")))


def report_versions(copies: DataFrame) -> DataFrame:
    """Per report id: number of copies, first and last transmission day, winning copy."""
    with_day = copies.where(F.col("id").isNotNull()).withColumn(
        "_day", C.parse_date("transmissiondate"))
    return (with_day.groupBy("id")
            .agg(F.count(F.lit(1)).cast("long").alias("copies"),
                 F.min("_day").alias("first_day"),
                 F.max("_day").alias("last_day"),
                 F.max_by(F.struct("source_file", "position"), rank_of()).alias("_w"))
            .select("id", "copies", "first_day", "last_day",
                    F.col("_w.source_file").alias("win_file"),
                    F.col("_w.position").alias("win_position")))


# ---------------------------------------------------------------- raw values

def name_map(raw: DataFrame, column: str, clean) -> DataFrame:
    """Distinct raw values (NULL is one) with their cleaned form and entry count."""
    return (raw.groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).cast("long").alias("entries"))
            .select("raw_value", clean(F.col("raw_value")).alias("cleaned"), "entries"))


def _field_counts(raw: DataFrame, bad: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Counts of the values that each field's test finds, all fields in one pass over ``raw``."""
    found = F.array(*[F.struct(F.lit(f).alias("field"), F.when(test(F.col(f)), F.col(f)).alias("raw_value"))
                      for f, test in bad.items()])
    return (raw.select(F.inline(found)).where(F.col("raw_value").isNotNull())
            .groupBy("field", "raw_value")
            .agg(F.count(F.lit(1)).cast("long").alias("entries")))


def unparsed_drug_dates(drug_rows: DataFrame) -> DataFrame:
    """Present drug dates that do not become a date under the partial-date rule."""
    return _field_counts(drug_rows, dict.fromkeys(
        ["drugstartdate", "drugenddate"], lambda c: C.parse_partial_date(c).isNull()))


def unparsed_doses(drug_rows: DataFrame) -> DataFrame:
    """Present dose texts that are not plain decimal numbers within float range."""
    return _field_counts(drug_rows, dict.fromkeys(
        ["drugstructuredosagenumb", "drugcumulativedosagenumb"], lambda c: C.parse_lenient_float(c).isNull()))


def _outside(codes):
    return lambda c: ~c.isin(list(codes))


def unknown_codes(reports: DataFrame, drug_rows: DataFrame, reaction_rows: DataFrame) -> DataFrame:
    """Coded raw values outside each field's decode list, with occurrence counts."""
    parts = [
        _field_counts(reports, {"patientonsetageunit": _outside(AGE_UNIT_LABELS),
                                "patientsex": _outside(SEX_LABELS)}),
        _field_counts(drug_rows, {"drugcharacterization": _outside(DRUG_ROLE_LABELS),
                                  "drugstructuredosageunit": _outside(DOSE_UNIT_LABELS),
                                  "drugcumulativedosageunit": _outside(DOSE_UNIT_LABELS)}),
        _field_counts(reaction_rows, {
            "reactionoutcome": lambda c: ~C.outcome_number(c).between(1, 5) | C.outcome_number(c).isNull()}),
    ]
    return reduce(DataFrame.unionByName, parts)
