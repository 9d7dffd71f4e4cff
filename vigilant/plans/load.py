"""Batch jobs that write the warehouse: a first full load and an incremental merge.

Both jobs parse every page body exactly once: the parsed, pruned pages are
written as a staging table and everything else reads that table. The
winning copies feed four outputs, so they are persisted (memory, then
disk); losing an executor only recomputes them from the staging table.

Write order: dimension, then facts, then the ledger of loaded files. A job
that fails part-way leaves the ledger untouched, so a rerun loads the same
files again, which gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.operators.dimension import append_pairs
from vigilant.operators.upsert import replace_children, skip_loaded, upsert_by_key
from vigilant.plans.star import REPLACE, key_drugs, star_from_parsed
from vigilant.sources import warehouse as W
from vigilant.sources.pages import CORRUPT, EMPTY, OK, latest_landings, parse_pages


@dataclass
class LoadReport:
    """What one load did: files loaded and rejected, and reports left out.

    Reports are left out for a missing id, or for an id that is no number of
    the id column's range. A page that landed several times counts once.
    """

    loaded_files: int
    corrupt_files: int
    missing_id_reports: int
    unusable_id_reports: int


def _stage(pages: DataFrame, wh: W.Warehouse) -> DataFrame:
    return wh.write(parse_pages(latest_landings(pages)), W.STAGED_PAGES)


def _bookkeeping(staged: DataFrame, star, wh: W.Warehouse, ledger: DataFrame | None) -> LoadReport:
    rejected = staged.where(F.col("status") == CORRUPT).select(F.col("source_file").alias("file_name"), "landed_at")
    _, missing = W.run_together([
        lambda: wh.write(rejected, W.REJECTED_FILES),
        lambda: (star.copies.where(F.col("id").isNull())
                 .select("source_file", "position", F.col("safetyreportid").isNull().alias("missing"))
                 .distinct().groupBy("missing").count().collect()),
    ])
    missing = {r["missing"]: r["count"] for r in missing}
    loaded = (staged.where(F.col("status").isin(OK, EMPTY))
              .select(F.col("source_file").alias("file_name")).distinct())
    loaded_files = loaded.count()
    if ledger is not None:
        loaded = ledger.select("file_name").unionByName(loaded)
    # The ledger is written last: only after every table of the load exists.
    wh.write(loaded.distinct(), W.LOAD_LEDGER)
    report = LoadReport(
        loaded_files=loaded_files,
        corrupt_files=wh.read(W.REJECTED_FILES).count(),
        missing_id_reports=missing.get(True, 0),
        unusable_id_reports=missing.get(False, 0),
    )
    summary = wh.spark.createDataFrame(
        [(report.loaded_files, report.corrupt_files, report.missing_id_reports, report.unusable_id_reports)],
        "loaded_files long, corrupt_files long, missing_id_reports long, unusable_id_reports long")
    wh.write(summary, W.LOAD_SUMMARY)
    return report


def run_full_load(pages: DataFrame, wh: W.Warehouse, revisions: str = REPLACE) -> LoadReport:
    """First load: build all four star-schema tables from landed pages alone."""
    staged = _stage(pages, wh)
    star = star_from_parsed(staged, revisions)
    star.winners.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dim = wh.write(star.dimension(0), W.DIM_DRUG_INGREDIENT)
        W.run_together([
            lambda: wh.write(key_drugs(star.drug_entries, dim), W.FACT_EVENT_DRUG),
            lambda: wh.write(star.fact_event, W.FACT_EVENT),
            lambda: wh.write(star.reactions, W.FACT_EVENT_REACTION),
        ])
        return _bookkeeping(staged, star, wh, ledger=None)
    finally:
        star.winners.unpersist()


def run_merge(pages: DataFrame, ledger: DataFrame, gold: W.GoldTables, wh: W.Warehouse) -> LoadReport:
    """Incremental load of the pages the ledger does not list yet.

    Each incoming report's winning copy replaces the stored report and all
    of its drug and reaction rows; unseen product and substance pairs are
    appended to the dimension after its current maximum id.
    """
    staged = wh.write(skip_loaded(parse_pages(latest_landings(pages)), ledger), W.STAGED_PAGES)
    star = star_from_parsed(staged, REPLACE)
    star.winners.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        incoming_ids = star.winners.select("id")
        _, dim = append_pairs(gold.dim, star.drug_entries)
        dim = wh.write(dim, W.DIM_DRUG_INGREDIENT)
        drugs = key_drugs(star.drug_entries, dim).withColumn("event_id", F.col("event_id").cast("long"))
        events = star.fact_event.withColumn("id", F.col("id").cast("long"))
        reactions = star.reactions.withColumn("event_id", F.col("event_id").cast("long"))
        W.run_together([
            lambda: wh.write(replace_children(gold.drugs, drugs, incoming_ids), W.FACT_EVENT_DRUG),
            lambda: wh.write(upsert_by_key(gold.events, events, "id"), W.FACT_EVENT),
            lambda: wh.write(replace_children(gold.reactions, reactions, incoming_ids),
                             W.FACT_EVENT_REACTION),
        ])
        return _bookkeeping(staged, star, wh, ledger=ledger)
    finally:
        star.winners.unpersist()
