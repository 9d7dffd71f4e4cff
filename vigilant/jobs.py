"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds one Parquet table per name:

* ``report_pages`` (file_name, landed_at, body): landed page files;
* ``loaded_files`` (file_name, loaded_at): ledger of files loaded earlier;
* ``gold_events``, ``gold_event_drugs``, ``gold_event_reactions``,
  ``gold_ingredients``: the star schema left by earlier loads.

Jobs that write (loads, merges, streams) write below a fresh folder inside
the session's ``spark.checkpoint.dir`` and return the table they were asked
for, read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.functions.cleaning import normalize_product, normalize_reaction, normalize_substance
from vigilant.operators import silver, staging
from vigilant.operators.dimension import PAIR
from vigilant.operators.upsert import skip_loaded
from vigilant.operators.winners import with_report_id
from vigilant.plans import analytics, audit, duplicates, interactions, products, quality, signals
from vigilant.plans.incremental import CHANGED_REPORTS, IncrementalWarehouse
from vigilant.plans.kept_staging import KeptStaging
from vigilant.plans.load import run_full_load, run_merge
from vigilant.plans.revisions import revision_changes
from vigilant.plans.star import ACCUMULATE, REPLACE, key_drugs, named_drugs, star_from_pages, star_from_parsed
from vigilant.schemas import CLEAN_DRUG_COLUMNS
from vigilant.session import new_work_dir
from vigilant.sources import warehouse as W
from vigilant.sources.pages import CORRUPT, latest_landings, parse_pages, read_page_table
from vigilant.streaming.loader import backfill_then_daily, drain_manifest, load_stream
from vigilant.streaming.source import append_landings, landing_table_stream
from vigilant.streaming.warehouse import StreamingWarehouse


# ---------------------------------------------------------------- inputs

def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_page_table(spark, f"{folder.rstrip('/')}/report_pages.parquet")


def parsed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The latest landing of every file, parsed."""
    return parse_pages(latest_landings(pages(spark, folder)))


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return W.read_table(spark, folder, "loaded_files")


def gold(spark: SparkSession, folder: str) -> W.GoldTables:
    return W.read_gold(spark, folder)


def _warehouse(spark: SparkSession, purpose: str) -> W.Warehouse:
    return W.Warehouse(spark, new_work_dir(spark, purpose))


# ---------------------------------------------------------------- staging and silver

def _staged_copies(spark, folder):
    return staging.report_copies(parsed_pages(spark, folder))


def stage_report_rows(spark, folder):
    return staging.stage_report_rows(_staged_copies(spark, folder))


def kept_report_staging(spark, folder):
    """The kept staging table after two runs: the files of the ledger first, then all others."""
    kept = KeptStaging(spark, new_work_dir(spark, "kept-staging"))
    landed = latest_landings(pages(spark, folder))
    earlier = ledger(spark, folder).select("file_name").distinct()
    kept.stage(landed.join(earlier, "file_name", "left_semi"))
    kept.stage(landed)
    return kept.rows()


def stage_drug_rows(spark, folder):
    return staging.explode_drugs(_staged_copies(spark, folder))


def stage_reaction_rows(spark, folder):
    return staging.explode_reactions(_staged_copies(spark, folder))


def clean_reports(spark, folder):
    return silver.clean_reports(stage_report_rows(spark, folder), keep=["source_file", "position"])


def clean_drug_entries(spark, folder):
    raw = stage_drug_rows(spark, folder).where(F.col("safetyreportid").isNotNull())
    raw = raw.withColumn("event_id", F.col("safetyreportid").try_cast("int"))
    return silver.dedupe_drugs(silver.clean_drug_rows(raw))


def clean_reactions(spark, folder):
    raw = stage_reaction_rows(spark, folder).where(F.col("safetyreportid").isNotNull())
    raw = raw.withColumn("event_id", F.col("safetyreportid").try_cast("int"))
    return silver.dedupe_reactions(silver.clean_reaction_rows(raw))


# ---------------------------------------------------------------- first full load

def full_load(spark, folder, revisions=REPLACE) -> W.Warehouse:
    wh = _warehouse(spark, "full-load")
    run_full_load(pages(spark, folder), wh, revisions)
    return wh


def load_fact_event(spark, folder):
    return full_load(spark, folder).read(W.FACT_EVENT)


def load_dim_drug_ingredient(spark, folder):
    return full_load(spark, folder).read(W.DIM_DRUG_INGREDIENT)


def load_fact_event_drug(spark, folder):
    return full_load(spark, folder).read(W.FACT_EVENT_DRUG)


def load_fact_event_reaction(spark, folder):
    return full_load(spark, folder).read(W.FACT_EVENT_REACTION)


def load_fact_event_drug_accumulate(spark, folder):
    return full_load(spark, folder, ACCUMULATE).read(W.FACT_EVENT_DRUG)


def load_fact_event_reaction_accumulate(spark, folder):
    return full_load(spark, folder, ACCUMULATE).read(W.FACT_EVENT_REACTION)


def star_tables(spark, folder) -> W.GoldTables:
    """The star schema built from landed pages alone, as plans (nothing written)."""
    star = star_from_pages(pages(spark, folder))
    dim = star.dimension(0)
    return W.GoldTables(events=star.fact_event, drugs=key_drugs(star.drug_entries, dim),
                        reactions=star.reactions, dim=dim)


def reports_in_day_range(spark, folder, start=dt.date(2024, 1, 1), end=None):
    """Report-fact rows whose transmission date lies in [start, end], both inclusive.

    Winners are chosen over all pages before filtering: a revision in a page
    outside the range can still replace a copy inside it, and the filter
    applies to the winner's own date. NULL dates never match.
    """
    end = end or dt.date.today()
    events = star_from_pages(pages(spark, folder)).fact_event
    return events.where(F.col("transmission_date").between(F.lit(start), F.lit(end)))


# ---------------------------------------------------------------- incremental merge

def merge(spark, folder) -> W.Warehouse:
    wh = _warehouse(spark, "merge")
    run_merge(pages(spark, folder), ledger(spark, folder), gold(spark, folder), wh)
    return wh


def merge_fact_event(spark, folder):
    return merge(spark, folder).read(W.FACT_EVENT)


def merge_dim_drug_ingredient(spark, folder):
    return merge(spark, folder).read(W.DIM_DRUG_INGREDIENT)


def merge_fact_event_drug(spark, folder):
    return merge(spark, folder).read(W.FACT_EVENT_DRUG)


def merge_fact_event_reaction(spark, folder):
    return merge(spark, folder).read(W.FACT_EVENT_REACTION)


def _incremental(spark, folder, purpose, revisions=REPLACE) -> IncrementalWarehouse:
    """A published warehouse that starts from the folder's gold tables and ledger."""
    wh = IncrementalWarehouse(spark, new_work_dir(spark, purpose), revisions)
    wh.adopt(gold(spark, folder), ledger(spark, folder))
    return wh


def load_change_feed(spark, folder):
    """Reports that each monthly load inserted or replaced, every load building on the one before."""
    wh = _incremental(spark, folder, "monthly-loads")
    wh.load_by_month(parsed_pages(spark, folder))
    return wh.read(CHANGED_REPORTS)


def merge_fact_event_drug_accumulate(spark, folder):
    """Drug facts after a load in which drugs of all incoming copies join the stored ones."""
    wh = _incremental(spark, folder, "accumulate", ACCUMULATE)
    wh.load(parsed_pages(spark, folder))
    return wh.read(W.FACT_EVENT_DRUG)


def merge_fact_event_reaction_accumulate(spark, folder):
    """Reaction facts after a load in which reactions of all incoming copies join the stored ones."""
    wh = _incremental(spark, folder, "accumulate", ACCUMULATE)
    wh.load(parsed_pages(spark, folder))
    return wh.read(W.FACT_EVENT_REACTION)


def update_load_ledger(spark, folder):
    return merge(spark, folder).read(W.LOAD_LEDGER)


def top_substances_after_merge(spark, folder):
    return analytics.top_substances(W.gold_from_warehouse(merge(spark, folder)))


def monthly_volume_after_merge(spark, folder):
    return analytics.monthly_report_volume(merge(spark, folder).read(W.FACT_EVENT))


def co_reported_pairs_after_merge(spark, folder):
    return analytics.co_reported_pairs(W.gold_from_warehouse(merge(spark, folder)))


def quality_report_after_merge(spark, folder):
    return quality.quality_report(W.gold_from_warehouse(merge(spark, folder)))


# ---------------------------------------------------------------- from pages alone

def top_substances_from_pages(spark, folder):
    return analytics.top_substances(star_tables(spark, folder))


def monthly_volume_from_pages(spark, folder):
    return analytics.monthly_report_volume(star_from_pages(pages(spark, folder)).fact_event)


def co_reported_pairs_from_pages(spark, folder):
    return analytics.co_reported_pairs(star_tables(spark, folder))


def quality_report_after_load(spark, folder):
    return quality.quality_report(W.gold_from_warehouse(full_load(spark, folder)))


# ---------------------------------------------------------------- analytics on the gold tables

def top_substances(spark, folder):
    return analytics.top_substances(gold(spark, folder))


def substance_report_counts(spark, folder):
    return analytics.substance_report_counts(gold(spark, folder))


def monthly_report_volume(spark, folder):
    return analytics.monthly_report_volume(gold(spark, folder).events)


def monthly_report_volume_for_substance(spark, folder, substance="unknown"):
    return analytics.monthly_report_volume_for_substance(gold(spark, folder), substance)


def co_reported_pairs(spark, folder):
    return analytics.co_reported_pairs(gold(spark, folder))


def co_reported_pairs_all(spark, folder):
    return analytics.co_reported_pairs_all(gold(spark, folder))


def co_reported_pairs_canonical(spark, folder):
    return analytics.co_reported_pairs_canonical(gold(spark, folder))


def co_reported_pairs_for_substance(spark, folder, substance="unknown"):
    return analytics.co_reported_pairs_for_substance(gold(spark, folder), substance)


def drug_facts_named(spark, folder):
    return analytics.drug_facts_named(gold(spark, folder))


def approx_substance_report_counts(spark, folder):
    return analytics.approx_substance_report_counts(gold(spark, folder))


def approx_monthly_distinct_reports(spark, folder):
    return analytics.approx_monthly_distinct_reports(gold(spark, folder).events)


def approx_co_reported_pairs(spark, folder):
    return analytics.approx_co_reported_pairs(gold(spark, folder))


# ---------------------------------------------------------------- data quality

def quality_report(spark, folder):
    return quality.quality_report(gold(spark, folder))


def check_unique_ids(spark, folder):
    g = gold(spark, folder)
    return quality.unique_ids(g.events, g.dim)


def check_not_null(spark, folder):
    return quality.not_null_counts(gold(spark, folder))


def check_orphan_children(spark, folder):
    return quality.orphan_children(gold(spark, folder))


def check_drug_role_values(spark, folder):
    return quality.drug_role_values(gold(spark, folder).drugs)


# ---------------------------------------------------------------- landing folder and raw-value audits

def page_manifest(spark, folder):
    return audit.page_manifest(pages(spark, folder))


def next_batch(spark, folder, mark=None, n=50):
    return audit.next_batch(page_manifest(spark, folder), mark, n)


def unloaded_files(spark, folder):
    return audit.unloaded_files(pages(spark, folder), ledger(spark, folder))


def skipped_files(spark, folder):
    return audit.skipped_files(parsed_pages(spark, folder))


def page_report_counts(spark, folder):
    return audit.page_report_counts(parsed_pages(spark, folder))


def report_versions(spark, folder):
    return audit.report_versions(with_report_id(_staged_copies(spark, folder)))


def report_revision_changes(spark, folder):
    """What each follow-up copy of a report changed."""
    return revision_changes(with_report_id(_staged_copies(spark, folder)))


def new_ingredient_pairs(spark, folder):
    """Cleaned pairs of not-yet-loaded pages that the dimension lacks, with their usage."""
    incoming = skip_loaded(parsed_pages(spark, folder), ledger(spark, folder))
    entries = star_from_parsed(incoming).drug_entries
    dim = gold(spark, folder).dim.select(*PAIR)
    return (entries.join(dim, PAIR, "left_anti")
            .groupBy(*PAIR)
            .agg(F.count(F.lit(1)).cast("long").alias("entries"),
                 F.count_distinct("event_id").cast("long").alias("reports")))


def product_name_map(spark, folder):
    return audit.name_map(stage_drug_rows(spark, folder), "medicinalproduct", normalize_product)


def substance_name_map(spark, folder):
    return audit.name_map(stage_drug_rows(spark, folder), "activesubstancename", normalize_substance)


def reaction_term_map(spark, folder):
    return audit.name_map(stage_reaction_rows(spark, folder), "reactionmeddrapt", normalize_reaction)


def unparsed_drug_dates(spark, folder):
    return audit.unparsed_drug_dates(stage_drug_rows(spark, folder))


def unparsed_doses(spark, folder):
    return audit.unparsed_doses(stage_drug_rows(spark, folder))


def unknown_codes(spark, folder):
    copies = _staged_copies(spark, folder)
    return audit.unknown_codes(staging.stage_report_rows(copies), staging.explode_drugs(copies),
                               staging.explode_reactions(copies))


# ---------------------------------------------------------------- batch-by-batch loads

def drain_batches(spark, folder, size=50) -> StreamingWarehouse:
    """All landed files in manifest order, ``size`` per batch, into a ranked warehouse."""
    root = new_work_dir(spark, "drain")
    wh = StreamingWarehouse(spark, f"{root}/warehouse")
    drain_manifest(latest_landings(pages(spark, folder)), wh, f"{root}/batches", size)
    return wh


def load_summary(spark, folder):
    """What every batch of a drain did: files loaded and rejected, and reports without an id."""
    return drain_batches(spark, folder).load_summary()


def resumed_drain_fact_event(spark, folder, stop=dt.date(2024, 7, 1)):
    """The report fact after two drains: of the files landed before ``stop``, then of all.

    ``run`` tells which drain brought the winning copy.
    """
    root = new_work_dir(spark, "resumed-drain")
    wh = StreamingWarehouse(spark, f"{root}/warehouse")
    landed = latest_landings(pages(spark, folder))
    drain_manifest(landed.where(F.col("landed_at") < F.lit(stop)), wh, f"{root}/first-batches")
    last = max(wh.committed_batches(), default=-1)
    drain_manifest(landed, wh, f"{root}/later-batches")
    return wh.fact_event("batch_id").withColumn("run", F.when(F.col("batch_id") <= last, 1).otherwise(2)).drop("batch_id")


def drain_batches_dim_drug_ingredient(spark, folder):
    return drain_batches(spark, folder).dim_drug_ingredient()


def drain_batches_fact_event_drug(spark, folder):
    return drain_batches(spark, folder).fact_event_drug()


def full_history_backfill(spark, folder, recent_days=30):
    """Load all history in one batch, then the most recent landings day by day.

    The history is every file that landed more than ``recent_days`` before
    the newest landing; it is merged as one large batch. Later files are
    merged one landing day at a time, as a daily incremental job would. The
    final report fact equals a one-shot load of all files.
    """
    wh = StreamingWarehouse(spark, f"{new_work_dir(spark, 'backfill')}/warehouse")
    backfill_then_daily(pages(spark, folder), wh, recent_days)
    return wh.fact_event()


# ---------------------------------------------------------------- streams

def streamed_warehouse(spark, folder) -> StreamingWarehouse:
    """All landed files, streamed from a landing table in batches of at most 50."""
    return _streamed_in_turns(spark, [latest_landings(pages(spark, folder))])


def _streamed_in_turns(spark, turns) -> StreamingWarehouse:
    """Append each turn's files to one landing table, and stream them from the same checkpoint."""
    root = new_work_dir(spark, "stream")
    wh = StreamingWarehouse(spark, f"{root}/warehouse")
    for landed in turns:
        append_landings(landed, f"{root}/landings")
        load_stream(landing_table_stream(spark, f"{root}/landings"), wh, f"{root}/checkpoint")
    return wh


def stream_fact_event(spark, folder):
    return streamed_warehouse(spark, folder).fact_event()


def stream_restart_fact_event(spark, folder, stop=dt.date(2024, 7, 1)):
    """The report fact of a stream that ended, and was started again when more files had landed."""
    landed = latest_landings(pages(spark, folder))
    before = F.col("landed_at") < F.lit(stop)
    return _streamed_in_turns(spark, [landed.where(before), landed.where(~before)]).fact_event()


def stream_fact_event_reaction(spark, folder):
    return streamed_warehouse(spark, folder).fact_event_reaction()


def stream_dim_drug_ingredient(spark, folder):
    return streamed_warehouse(spark, folder).dim_drug_ingredient()


def stream_monthly_report_volume(spark, folder):
    return streamed_warehouse(spark, folder).monthly_report_volume()


def stream_fact_event_drug_named(spark, folder):
    wh = streamed_warehouse(spark, folder)
    return named_drugs(wh.fact_event_drug(), wh.dim_drug_ingredient()).select(*CLEAN_DRUG_COLUMNS)


# ---------------------------------------------------------------- files and signals

def rejected_files(spark, folder):
    """Page files whose latest landing is not one JSON object, to be fetched again."""
    return parsed_pages(spark, folder).where(F.col("status") == CORRUPT).select(
        F.col("source_file").alias("file_name"), "landed_at")


def substance_reaction_signals(spark, folder):
    return signals.substance_reaction_signals(gold(spark, folder))


def new_safety_signals(spark, folder):
    """Substances and reactions that become a signal by loading the pages that are not loaded yet."""
    wh = merge(spark, folder)
    changed = star_from_parsed(wh.read(W.STAGED_PAGES)).copies.select(F.col("id").alias("event_id")).where(
        "event_id is not null")
    return signals.new_signals(gold(spark, folder), W.gold_from_warehouse(wh), changed)


def drug_interaction_signals(spark, folder):
    return interactions.drug_interaction_signals(gold(spark, folder))


def duplicate_report_pairs(spark, folder):
    return duplicates.duplicate_report_pairs(gold(spark, folder))


def canonical_products(spark, folder):
    """Spelling variants of brand names in the dimension, once all landed pages are loaded."""
    wh = merge(spark, folder)
    return products.canonical_products(wh.read(W.DIM_DRUG_INGREDIENT), wh.read(W.FACT_EVENT_DRUG))
