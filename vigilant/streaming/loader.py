"""Restartable loads into a :class:`~vigilant.streaming.warehouse.StreamingWarehouse`.

Several loaders deal landed files into batches, which the warehouse merges in order:

* :func:`load_stream` takes the files that Structured Streaming hands over
  (``foreachBatch``, ``trigger(availableNow=True)``) in landing order. Progress
  lives in the query's checkpoint and advances only after the writes of all
  batches made of them succeed; a restart with the same checkpoint processes
  only files that were not committed.
* :func:`drain_manifest` processes landed files in manifest order (day, then
  numeric page) in fixed-size batches. Its high-water mark is the last file
  of the latest committed batch, and a restart resumes after it.
* :func:`backfill_then_daily` makes the history one batch, and each later day another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilant.operators.numbering import dense_ordinal
from vigilant.plans.audit import page_manifest
from vigilant.streaming.source import DEFAULT_FILES_PER_BATCH, landing_stream
from vigilant.streaming.warehouse import BATCHES_PER_RUN, StreamingWarehouse


def run_landing_stream(spark: SparkSession, landing: str, warehouse: StreamingWarehouse,
                       checkpoint: str, max_files: int = DEFAULT_FILES_PER_BATCH,
                       timeout_s: int | None = None) -> None:
    """Drain every file now in the landing folder into the warehouse, then stop."""
    load_stream(landing_stream(spark, landing, max_files), warehouse, checkpoint, max_files, timeout_s)


def load_stream(pages: DataFrame, warehouse: StreamingWarehouse, checkpoint: str,
                max_files: int = DEFAULT_FILES_PER_BATCH, timeout_s: int | None = None) -> None:
    """Load everything that a stream of landed files holds now, then stop.

    Whatever the stream hands over at once is loaded in batches of at most ``max_files`` files.
    """
    query = (pages
             .writeStream
             .foreachBatch(lambda landed, _: load_in_landing_order(landed, warehouse, max_files))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def load_in_landing_order(pages: DataFrame, warehouse: StreamingWarehouse, size: int = DEFAULT_FILES_PER_BATCH) -> None:
    """Load those files that are not loaded yet, oldest landing first, ``size`` files per batch."""
    pages = warehouse.not_loaded(pages)
    landed = dense_ordinal(pages.groupBy("file_name").agg(F.min("landed_at").alias("first_landed")),
                           ["first_landed", "file_name"])
    numbered = landed.select("file_name", _batch_no(size), F.lit(None).cast("string").alias("mark"))
    warehouse.load_batches(pages.join(numbered, "file_name"))


def _batch_no(size: int) -> Column:
    return F.floor((F.col("ordinal") - 1) / F.lit(size)).cast("long").alias("batch_no")


def manifest_batches(pages: DataFrame, size: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Manifest rows with their batch number: consecutive groups of ``size`` files."""
    return page_manifest(pages).select("*", _batch_no(size))


def drain_manifest(pages: DataFrame, warehouse: StreamingWarehouse, staging: str,
                   size: int = DEFAULT_FILES_PER_BATCH, batches_per_run: int = BATCHES_PER_RUN) -> None:
    """Load all files that are not loaded yet, in manifest order, ``size`` files per batch.

    The mark of a batch is its last file. A restart continues with the files that no
    committed batch holds: those after the recorded mark, and late ones that sort before it.
    """
    pages = warehouse.not_loaded(pages)
    last = F.max_by("source_file", "ordinal").over(Window.partitionBy("batch_no"))
    batches = manifest_batches(pages, size).select(F.col("source_file").alias("file_name"), "batch_no", last.alias("mark"))
    warehouse.load_batches(pages.join(batches, "file_name"), staging, batches_per_run)


def backfill_then_daily(pages: DataFrame, warehouse: StreamingWarehouse, recent_days: int = 30) -> None:
    """Load the history as one batch, then each later landing day as its own batch.

    The first batch holds every file that landed before the cut-off
    (``recent_days`` before the newest landing); each following batch holds one
    landing day. Only files that are not loaded yet are read, so a rerun with
    more days loads just those. A name that landed on several days is loaded in the
    first of their batches.
    """
    pages = warehouse.not_loaded(pages)
    newest = pages.agg(F.max("landed_at").alias("t")).first()["t"]
    if newest is None:
        return
    cutoff = F.date_sub(F.to_date(F.lit(newest)), recent_days)
    dealt = pages.withColumn("batch_no", F.greatest(F.lit(0), F.date_diff(F.to_date("landed_at"), cutoff)).cast("long"))
    first = dealt.groupBy("file_name").agg(F.min("batch_no").alias("batch_no"))
    warehouse.load_batches(dealt.join(first, ["file_name", "batch_no"]).withColumn("mark", F.lit(None).cast("string")))
