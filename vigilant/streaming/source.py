"""Landed page files as a stream.

The landing folder is read as whole-file text, so every file is one row
whatever its content; a corrupt page is then a row whose JSON does not
parse, not a failure of the source. Files are taken oldest first by
modification time (their landing time), at most ``max_files`` per
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilant.sources.pages import PAGE_COLUMNS, with_file_columns
from vigilant.streaming.warehouse import BATCHES_PER_RUN

DEFAULT_FILES_PER_BATCH = 50


def landing_stream(spark: SparkSession, folder: str,
                   max_files: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame of (file_name, landed_at, body) over a landing folder."""
    raw = (spark.readStream.format("text")
           .option("wholetext", "true")
           .option("maxFilesPerTrigger", str(max_files))
           .option("maxFileAge", "36500d")
           .load(folder))
    return with_file_columns(raw)


def append_landings(pages: DataFrame, table: str, max_files: int = DEFAULT_FILES_PER_BATCH) -> None:
    """Append landed files to a Parquet landing table, about in landing order.

    Each Parquet file holds at most ``max_files`` of them, about as many as one batch.
    """
    (pages.repartitionByRange("landed_at", "file_name").sortWithinPartitions("landed_at", "file_name")
     .select(*PAGE_COLUMNS).write.option("maxRecordsPerFile", max_files).mode("append").parquet(table))


def landing_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """A streaming DataFrame of (file_name, landed_at, body) over a Parquet landing table.

    It hands over up to :data:`BATCHES_PER_RUN` Parquet files at once, which are still loaded
    in batches (see :func:`vigilant.streaming.loader.load_stream`).
    """
    return (spark.readStream.schema("file_name string, landed_at timestamp, body string")
            .option("maxFilesPerTrigger", str(BATCHES_PER_RUN)).option("maxFileAge", "36500d").parquet(table))
