"""An append-only warehouse that batches of landed pages are merged into.

Batches are merged one after the other in effect, but the same Spark jobs merge many
consecutive batches: such a *run* costs about as much as a single batch, and what a
batch brings is told by its number in every row. Each run writes only its own folder
(``run=N``, the number of its first batch) of these logs and then its commit markers:

``dim``
    product and substance pairs with the batch that saw them first, numbered in that
    order after the largest id of earlier runs (written first, so facts can be keyed
    against it);
``copies``
    the report copies that each batch applied: the batch's highest-ranked copy
    of each id, kept only when it outranks those of all earlier batches, with its
    drugs and reactions as they were read;
``drugs`` / ``reactions``
    the cleaned, deduplicated children of those copies;
``monthly``
    report-count changes per batch and transmission month (+1 for an applied copy,
    -1 for the copy it replaced);
``rejected``
    page files whose body is not one JSON object;
``files``
    the names of all files of each batch;
``summary``
    one row per batch with its counts of loaded and rejected files, and of reports without an id.

The current warehouse is then a pure function of the committed logs: each
report's highest-ranked stored copy, its children from the same batch, the
union of dimension additions and the summed monthly changes. Because a copy
is applied only when it outranks the stored one, the result does not depend
on arrival order, batch boundaries or redelivered files, and a run can be
repeated after a failure: it reads only earlier runs and overwrites only its
own folders. Readers see committed runs only, so one that failed half-way is
never visible.

:meth:`StreamingWarehouse.load_batches` loads files as the next batches. Its callers
leave out what a committed batch holds already. A stream that repeats a batch after a
restart, or starts again from a new checkpoint, therefore neither rewrites nor repeats
anything, and files that land late are loaded whatever their names.

Each run reads the ``(id, rank)`` columns of earlier copies for the ids it
brings, not whole tables, and writes only what changed, so its cost
grows with the files it loads, not with the history (apart from that narrow
column scan).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilant.functions.cleaning import truncate_month
from vigilant.operators.dimension import PAIR, max_id
from vigilant.operators.numbering import dense_ordinal
from vigilant.operators.winners import rank_of, winning_copies
from vigilant.operators.silver import report_columns
from vigilant.plans.star import copies_with_id, drug_entries, key_drugs, reaction_entries
from vigilant.schemas import (
    DIM_COLUMNS,
    FACT_EVENT_COLUMNS,
    FACT_EVENT_DRUG_COLUMNS,
    FACT_EVENT_REACTION_COLUMNS,
    RANK_FIELDS,
)
from vigilant.session import cut_lineage, new_work_dir
from vigilant.sources.pages import CORRUPT, EMPTY, OK, parse_pages
from vigilant.sources.warehouse import run_together

COPIES, DRUGS, REACTIONS, DIM, MONTHLY, REJECTED, FILES, SUMMARY, COMMITS = (
    "copies", "drugs", "reactions", "dim", "monthly", "rejected", "files", "summary", "_commits")
BATCH = "batch_id"
CHILDREN = ["safetyreportid", "drugs", "reactions"]  # what drug and reaction rows are made of
FILE_NO = "file_no"  # names one parsed file of a run, also among files that agree in name and landing time

RANK_DDL = "file_date: date, page: long, position: int, source_file: string, landed_at: timestamp"

# Batches that are merged by the same jobs. A failure repeats at most as many.
BATCHES_PER_RUN = 1000


class StreamingWarehouse:
    """Merge batches of landed pages into a ranked, append-only warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ storage

    def path(self, log: str, run: int | None = None) -> str:
        base = f"{self.root}/{log}"
        return base if run is None else f"{base}/run={run}"

    def _write(self, df: DataFrame, log: str, run: int) -> None:
        df.write.mode("overwrite").parquet(self.path(log, run))

    def _log(self, log: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(log))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def committed_batches(self) -> list[int]:
        """Ids of batches whose commit marker exists (a list bounded by the batch count)."""
        commits = self._log(COMMITS)
        if commits is None:
            return []
        return sorted(r["batch_id"] for r in commits.select("batch_id").distinct().collect())

    def last_mark(self) -> str | None:
        """High-water mark (last file) of the latest committed batch, if it recorded one."""
        commits = self._log(COMMITS)
        if commits is None:
            return None
        row = commits.orderBy(F.col("batch_id").desc()).select("mark").first()
        return row["mark"] if row else None

    def _earlier(self, log: str, run: int) -> DataFrame | None:
        """Rows of ``log`` written before ``run`` (partition-pruned)."""
        df = self._log(log)
        return None if df is None else df.where(F.col("run") < F.lit(run))

    def _committed(self, log: str) -> DataFrame | None:
        df, commits = self._log(log), self._log(COMMITS)
        if df is None or commits is None:
            return None
        return df.where(F.col("run").isin([r["run"] for r in commits.select("run").distinct().collect()]))

    # ------------------------------------------------------------ batches

    def not_loaded(self, pages: DataFrame) -> DataFrame:
        """The landed files whose names no committed batch holds."""
        files = self._committed(FILES)
        return pages if files is None else pages.join(files.select("file_name"), "file_name", "left_anti")

    def load_batches(self, pages: DataFrame, staging: str | None = None, batches_per_run: int = BATCHES_PER_RUN) -> None:
        """Load landed files as the next batches, in the order of their ``batch_no``.

        Column ``batch_no`` counts from 0, and ``mark`` is the high-water mark to record for the
        file's batch (NULL for none). The files are parsed once, and written by run to a new
        folder below ``staging``.
        """
        first = max(self.committed_batches(), default=-1) + 1
        run = F.floor(F.col("batch_no") / batches_per_run) * batches_per_run
        parsed = (parse_pages(pages, keep=["batch_no", "mark"])
                  .withColumn(BATCH, F.col("batch_no") + first).withColumn("run", run.cast("long") + first)
                  .withColumn(FILE_NO, F.monotonically_increasing_id()).drop("batch_no"))
        folder = f"{staging or new_work_dir(self.spark, 'batches')}/{uuid.uuid4().hex[:12]}"
        parsed.write.partitionBy("run").parquet(folder)
        staged = self.spark.read.schema(parsed.schema).parquet(folder)
        for row in staged.select("run").distinct().orderBy("run").collect():
            self._merge(staged.where(F.col("run") == row["run"]).drop("run"), row["run"])

    def process_batch(self, pages: DataFrame, batch_id: int, mark: str | None = None) -> None:
        """Merge one batch of landed files (file_name, landed_at, body) and commit it."""
        self._merge(cut_lineage(parse_pages(pages).select(
            "*", F.lit(batch_id).cast("long").alias(BATCH), F.lit(mark).cast("string").alias("mark"),
            F.monotonically_increasing_id().alias(FILE_NO))), batch_id)

    def _merge(self, parsed: DataFrame, run: int) -> None:
        """Merge parsed files, which name their batch and its mark, and commit their batches.

        Tables that do not depend on each other are written at the same time, so that small jobs fill the
        gaps between large ones.
        """
        name = F.col("source_file").alias("file_name")
        run_together([lambda: self._merge_reports(parsed, run),
                      lambda: self._write(_summary(parsed), SUMMARY, run),
                      lambda: self._write(parsed.select(BATCH, name).distinct(), FILES, run),
                      lambda: self._write(parsed.where(F.col("status") == CORRUPT).select(BATCH, name, "landed_at"),
                                          REJECTED, run)])
        # The marks come last: only after every table of their batches is written.
        summary = self.spark.read.parquet(self.path(SUMMARY, run))
        self._write(summary.select(BATCH, F.col("last_file").alias("mark")).coalesce(1), COMMITS, run)

    def _merge_reports(self, parsed: DataFrame, run: int) -> None:
        """Write the copies that apply, and all that is made of them."""
        ranked = copies_with_id(parsed, [BATCH, FILE_NO]).select("id", BATCH, FILE_NO, *RANK_FIELDS)
        stored = self._stored(ranked.select("id"), run)
        applied = (copies_at(parsed, outranking_earlier(winning_copies(ranked, [BATCH]), stored))
                   .select(BATCH, *RANK_FIELDS, *report_columns(id_col="id"), *CHILDREN)
                   .withColumn("month", truncate_month("transmission_date")))
        self._write(applied, COPIES, run)
        copies = self.spark.read.schema(applied.schema).parquet(self.path(COPIES, run))
        run_together([lambda: self._merge_drugs(copies, run),
                      lambda: self._write(reaction_entries(copies, [BATCH]), REACTIONS, run),
                      lambda: self._write(monthly_changes(copies, stored), MONTHLY, run)])

    def _merge_drugs(self, copies: DataFrame, run: int) -> None:
        """Write the new pairs of the dimension, and then the drugs that refer to them."""
        entries = cut_lineage(drug_entries(copies, [BATCH]), "drug-entries")  # cleaned once for both
        self._write_dimension(entries, run)
        dim = self._log(DIM).where(F.col("run") <= F.lit(run)).select(*DIM_COLUMNS)
        self._write(key_drugs(entries, dim, [BATCH]), DRUGS, run)

    def _stored(self, ids: DataFrame, run: int) -> DataFrame:
        """The copy that earlier runs left of each report in ``ids``: its batch, month and rank."""
        earlier = self._earlier(COPIES, run)
        if earlier is None:
            columns = {"id": "int", BATCH: "long", "month": "date", "stored": f"struct<{RANK_DDL}>"}
            none = self.spark.range(1).select(*(F.lit(None).cast(kind).alias(name) for name, kind in columns.items()))
            return none.where(F.lit(False))  # Spark leaves out joins with this
        return cut_lineage(earlier.select("id", BATCH, "month", *RANK_FIELDS)
                           .join(ids, "id", "left_semi").groupBy("id")
                           .agg(F.max_by(F.struct(BATCH, "month", rank_of().alias("stored")), rank_of()).alias("_s"))
                           .select("id", "_s.*"))

    def _write_dimension(self, entries: DataFrame, run: int) -> None:
        """Append the unseen pairs, numbered batch by batch after the largest earlier id."""
        earlier = self._earlier(DIM, run)
        added, start = entries.groupBy(*PAIR).agg(F.min(BATCH).alias(BATCH)), 0
        if earlier is not None:
            added, start = added.join(earlier.select(*PAIR), PAIR, "left_anti"), max_id(earlier)
        self._write(dense_ordinal(added, [BATCH, *PAIR], "id", start).select(*DIM_COLUMNS, BATCH), DIM, run)

    # ------------------------------------------------------------ current state

    def _winners(self) -> DataFrame | None:
        copies = self._committed(COPIES)
        if copies is None:
            return None
        return (copies.groupBy("id")
                .agg(F.max_by(F.struct(*[c for c in copies.columns if c not in ("id", *CHILDREN)]), rank_of())
                     .alias("_w"))
                .select("id", "_w.*"))

    def fact_event(self, *more: str) -> DataFrame:
        """The report fact; ``more`` may name ``batch_id`` or a column of the copy's lineage."""
        winners = self._winners()
        if winners is None:
            return self.spark.createDataFrame([], _schema_of(FACT_EVENT_COLUMNS))
        return winners.select(*FACT_EVENT_COLUMNS, *more)

    def _children(self, log: str, columns: list[str]) -> DataFrame:
        rows = self._committed(log)
        winners = self._winners()
        if rows is None or winners is None:
            return None
        current = winners.select(F.col("id").alias("event_id"), "batch_id")
        return rows.join(current, ["event_id", "batch_id"], "left_semi").select(*columns)

    def fact_event_drug(self) -> DataFrame:
        return self._children(DRUGS, FACT_EVENT_DRUG_COLUMNS)

    def fact_event_reaction(self) -> DataFrame:
        return self._children(REACTIONS, FACT_EVENT_REACTION_COLUMNS)

    def dim_drug_ingredient(self) -> DataFrame:
        return self._committed(DIM).select(*DIM_COLUMNS)

    def monthly_report_volume(self) -> DataFrame:
        return (self._committed(MONTHLY).groupBy("month")
                .agg(F.sum("delta").cast("long").alias("report_count"))
                .where(F.col("report_count") > 0)
                .orderBy(F.col("month").asc_nulls_last()))

    def load_summary(self) -> DataFrame:
        """One row per committed batch: its number from 1, last file, and counts."""
        return self._committed(SUMMARY).select(
            (F.col("batch_id") + 1).cast("long").alias("load_number"), "last_file", "files_loaded", "files_rejected",
            "reports_without_id")

    def rejected_files(self) -> DataFrame:
        return self._committed(REJECTED).select("file_name", "landed_at").distinct()


def copies_at(parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The whole report copies, drugs and reactions included, at the files and positions of ``chosen``.

    Copies are thus compared by their ranks alone. The files are dealt evenly to the tasks, which then
    clean their drugs and reactions: they may lie in few Parquet files of unequal size.
    """
    places = chosen.groupBy(FILE_NO).agg(F.collect_set("position").alias("places"))
    copies = copies_with_id(parsed.repartition(FILE_NO).join(places, FILE_NO), [BATCH, "places"])
    return copies.where(F.array_contains("places", F.col("position"))).drop("places")


def outranking_earlier(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming copies (one an id and batch) that outrank the stored copy and those of all earlier batches."""
    before = Window.partitionBy("id").orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    best = F.greatest(F.max(rank_of()).over(before), "stored")
    return (incoming.join(stored.select("id", "stored"), "id", "left").withColumn("_best", best)
            .where(F.col("_best").isNull() | (rank_of() > F.col("_best"))).drop("stored", "_best"))


def monthly_changes(applied: DataFrame, stored: DataFrame) -> DataFrame:
    """Changes of the report counts by batch and month: a copy counts until a later batch replaces it."""
    columns = ["id", BATCH, "month"]
    following = F.lead(BATCH).over(Window.partitionBy("id").orderBy(BATCH))
    replaced = (applied.select(*columns).unionByName(stored.select(*columns))
                .withColumn(BATCH, following).where(F.col(BATCH).isNotNull()))
    return (applied.select(BATCH, "month", F.lit(1).alias("delta"))
            .unionByName(replaced.select(BATCH, "month", F.lit(-1).alias("delta")))
            .groupBy(BATCH, "month").agg(F.sum("delta").cast("long").alias("delta")))


def _summary(parsed: DataFrame) -> DataFrame:
    """Counts of every batch of parsed files."""
    count = lambda test: F.coalesce(F.sum(test.cast("long")), F.lit(0)).cast("long")
    nameless = F.size(F.filter("results.safetyreportid", F.isnull))
    return parsed.groupBy(BATCH).agg(F.max("mark").alias("last_file"),
                                     count(F.col("status").isin(OK, EMPTY)).alias("files_loaded"),
                                     count(F.col("status") == CORRUPT).alias("files_rejected"),
                                     count(F.when(F.col("status") == OK, nameless)).alias("reports_without_id"))


def _schema_of(columns: list[str]) -> str:
    types = {"id": "int", "transmission_date": "date", "receive_date": "date",
             "patient_onset_age": "float", "patient_weight": "float",
             "patient_onset_age_unit": "string", "patient_sex": "string"}
    return ", ".join(f"{c} {types.get(c, 'boolean')}" for c in columns)
