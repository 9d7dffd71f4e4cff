"""Warehouse tables kept as Parquet folders, and the given input tables.

A :class:`Warehouse` is a root folder with one sub-folder per table. Tables
are always rewritten whole into their folder; incremental jobs compute the
new version as a DataFrame first (see :mod:`vigilant.operators.upsert`) and
never overwrite a folder they are still reading.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FACT_EVENT = "fact_event"
FACT_EVENT_DRUG = "fact_event_drug"
FACT_EVENT_REACTION = "fact_event_reaction"
DIM_DRUG_INGREDIENT = "dim_drug_ingredient"
LOAD_LEDGER = "load_ledger"
REJECTED_FILES = "rejected_files"
LOAD_SUMMARY = "load_summary"
STAGED_PAGES = "staged_pages"


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Rewrite ``table`` with ``df`` and return the table as read back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table)


def run_together(actions: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions (such as writes) as concurrent jobs.

    Spark schedules jobs submitted from several threads side by side, so
    small writes that do not depend on each other overlap instead of
    waiting for one another. The first failure is raised after all finish.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


@dataclass(frozen=True)
class GoldTables:
    """The four star-schema tables of an existing warehouse."""

    events: DataFrame
    drugs: DataFrame
    reactions: DataFrame
    dim: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_gold(spark: SparkSession, folder: str, events="gold_events", drugs="gold_event_drugs",
              reactions="gold_event_reactions", dim="gold_ingredients") -> GoldTables:
    return GoldTables(
        events=read_table(spark, folder, events),
        drugs=read_table(spark, folder, drugs),
        reactions=read_table(spark, folder, reactions),
        dim=read_table(spark, folder, dim),
    )


def gold_from_warehouse(wh: Warehouse) -> GoldTables:
    return GoldTables(
        events=wh.read(FACT_EVENT),
        drugs=wh.read(FACT_EVENT_DRUG),
        reactions=wh.read(FACT_EVENT_REACTION),
        dim=wh.read(DIM_DRUG_INGREDIENT),
    )
