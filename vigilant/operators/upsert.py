"""Incremental maintenance of tables kept as plain files.

Plain Parquet has no MERGE or DELETE, so each operation is a pure function
``(target, incoming) -> new table``; the caller writes the result to a new
location. Every operation is an anti join plus a union: Spark broadcasts
the incoming keys when they are small and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_by_key(target: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``target`` whose key is not incoming, plus all incoming rows.

    Existing duplicates of untouched keys stay as they are; incoming rows are
    expected to be unique per key already.
    """
    keys = incoming.select(F.col(key).alias("_k")).distinct()
    kept = target.join(keys, target[key] == keys["_k"], "left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def replace_children(target: DataFrame, children: DataFrame, parent_ids: DataFrame,
                     parent_key: str = "event_id", id_col: str = "id") -> DataFrame:
    """Swap all child rows of each incoming parent for its new children.

    A parent in ``parent_ids`` without new children ends up with none.
    """
    ids = parent_ids.select(F.col(id_col).alias("_pid")).distinct()
    kept = target.join(ids, target[parent_key] == ids["_pid"], "left_anti")
    return kept.unionByName(children.select(*target.columns))


def skip_loaded(parsed_pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pages whose file name is not in the ledger (exact comparison)."""
    loaded = ledger.select(F.col("file_name").alias("source_file")).distinct()
    return parsed_pages.join(loaded, "source_file", "left_anti")
