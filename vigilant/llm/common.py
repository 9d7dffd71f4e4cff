"""Helpers shared by the corpus operators: staged tables, row keys and Arrow text columns."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import vigilant
from vigilant.session import new_work_dir

# Frees the shuffle files of a query when it ends, not when the driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Texts are handed to array code in blocks of about this size, so memory does
# not depend on how many rows an Arrow batch holds.
BLOCK_BYTES = 2 << 20

ROW_KEY = ["_key1", "_key2"]


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Within this block, each finished query's shuffle files are removed at once."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it as read back.

    Later steps see one fixed set of rows, a lost executor costs no more than
    the step in progress, and Spark knows the true size of the table when it
    chooses a join.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mapped(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
           schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for functions of this package, which executors may not have installed."""
    ship_package(df.sparkSession)
    return df.mapInArrow(rows, schema)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source files to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = Path(vigilant.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="vigilant-package-")) / "vigilant.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes that name a row by its values, NULLs included.

    Rows get equal keys exactly when the given values are equal (but for a
    chance of about 1 in 10**38 per pair), so an id that occurs with several
    texts still names several rows.
    """
    return [F.xxhash64(F.lit(salt), *[part for c in columns for part in (F.col(c).isNull(), F.col(c))])
            .alias(name) for salt, name in enumerate(ROW_KEY)]


def only_kept(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with their own columns.

    ``decisions`` is a staged table with one row per row of ``docs``: its row
    key and ``kept``. Of rows that agree in id and text, as many stay as are
    marked kept: all, none, or one.
    """
    counts = staged(
        decisions.groupBy(*ROW_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col("kept").cast("int")).alias("_kept"))
        .where("_kept < _rows"), "dropped")
    columns = [F.col(f"d.{_quoted(c)}").alias(c) for c in docs.columns]
    keyed = docs.alias("d").select(F.struct(*columns).alias("row"), *row_key(id_col, text_col))
    stay = keyed.join(counts, ROW_KEY, "left_anti")
    some = counts.where("_kept > 0").select(*ROW_KEY)
    if not some.isEmpty():
        stay = stay.unionByName(keyed.join(some, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY))
    return stay.select("row.*")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def utf8(column: pa.Array) -> pa.Array:
    """A text column as bytes, NULL as the empty text."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive rows of a text column, about ``limit`` bytes at a time.

    Yields the first row's position and the texts; a longer text is a block of its own.
    """
    first, size, out = 0, 0, []
    for row, value in enumerate(utf8(column)):
        text = value.as_py()
        if out and size + len(text) > limit:
            yield first, out
            first, size, out = row, 0, []
        out.append(text)
        size += len(text)
    if out:
        yield first, out
