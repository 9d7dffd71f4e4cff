"""Landed page files: reading, naming rules and JSON parsing.

A *page* is one file of the reporting API: a JSON object whose ``results``
list holds up to a hundred reports of one transmission day. Pages reach the
engine in one of two shapes, both reduced to the same three columns
``(file_name, landed_at, body)``:

* a table of landed files (for example the landing ledger kept as Parquet),
  read with :func:`read_page_table`;
* a folder of raw files, read as whole-file text with
  :func:`read_landing_folder` (batch) or
  :func:`vigilant.streaming.source.landing_stream` (streaming).

:func:`parse_pages` turns those rows into one row per file with the parsed,
pruned ``results`` list and a status. Only the fields the warehouse uses are
declared, so the JSON reader skips everything else in the body.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilant.schemas import PAGE_SCHEMA
from vigilant.session import cut_lineage

# A page file name: transmission day, page number, ".json".
PAGE_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]+)\.json\z"
# Any dated file of the landing folder: day, page number, one extension.
DATED_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]+)\.([^.]+)\z"

PAGE_COLUMNS = ["file_name", "landed_at", "body"]

# Status of a landed file after parsing.
OK, EMPTY, CORRUPT, NOT_A_PAGE = "ok", "empty", "corrupt", "not_a_page"


def read_page_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed files kept as a table with columns file_name, landed_at, body."""
    return spark.read.parquet(path).select(*PAGE_COLUMNS)


def read_landing_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Raw landed files of a folder, one row per file, in the page-table shape.

    The file's modification time stands in for its landing time.
    """
    reader = spark.read.format("text").option("wholetext", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return with_file_columns(reader.load(folder))


def with_file_columns(raw_text: DataFrame) -> DataFrame:
    """Project a whole-text file scan to (file_name, landed_at, body)."""
    return raw_text.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def page_day(name: Column) -> Column:
    return F.try_to_date(F.regexp_extract(name, PAGE_NAME, 1), "yyyy-MM-dd")


def page_number(name: Column) -> Column:
    return F.regexp_extract(name, PAGE_NAME, 2).try_cast("long")


def is_page_name(name: Column) -> Column:
    return name.rlike(PAGE_NAME)


def read_body(body: Column) -> Column:
    """A body as the first of two list items, read in one pass.

    The second item names the body's hash. It stands there only if the body is one valid
    JSON value and nothing else follows it (see :func:`is_one_object`).
    """
    item = T.StructType([*PAGE_SCHEMA.fields, T.StructField("seal", T.StringType())])
    return F.from_json(F.concat(F.lit("["), body, F.lit(',{"seal":"'), _seal(body), F.lit('"}]')), T.ArrayType(item),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _seal(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def is_one_object(body: Column, items: Column) -> Column:
    """Whether a body, read as ``items``, is exactly one valid JSON object, with only white space around it."""
    sealed = (F.size(items) == 2) & (F.get(items, F.lit(1))["seal"] == _seal(body))
    return F.coalesce(sealed & body.rlike(r"^\s*\{"), F.lit(False))


def parse_pages(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per landed file row: name, landing time, day, page, status, reports.

    ``status`` is ``ok`` for a page with at least one report, ``empty`` for a
    valid page whose ``results`` is absent, NULL or empty, ``corrupt`` for a
    page name whose body is not one JSON object, and ``not_a_page`` for any
    other file name. ``results`` is NULL unless the status is ``ok`` or
    ``empty``. Bodies of non-page files are never parsed. A field of an
    unexpected type is read as NULL; the rest of its page stays. ``keep`` names
    further columns of ``pages`` to carry along.
    """
    name, body = F.col("file_name"), F.col("body")
    df = pages.select(
        name.alias("source_file"),
        "landed_at",
        page_day(name).alias("file_date"),
        page_number(name).alias("page"),
        is_page_name(name).alias("_is_page"),
        body,
        F.when(is_page_name(name), read_body(body)).alias("_items"),
        *keep,
    ).withColumn("_valid", is_one_object(body, F.col("_items")))
    results = F.when(F.col("_valid"), F.get("_items", F.lit(0))["results"])
    status = (F.when(~F.col("_is_page"), F.lit(NOT_A_PAGE))
              .when(~F.col("_valid"), F.lit(CORRUPT))
              .when(F.coalesce(F.size(results), F.lit(-1)) > 0, F.lit(OK))
              .otherwise(F.lit(EMPTY)))
    return df.select(
        "source_file", "landed_at", "file_date", "page",
        status.alias("status"),
        results.alias("results"),
        *keep,
    )


def latest_landings(pages: DataFrame) -> DataFrame:
    """Keep one row per file name: its latest landing, whatever it holds.

    A file fetched again overwrites the earlier one, so this comes before parsing. Names
    and times alone tell which files landed more than once; no other body is shuffled.
    """
    landings = pages.groupBy("file_name").agg(F.count(F.lit(1)).alias("landings"))
    repeated = cut_lineage(landings.where("landings > 1").select("file_name"), "repeated-landings")
    latest = (pages.join(repeated, "file_name", "left_semi").groupBy("file_name")
              .agg(F.max(F.struct("landed_at", "body")).alias("latest")))
    return (pages.join(repeated, "file_name", "left_anti").select(*PAGE_COLUMNS)
            .unionByName(latest.select("file_name", "latest.*")))
