"""Data-quality checks of the star schema.

Each check returns its offending rows; it passes when there are none. The
report runs all sixteen checks and counts the failures of each. Failure
counts follow the usual test semantics: a uniqueness check counts the
distinct values that occur more than once, a not-NULL or relationship
check counts offending rows, and an accepted-values check counts the
distinct values outside the list. NULLs are ignored by the uniqueness,
relationship and accepted-values checks.

The report reads each table in as few passes as possible: one aggregate per
table for all of its NULL counts, plus one grouped pass or anti join per
uniqueness, relationship or accepted-values check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.functions.codes import ACCEPTED_DRUG_ROLES
from vigilant.sources.warehouse import GoldTables

ERROR, WARN = "error", "warn"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once: (value, n)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``key`` in the parent."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def _outside_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor one of ``values``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``: (value, n)."""
    return (_outside_values(df, column, values)
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


# The sixteen checks: (table, column, check, severity).
CHECKS = [
    ("fact_event", "id", "unique", ERROR),
    ("fact_event", "id", "not_null", ERROR),
    ("fact_event", "transmission_date", "not_null", ERROR),
    ("fact_event", "serious", "not_null", ERROR),
    ("fact_event_drug", "event_id", "not_null", ERROR),
    ("fact_event_drug", "event_id", "relationships", ERROR),
    ("fact_event_drug", "drug_id", "relationships", ERROR),
    ("fact_event_drug", "drug_id", "not_null", WARN),
    ("fact_event_drug", "drug_role", "accepted_values", WARN),
    ("fact_event_reaction", "event_id", "not_null", ERROR),
    ("fact_event_reaction", "event_id", "relationships", ERROR),
    ("fact_event_reaction", "reaction_name", "not_null", ERROR),
    ("dim_drug_ingredient", "id", "unique", ERROR),
    ("dim_drug_ingredient", "id", "not_null", ERROR),
    ("dim_drug_ingredient", "medicinal_product", "not_null", ERROR),
    ("dim_drug_ingredient", "active_substance", "not_null", ERROR),
]

# Parent of each relationship check: (table, key).
PARENTS = {
    ("fact_event_drug", "event_id"): ("fact_event", "id"),
    ("fact_event_drug", "drug_id"): ("dim_drug_ingredient", "id"),
    ("fact_event_reaction", "event_id"): ("fact_event", "id"),
}


def _tables(gold: GoldTables) -> dict[str, DataFrame]:
    return {
        "fact_event": gold.events,
        "fact_event_drug": gold.drugs,
        "fact_event_reaction": gold.reactions,
        "dim_drug_ingredient": gold.dim,
    }


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One pass over ``df`` counting NULLs of every column: (table_name, column_name, failures)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(
        f"'{table}' as table_name",
        f"stack({len(columns)}, {stacked}) as (column_name, failures)")


def _one(table: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures")


def quality_report(gold: GoldTables) -> DataFrame:
    """Failures of all sixteen checks: table, column, check, severity, failures, status."""
    tables = _tables(gold)
    parts = []
    for table, df in tables.items():
        cols = [c for t, c, check, _ in CHECKS if t == table and check == "not_null"]
        parts.append(_null_counts(df, table, cols).withColumn("check_name", F.lit("not_null")))
    for table, column, check, _ in CHECKS:
        if check == "unique":
            failing = check_unique(tables[table], column)
        elif check == "relationships":
            parent_table, key = PARENTS[(table, column)]
            failing = check_relationships(tables[table], column, tables[parent_table], key)
        elif check == "accepted_values":
            failing = _outside_values(tables[table], column, ACCEPTED_DRUG_ROLES)
        else:
            continue
        parts.append(_one(table, column, failing).withColumn("check_name", F.lit(check)))
    counts = reduce(DataFrame.unionByName, parts)
    severity = F.create_map(*[x for t, c, k, s in CHECKS
                              for x in (F.lit(f"{t}|{c}|{k}"), F.lit(s))])
    key = F.concat_ws("|", "table_name", "column_name", "check_name")
    sev = severity[key]
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(sev == F.lit(WARN), F.lit("warn"))
              .otherwise(F.lit("fail")))
    return counts.select(
        "table_name", "column_name", "check_name",
        sev.alias("severity"),
        F.col("failures").cast("long").alias("failures"),
        status.alias("status"))


def unique_ids(events: DataFrame, dim: DataFrame,
               names=("gold_events", "gold_ingredients")) -> DataFrame:
    """Ids occurring more than once in the report fact and the dimension."""
    parts = [check_unique(df, "id").select(F.lit(name).alias("table_name"),
                                           F.col("value").cast("long").alias("value"),
                                           F.col("n").cast("long").alias("n"))
             for name, df in zip(names, (events, dim))]
    return parts[0].unionByName(parts[1])


NOT_NULL_COLUMNS = [
    ("gold_events", "id"), ("gold_events", "transmission_date"), ("gold_events", "serious"),
    ("gold_event_drugs", "event_id"), ("gold_event_drugs", "drug_id"),
    ("gold_event_reactions", "event_id"), ("gold_event_reactions", "reaction_name"),
    ("gold_ingredients", "id"), ("gold_ingredients", "medicinal_product"),
    ("gold_ingredients", "active_substance"),
]


def not_null_counts(gold: GoldTables) -> DataFrame:
    """NULL count of each required column, one row per column (zero included)."""
    tables = {"gold_events": gold.events, "gold_event_drugs": gold.drugs,
              "gold_event_reactions": gold.reactions, "gold_ingredients": gold.dim}
    parts = []
    for name, df in tables.items():
        cols = [c for t, c in NOT_NULL_COLUMNS if t == name]
        parts.append(_null_counts(df, name, cols))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", F.col("failures").cast("long").alias("nulls"))


def orphan_children(gold: GoldTables) -> DataFrame:
    """Distinct child key values with no parent, and the number of child rows holding each."""
    rels = [("gold_event_drugs.event_id", gold.drugs, "event_id", gold.events),
            ("gold_event_drugs.drug_id", gold.drugs, "drug_id", gold.dim),
            ("gold_event_reactions.event_id", gold.reactions, "event_id", gold.events)]
    parts = []
    for name, child, column, parent in rels:
        orphans = check_relationships(child.select(column), column, parent, "id")
        parts.append(orphans.groupBy(F.col(column).cast("long").alias("value"))
                     .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                     .select(F.lit(name).alias("relationship"), "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def drug_role_values(drugs: DataFrame) -> DataFrame:
    """Drug roles outside the accepted list, with their row counts."""
    return check_accepted_values(drugs, "drug_role", ACCEPTED_DRUG_ROLES).select(
        F.col("value").alias("drug_role"), F.col("n").cast("long").alias("n"))
