"""Mix document sources to target weights by repeating and sampling whole documents.

Word counts are summed per source. Every source has a weight; together the
targets are a given multiple of all words, shared by weight, but no source is
repeated more than ``max_repeats`` times: what exceeds that is shared again by
weight among the others. A source's rate is its target over its size. Each of
its documents is taken ``floor(rate)`` times, and once more if a hash of its id
and the source's seed falls below the rate's fraction.

With few or very unequal documents, one draw can miss the target by much.
Several seeds are therefore tried for every source at once, and the seed whose
sample comes nearest to the target is used. Reruns give the same mix.

NULL and empty texts have size 0, and a NULL source is a source of its own,
last in order. Rows that agree in id and text are taken alike.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import row_key, staged
from vigilant.operators.numbering import dense_ordinal

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Add ``weight``: the cycle's values in turn, sources by code point, NULL last."""
    named = dense_ordinal(sources.where("source is not null"), ["source"], "_n")
    null = sources.where("source is null").withColumn(
        "_n", F.lit(sources.where("source is not null").count() + 1).cast("long"))
    values = F.array(*map(F.lit, cycle))
    return named.unionByName(null).withColumn(
        "weight", F.element_at(values, ((F.col("_n") - 1) % len(cycle) + 1).cast("int"))).drop("_n")


def with_targets(sources: DataFrame, budget: float, max_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to sources with columns source_size and weight.

    ``budget`` times all words are shared by weight. Sources that would pass
    ``max_repeats`` times their size stop there, and the rest is shared again,
    until no source is above. Each round is one aggregation over the sources.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0) * budget
    per_weight, capped = 0.0, -1
    while True:
        above = cap <= F.col("weight") * F.lit(per_weight)
        row = sources.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, F.col("weight"))),
                          F.count(F.when(above, 1))).first()
        if row[2] == capped or not row[1]:
            break
        capped = row[2]
        per_weight = max(per_weight, (total - float(row[0] or 0)) / row[1])
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(per_weight)))


def _extra(seed: Column) -> Column:
    """Whether a document gets its extra copy: a fixed uniform number below the fraction."""
    draw = F.pmod(F.xxhash64(seed, F.col("_key1"), F.col("_key2")), F.lit(1 << 52))
    return draw < F.col("fraction") * F.lit(float(1 << 52))


def mix_plan(docs: DataFrame, budget: float = 1.5, max_repeats: float = 2.0,
             weights: DataFrame | None = None, seeds: int = SEEDS, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: size, its source's size and target, and ``copies``, how often it is taken.

    ``weights`` has one row (source, weight) per source; without it the
    weights 3, 1, 2 repeat over the sources in order.
    """
    sizes = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), *row_key(id_col, text_col)),
                   "document-sizes")
    sources = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    if weights is None:
        sources = cycled_weights(sources)
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left") \
            .drop("_source").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = staged(with_targets(staged(sources, "source-weights"), budget, max_repeats)
                     .withColumn("rate", F.least(rate, F.lit(float(max_repeats))))
                     .withColumn("fraction", F.col("rate") - F.floor("rate")), "source-targets")

    # One pass over the sizes sums, for every source and seed, the words of the extra copies.
    seeded = _with_source(sizes, sources.select("source", "fraction"))
    sums = seeded.groupBy("source").agg(*(
        F.sum(F.when(_extra(F.lit(k)), F.col("size")).otherwise(0)).alias(f"s{k}")
        for k in range(seeds)))
    misses = _with_source(sums, sources.select(
        "source", (F.col("fraction") * F.col("source_size")).alias("wanted")))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"s{k}") - F.col("wanted")).alias("miss"),
                                             F.lit(k).alias("seed")) for k in range(seeds))))
    chosen = _with_source(sources, misses.select("source", nearest["seed"].alias("seed")))
    planned = _with_source(sizes, staged(chosen, "source-seeds"))
    return planned.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor("rate") + _extra(F.col("seed")).cast("int")).cast("long").alias("copies"),
        "_key1", "_key2")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with their source's columns; NULL is a source like any other.

    A source that holds much of all rows is not gathered in one task: the
    table of sources is broadcast if small, and otherwise Spark splits the
    large partitions of the join.
    """
    renamed = sources.withColumnRenamed("source", "_source")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document's row as often as it is taken, columns as they were."""
    plan = mix_plan(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    # Rows that agree in id and text have equal counts (their source decides only among
    # sources), so one count per row key and source suffices.
    counts = staged(plan.select("_key1", "_key2", "source", "copies").distinct(), "copies")
    columns = [F.col("`" + c.replace("`", "``") + "`").alias(c) for c in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("row"), F.col(source_col).alias("_source"),
                        *row_key(id_col, text_col))
    joined = keyed.join(counts, (keyed["_key1"] == counts["_key1"]) & (keyed["_key2"] == counts["_key2"])
                        & keyed["_source"].eqNullSafe(counts["source"]))
    return joined.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
