"""Equal shards that keep linked documents together, by balanced label propagation.

Documents with equal link values are neighbours. They start in shards chosen by
hash. In every round, each document joins its neighbours' tally of shards and asks to
move to the shard that holds most of them. A shard admits no more than the places it
has left, whole groups first; a quarter above its quota lets groups pass each other.
Groups larger than a shard fill one after the other. At the end, whatever stands
beyond a quota leaves, group by group, and takes the free places together with the
documents without neighbours. Row counts then differ by one at most.

Everything is done with SQL functions. A very common link value is tallied per task
before it is shuffled, and rows are numbered within ranges, never in one window.

NULL texts count as empty ones, and empty texts are equal texts like any other.
Repeated rows are rows of their own. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilant.llm.common import staged
from vigilant.operators.numbering import dense_ordinal

# Moves into a shard are admitted in this many portions, ordered by hash.
PORTIONS = 4096
# While groups move, a shard may hold its quota and one such part of it.
PASSING = 4
LINK = ["_link1", "_link2"]


def equal_text_link(text: Column) -> list[Column]:
    """Two hashes that are equal exactly for equal texts (but for a chance of about 1 in 10**38)."""
    return [F.xxhash64(F.lit(salt), text).alias(name) for salt, name in enumerate(LINK)]


def sharded(docs: DataFrame, shards: int = 24, text_col: str = "text", rounds: int = 12,
            keep: dict[str, Column] | None = None) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there from 0.

    ``keep`` names the columns to return, as expressions over ``docs``; by default
    all columns but the text, those named ``shard`` or ``slot`` left out.
    """
    if keep is None:
        keep = {c: F.col(c) for c in docs.columns if c not in (text_col, "shard", "slot")}
    row = F.struct(*[value.alias(name) for name, value in keep.items()])
    rows = docs.select(row.alias("_row"), *equal_text_link(F.coalesce(F.col(text_col), F.lit(""))))
    rows = staged(rows.withColumn("_by", F.xxhash64("_row", *LINK)), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]

    groups = rows.groupBy(*LINK).agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
    groups = staged(groups, "shard-groups")
    alone = rows.join(groups, LINK, "left_anti")
    linked = staged(rows.join(groups, LINK).withColumn(
        "shard", F.pmod("_by", F.lit(shards)).cast("int")), "shard-start")
    for _ in range(rounds):
        moved = _propagated(linked, quotas)
        if moved is None:
            break
        linked = moved
    return _filled(linked, alone, quotas).select("_row.*", "shard", "slot")


def _per_shard(values: list[int], shard: str) -> Column:
    """The value of the row's shard, from a list with one value a shard."""
    return F.element_at(F.lit(values).cast("array<long>"), F.col(shard) + 1)


def _loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(shard, 0) for shard in range(shards)]


def _propagated(linked: DataFrame, quotas: list[int]) -> DataFrame | None:
    """Linked rows after one round of moves; None if nobody moves."""
    room = [max(quota + quota // PASSING + 1 - load, 0) for quota, load in zip(quotas, _loads(linked, len(quotas)))]
    least = max(quotas[0] // 64, 1)
    tally = linked.groupBy(*LINK, "shard").agg(F.count(F.lit(1)).alias("_here"), F.first("_members").alias("_members"))
    # Neighbours are drawn to where most of them are, of equal shards to the one that a hash
    # of the group prefers. A full shard draws nobody, but those inside count it.
    draw = F.struct("_here", F.xxhash64(*LINK, "shard").alias("_order"), F.col("shard").alias("_target"))
    draws = tally.groupBy(*LINK).agg(
        F.max(F.when(_per_shard(room, "shard") >= least, draw)).alias("_open"),
        F.first("_members").alias("_members")).where("_open is not null and _open._here < _members")
    draws = staged(draws.select(*LINK, "_open"), "shard-draws")
    here = tally.select(*LINK, "shard", "_here")
    wishes = linked.join(draws, LINK, "left").join(staged(here, "shard-tally"), [*LINK, "shard"])
    own = F.struct("_here", F.xxhash64(*LINK, "shard").alias("_order"), F.col("shard").alias("_target"))
    large = F.col("_members") > max(quotas[0] // 1024, 1)
    wishes = wishes.select(
        *linked.columns, F.when(F.col("_open") > own, F.col("_open._target")).alias("_target"),
        F.pmod(F.when(large, F.hash("_by")).otherwise(F.xxhash64(*LINK)), F.lit(PORTIONS)).alias("_portion"))
    wishes = staged(wishes, "shard-wishes")
    by_portion = wishes.where("_target is not null").groupBy("_target", "_portion").agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy("_target").orderBy("_portion"))
    admitted = {r["_target"]: r["last"] for r in by_portion.withColumn("_so_far", so_far).where(
        F.col("_so_far") <= _per_shard(room, "_target")).groupBy("_target").agg(F.max("_portion").alias("last")).collect()}
    if not admitted:
        return None
    last = [admitted.get(shard, -1) for shard in range(len(quotas))]
    moves = F.col("_target").isNotNull() & (F.col("_portion") <= _per_shard(last, "_target"))
    return wishes.withColumn("shard", F.when(moves, F.col("_target")).otherwise(F.col("shard"))).select(*linked.columns)


def _filled(linked: DataFrame, alone: DataFrame, quotas: list[int]) -> DataFrame:
    """All rows with shard and slot: linked ones up to each quota, then the others in the free places."""
    loads = _loads(linked, len(quotas))
    before = [0, *accumulate(loads)][:-1]
    placed = dense_ordinal(linked, ["shard", *LINK, "_by"], "slot", start=-1).withColumn(
        "slot", F.col("slot") - _per_shard(before, "shard"))
    columns = ["_row", *LINK, "shard", "slot"]
    stay = F.col("slot") < _per_shard(quotas, "shard")
    free = [max(quota - load, 0) for quota, load in zip(quotas, loads)]
    ends = list(accumulate(free))
    waiting = placed.where(~stay).select("_row", *LINK, "_by").unionByName(alone.select("_row", *LINK, "_by"))
    place = dense_ordinal(waiting, [*LINK, "_by"], "_place", start=-1)
    shard = F.size(F.filter(F.lit(ends).cast("array<long>"), lambda end: end <= F.col("_place")))
    seated = place.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("_place") - _per_shard([end - n for end, n in zip(ends, free)], "shard")
        + _per_shard([min(quota, load) for quota, load in zip(quotas, loads)], "shard"))
    return placed.where(stay).select(*columns).unionByName(seated.select(*columns))
