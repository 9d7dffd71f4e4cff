"""Gap-free row numbers in a global order, without a single-task window.

A window ordered over a whole table runs in one task. Instead:

1. range-partition the rows on the ordering keys and sort each partition, so
   that every partition holds a contiguous slice of the global order;
   ``monotonically_increasing_id`` then holds the partition and the row's
   position in it;
2. add to each position the number of rows in all earlier partitions (a
   running total over one row per partition, a table bounded by the
   partition count and therefore safe to broadcast).

The positions are written to the checkpoint folder before the running total is
taken, so both steps see the same range boundaries even if tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilant.session import cut_lineage

# monotonically_increasing_id keeps the position in the lower 33 bits.
POSITION_BITS = 33


def dense_ordinal(df: DataFrame, order: list[str], name: str = "ordinal", start: int = 0,
                  partitions: int | None = None) -> DataFrame:
    """Number the rows ``start + 1 .. start + n`` in ascending ``order``.

    The ordering keys must be unique per row; strings compare by code point. Without
    ``partitions``, Spark merges neighbouring small ranges, so few rows take few tasks.
    """
    ranges = df.repartitionByRange(*([partitions] if partitions else []), *order)
    local = cut_lineage(ranges.sortWithinPartitions(*order)
                        .withColumn("_order_place", F.monotonically_increasing_id()))
    part = F.shiftright("_order_place", POSITION_BITS)
    offsets = (local.groupBy(part.alias("_order_part")).agg(F.count(F.lit(1)).alias("_order_n"))
               .select("_order_part", F.sum("_order_n").over(
                   Window.orderBy("_order_part").rowsBetween(Window.unboundedPreceding, -1))
                   .alias("_order_before")))
    number = (F.lit(start + 1).cast("long") + F.coalesce(F.col("_order_before"), F.lit(0)).cast("long")
              + F.col("_order_place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))
    return (local.withColumn("_order_part", part).join(F.broadcast(offsets), "_order_part")
            .withColumn(name, number)
            .drop("_order_part", "_order_place", "_order_before"))
