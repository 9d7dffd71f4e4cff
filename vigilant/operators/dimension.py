"""Insert-only drug dimension with gap-free surrogate ids.

New (product, substance) pairs are numbered ``max + 1, max + 2, ...`` in
ascending code-point order of the pair (see
:mod:`vigilant.operators.numbering`); existing ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilant.operators.numbering import dense_ordinal
from vigilant.schemas import DIM_COLUMNS

PAIR = ["medicinal_product", "active_substance"]


def max_id(dim: DataFrame) -> int:
    """Largest id of the dimension, 0 when it is empty (or all ids are NULL)."""
    value = dim.agg(F.max("id").alias("m")).first()["m"]
    return int(value) if value is not None else 0


def assign_ids(pairs: DataFrame, start: int = 0) -> DataFrame:
    """Number the distinct pairs of ``pairs`` after ``start`` without gaps."""
    distinct = pairs.select(*PAIR).distinct()
    return dense_ordinal(distinct, PAIR, "id", start).select(*DIM_COLUMNS)


def new_pairs(pairs: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct pairs of ``pairs`` that the dimension lacks (exact match of both names)."""
    return pairs.select(*PAIR).distinct().join(dim.select(*PAIR), PAIR, "left_anti")


def append_pairs(dim: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert-only maintenance: returns (added rows, dimension with the added rows).

    Existing ids never change; unseen pairs are numbered after the current
    maximum id.
    """
    added = assign_ids(new_pairs(pairs, dim), max_id(dim))
    return added, dim.select(*DIM_COLUMNS).unionByName(added)
