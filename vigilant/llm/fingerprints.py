"""Threshold sketches of documents, in DataFrame expressions only.

A sketch keeps every hash of a text's word shingles that lies below a fixed
fraction of the hash range. As the threshold is the same for all texts, the
sketch of a union is the union of the sketches, and the share of a small text
that a very large one contains can be estimated from their sketches alone. Only
a text without any hash below the threshold, which has but a few shingles,
keeps its smallest one instead, so that no two different texts look empty.

Words are runs without ASCII white space. A text with fewer words than a
shingle is one shingle; a text without words, or NULL, has an empty sketch.
Two empty sketches are alike, an empty one and another are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import ROW_KEY, row_key, staged
from vigilant.operators.numbering import dense_ordinal

SHINGLE_WORDS = 5
# Hashes whose highest bits are zero are kept: one in 2 ** FRACTION_BITS.
FRACTION_BITS = 3


def with_sketch(docs: DataFrame, text: str, sketch: str, shingle_words: int = SHINGLE_WORDS,
                fraction_bits: int = FRACTION_BITS) -> DataFrame:
    """Add the sketch of a text column: a sorted array of distinct 64-bit hashes."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    last = F.size("_words") - shingle_words
    shingles = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(shingle_words))))).when(
        F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    below = F.filter("_hashes", lambda h: F.shiftrightunsigned(h, 64 - fraction_bits) == 0)
    least = F.filter(F.array(F.array_min("_hashes")), lambda h: h.isNotNull())
    return (docs.withColumn("_words", words).withColumn("_hashes", shingles).drop("_words")
            .withColumn("_below", below)
            .withColumn(sketch, F.when(F.size("_below") > 0, F.array_sort(F.array_distinct("_below")))
                        .otherwise(least)).drop("_hashes", "_below"))


def as_text(sketch: str) -> Column:
    """A sketch as a string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def merged(a: str, b: str) -> Column:
    """The sketch of two texts' shingles together."""
    return F.array_sort(F.array_union(a, b))


def likeness(a: str, b: str) -> Column:
    """The estimated share of common shingles among all of both texts."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: str, b: str) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def in_turn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's row key beside that of the one before it, by descending id.

    ``lend`` is the number of code points that the one before takes from this
    document: a third of its own length. The first follows the last. Rows that
    agree in id and text are one document here; NULL ids come last.
    """
    order = docs.select(F.col(id_col).alias("_id"), *row_key(id_col, text_col),
                        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("_n")).distinct()
    order = staged(dense_ordinal(order, ["_id", *ROW_KEY], "ordinal").drop("_id"), "document-order")
    before = order.select(F.col("_key1").alias("_to1"), F.col("_key2").alias("_to2"),
                          F.floor(F.col("_n") / 3).cast("int").alias("lend"),
                          F.when(F.col("ordinal") == 1, order.count()).otherwise(F.col("ordinal") - 1)
                          .alias("ordinal"))
    return staged(order.drop("_n").join(before, "ordinal").drop("ordinal"), "document-turns")


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sketches of every text, of its edited version, and of the next document, and how alike they are.

    In the edited version the last third of the code points gives way to the
    first as many (or all) of the next document by descending id.
    """
    turns = in_turn(docs, id_col, text_col)
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        *row_key(id_col, text_col))
    lent = with_sketch(keyed.join(turns, ROW_KEY), "text", "next_sketch").select(
        F.col("_to1").alias("_key1"), F.col("_to2").alias("_key2"),
        F.expr("substring(text, 1, lend)").alias("next_start"), "next_sketch")
    if keyed.count() > turns.count():  # repeated rows lend once
        lent = lent.dropDuplicates(ROW_KEY)
    joined = keyed.join(staged(lent, "next-documents"), ROW_KEY)
    n = F.length("text")
    edited = joined.select(
        "doc_id", n.alias("n_chars"), "text", "next_sketch", F.concat(
            F.substring("text", F.lit(1), (n - F.floor(n / 3)).cast("int")), "next_start").alias("edited"))
    return with_sketch(with_sketch(edited, "text", "sketch"), "edited", "edited_sketch")
