"""Corpus jobs over the tables of one folder, each a function of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.llm import (byte_bpe, exact_dedup, fingerprints, html_text, language_score, license_scan,
                          mixing, passages, sharding, simhash, toxicity, vector_codes)
from vigilant.sources.warehouse import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of every group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group it is linked to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix_plan(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every text's token ids, and of the bytes that they decode to."""
    ranks = byte_bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = byte_bpe.encoded(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    packed = ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_bpe.decoded(packed, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    places = license_scan.license_places(read_table(spark, folder, "documents"))
    return license_scan.license_summary(places)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold 0."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id")) != 0)
    return toxicity.scored(docs, toxicity.fit(docs, labels)).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extracted(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every text and of an edited version, and how alike they are."""
    sketched = fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))
    return sketched.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), fingerprints.as_text("sketch").alias("fingerprint"),
        fingerprints.as_text("edited_sketch").alias("edited_fingerprint"),
        fingerprints.likeness("sketch", "edited_sketch").alias("near_edited"),
        fingerprints.likeness("sketch", "next_sketch").alias("near_next"))


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    kept = passages.without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every text, by models that learn from all folds but 1."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = language_score.fit(docs.where(fold(F.col("doc_id")) != 1))
    return language_score.scored(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every usable vector, its error, and the error of its label."""
    codes, books = vector_codes.compressed(read_table(spark, folder, "embeddings"))
    return codes.select("vec_id", "code", "error", F.col("group_error").alias("label_error"),
                        F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, with equal texts side by side."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = sharding.sharded(read_table(spark, folder, "documents"), shards=24, keep={
        "doc_id": F.col("doc_id"), "size": F.octet_length(text).cast("long") + 8,
        "text_crc32": F.crc32(text.cast("binary"))})
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
