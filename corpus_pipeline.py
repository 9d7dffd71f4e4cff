"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of the input tables, and returns a
DataFrame. All but the last return rows of ``documents`` with its columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilant.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from vigilant.llm.common import staged
from vigilant.llm.jobs import VOCABULARY, fold
from vigilant.sources.warehouse import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity, by the labels outside fold 0."""
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id")) != 0)
    model = toxicity.fit(docs, labels)
    return toxicity.scored(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints at most two bits apart."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids in place of the texts, and the digest of the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = byte_bpe.encoded(docs, ranks, decoded_col="_decoded")
    return (ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
            .withColumn("decoded_sha256", F.sha2("_decoded", 256)).drop("_decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
