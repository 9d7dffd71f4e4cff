"""All stages of the corpus pipeline in a row, on the small odd corpus."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from vigilant.session import new_work_dir


def test_stages_run_in_a_row(spark, docs, rows):
    folder = new_work_dir(spark, "corpus")
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs.select(*columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], 0, 0) for r in rows if r[0] is not None][:20], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    kept = docs.select(*columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
    texts = {hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows}
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and {r["decoded_sha256"] for r in found} <= texts
    assert all(4 * r["n_tokens"] == len(r["ids"]) for r in found)
