"""Gap-free numbering at scale, approximate counts, batch marks and batch-split independence."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from vigilant import jobs
from vigilant.operators.numbering import dense_ordinal
from vigilant.plans import analytics
from vigilant.plans.audit import UnknownMark, next_batch, page_manifest
from vigilant.session import new_work_dir
from vigilant.streaming.warehouse import StreamingWarehouse


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_two_level_numbering_equals_one_window(spark, partitions):
    # Made-up keys with ties on the first column and non-ASCII text.
    rows = [(f"k{i % 13}", f"v{i}é" if i % 5 else f"V{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = dense_ordinal(df, ["a", "b"], "n", start=10, partitions=partitions)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("a", "b")) + 10)
    assert rows_of_spark(got.select("a", "b", "n")) == rows_of_spark(want.select("a", "b", "n"))


def test_few_rows_are_numbered_in_few_tasks(spark):
    got = dense_ordinal(spark.range(0, 60, numPartitions=3), ["id"])
    assert [r["ordinal"] for r in got.orderBy("id").collect()] == list(range(1, 61))
    assert len(got.inputFiles()) == 1


def test_approximate_counts_are_close(spark, folder):
    gold = jobs.gold(spark, folder)
    exact = {r["active_substance"]: r for r in analytics.substance_report_counts(gold).collect()}
    approx = {r["active_substance"]: r for r in analytics.approx_substance_report_counts(gold).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[s]["total_reports"] - exact[s]["total_reports"])
                <= 0.05 * exact[s]["total_reports"] for s in exact)
    assert close >= 0.95 * len(exact)
    pairs = {(r[0], r[1]): r[2] for r in analytics.co_reported_pairs_all(gold).collect()}
    approx_pairs = {(r[0], r[1]): r[2] for r in analytics.approx_co_reported_pairs(gold).collect()}
    assert set(pairs) == set(approx_pairs)
    assert sum(abs(approx_pairs[k] - v) <= 0.05 * v for k, v in pairs.items()) >= 0.95 * len(pairs)


def test_next_batch_after_a_mark(spark, folder):
    manifest = page_manifest(jobs.pages(spark, folder)).orderBy("ordinal").collect()
    first = next_batch(page_manifest(jobs.pages(spark, folder)), None, 5).orderBy("ordinal").collect()
    assert [r["source_file"] for r in first] == [r["source_file"] for r in manifest[:5]]
    mark = manifest[4]["source_file"]
    after = next_batch(page_manifest(jobs.pages(spark, folder)), mark, 3).orderBy("ordinal").collect()
    assert [r["source_file"] for r in after] == [r["source_file"] for r in manifest[5:8]]
    with pytest.raises(UnknownMark):
        next_batch(page_manifest(jobs.pages(spark, folder)), "1999-01-01_0.json", 3)


@pytest.mark.parametrize("seed", [3, 11])
def test_any_batch_split_gives_the_one_shot_load(spark, data_root_small, seed):
    pages = jobs.pages(spark, data_root_small)
    names = sorted(r["file_name"] for r in pages.select("file_name").distinct().collect())
    random.Random(seed).shuffle(names)
    cuts = sorted(random.Random(seed + 1).sample(range(1, len(names)), 3))
    groups = [names[a:b] for a, b in zip([0, *cuts], [*cuts, len(names)])]
    sw = StreamingWarehouse(spark, new_work_dir(spark, "split"))
    for number, group in enumerate(groups):
        sw.process_batch(pages.where(F.col("file_name").isin(group)), number)
    one_shot = jobs.star_tables(spark, data_root_small)
    assert rows_of_spark(sw.fact_event()) == rows_of_spark(one_shot.events)
    assert rows_of_spark(sw.fact_event_reaction()) == rows_of_spark(one_shot.reactions)
    named = sw.fact_event_drug().join(
        sw.dim_drug_ingredient().withColumnRenamed("id", "drug_id"), "drug_id").drop("drug_id")
    want = one_shot.drugs.join(one_shot.dim.withColumnRenamed("id", "drug_id"), "drug_id").drop("drug_id")
    assert rows_of_spark(named.select(*want.columns)) == rows_of_spark(want)
