"""Batches merged together against batches merged one by one. Every page and report is made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import threading

from tests.conftest import rows_of_spark
from tests.pages_util import drug, page, pages_df, report
from vigilant.operators.winners import winning_copies
from vigilant.plans.star import drug_entries
from vigilant.session import new_work_dir
from vigilant.streaming import warehouse
from vigilant.streaming.loader import backfill_then_daily, drain_manifest, load_in_landing_order
from vigilant.streaming.warehouse import StreamingWarehouse


def made_up_pages(rng, n):
    """Pages with revisions of few reports, in landing orders that differ from their days; one is corrupt."""
    pages = []
    for i in range(n):
        reports = [report(str(rng.randrange(12)), day=f"2024{rng.randrange(1, 4):02d}01",
                          drugs=[drug(rng.choice("ABCDEFGH"), rng.choice("XYZ")) for _ in range(rng.randrange(3))],
                          reactions=[{"reactionmeddrapt": rng.choice("rst")}]) for _ in range(3)]
        landed = dt.datetime(2024, 5, rng.randrange(1, 20), i)
        pages.append(page(f"2024-04-{i + 1:02d}_0.json", reports + [report(None)], landed=landed))
    return pages + [page("2024-04-03_1.json", None, dt.datetime(2024, 5, 3), '{"results": [')]


def everything(wh):
    return [rows_of_spark(rows) for rows in (
        wh.fact_event("batch_id"), wh.fact_event_drug(), wh.fact_event_reaction(), wh.dim_drug_ingredient(),
        wh.monthly_report_volume(), wh.load_summary(), wh.rejected_files())] + [wh.committed_batches(), wh.last_mark()]


def test_batches_of_one_run_equal_batches_one_by_one(spark):
    pages = made_up_pages(random.Random(5), 11)
    runs = []
    for batches_per_run in (2, 100):
        wh = StreamingWarehouse(spark, new_work_dir(spark, "runs"))
        for landed in (pages[:1:-2], pages):  # the second drain brings late files, too
            drain_manifest(pages_df(spark, landed), wh, new_work_dir(spark, "staging"), 2, batches_per_run)
        runs.append(everything(wh))
    assert runs[0] == runs[1]
    assert len(runs[0][-2]) == 7 and runs[0][0]


def test_jobs_do_not_grow_with_the_batches(spark):
    pages = pages_df(spark, made_up_pages(random.Random(6), 24))
    wh = StreamingWarehouse(spark, new_work_dir(spark, "jobs"))
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    drain_manifest(pages, wh, new_work_dir(spark, "staging"), 1)
    assert len(wh.committed_batches()) == 25
    assert 0 < jobs() - before < 100


def test_drug_names_are_cleaned_once_a_run(spark, monkeypatch):
    calls = []

    def counted(reports, within=()):
        rows = drug_entries(reports, within)
        seen = spark.sparkContext.accumulator(0)
        calls.append(seen)

        def through(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return rows.mapInArrow(through, rows.schema)

    monkeypatch.setattr(warehouse, "drug_entries", counted)
    wh = StreamingWarehouse(spark, new_work_dir(spark, "once"))
    wh.process_batch(pages_df(spark, [page("2024-01-01_0.json", [report("1", drugs=[drug("A", "X"), drug("B", "Y")])])]), 0)
    assert wh.fact_event_drug().count() == 2
    assert [seen.value for seen in calls] == [2]


def test_copies_are_compared_without_their_drugs(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(warehouse, "winning_copies",
                        lambda copies, within: compared.append(copies.columns) or winning_copies(copies, within))
    wh = StreamingWarehouse(spark, new_work_dir(spark, "narrow"))
    # Made up: two files agree in name and landing time, and only one of them has report 2.
    twins = [page("2024-01-01_0.json", [report("1", drugs=[drug("A", "X")])]),
             page("2024-01-01_0.json", [report("1", drugs=[drug("A", "X")]), report("2", drugs=[drug("B", "Y")])])]
    wh.process_batch(pages_df(spark, twins), 0)
    assert sorted(r["event_id"] for r in wh.fact_event_drug().collect()) == [1, 2]
    assert compared and not {"drugs", "reactions"} & set(compared[0])


def test_landing_order_and_days_deal_the_batches(spark):
    pages = [page(f"2024-01-0{9 - d}_0.json", [report(str(d), drugs=[drug(f"P{9 - d}", "S")])], dt.datetime(2024, 1, d))
             for d in range(1, 6)]
    streamed, daily = (StreamingWarehouse(spark, new_work_dir(spark, "order")) for _ in range(2))
    for _ in range(2):  # loading every file again changes nothing
        load_in_landing_order(pages_df(spark, pages), streamed, 2)
        backfill_then_daily(pages_df(spark, pages), daily, 2)
    batches = lambda wh: {r["id"]: r["batch_id"] for r in wh.fact_event("batch_id").collect()}
    assert batches(streamed) == {1: 0, 2: 0, 3: 1, 4: 1, 5: 2}
    assert batches(daily) == {1: 0, 2: 0, 3: 0, 4: 1, 5: 2}
    assert [r["id"] for r in streamed.dim_drug_ingredient().orderBy("medicinal_product").collect()] == [5, 3, 4, 1, 2]


def test_reactions_are_written_while_the_dimension_is(spark, monkeypatch):
    written, waited = threading.Event(), []
    write, number = StreamingWarehouse._write, StreamingWarehouse._write_dimension

    def _write(self, rows, log, run):
        write(self, rows, log, run)
        if log == warehouse.REACTIONS:
            written.set()

    monkeypatch.setattr(StreamingWarehouse, "_write", _write)
    monkeypatch.setattr(StreamingWarehouse, "_write_dimension",
                        lambda *args: waited.append(written.wait(30)) or number(*args))
    wh = StreamingWarehouse(spark, new_work_dir(spark, "together"))
    wh.process_batch(pages_df(spark, [page("2024-01-01_0.json", [report("1", drugs=[drug("A", "X")])])]), 0)
    assert waited == [True] and wh.fact_event_drug().count() == 1
