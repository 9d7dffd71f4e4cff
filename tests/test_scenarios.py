"""Multi-batch behaviour: revisions, replays, stray files, stable ids, quality faults.

Every page, report and name here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.pages_util import drug, page, pages_df, report
from vigilant.plans import analytics, quality
from vigilant.plans.audit import page_manifest
from vigilant.plans.load import run_full_load
from vigilant.plans.star import ACCUMULATE, REPLACE, named_drugs, star_from_pages
from vigilant.session import new_work_dir
from vigilant.sources import warehouse as W
from vigilant.sources.pages import parse_pages
from vigilant.streaming.warehouse import StreamingWarehouse


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _sw(spark):
    return StreamingWarehouse(spark, new_work_dir(spark, "scenario"))


def test_example_page(spark):
    rows = [page("2024-03-05_0.json", [
        report("101", serious="1", seriousnesshospitalization="1", receivedate="20240228",
               patientonsetage="64", patientonsetageunit="801", patientsex="2",
               drugs=[drug("ADVIL 200MG", "IBUPROFEN", "1", drugstartdate="202401",
                           drugstructuredosagenumb="200", drugstructuredosageunit="003"),
                      drug("Zorvex XR", None, "2")],
               reactions=[{"reactionmeddrapt": "Nausea", "reactionoutcome": "1"},
                          {"reactionmeddrapt": "NAUSEA", "reactionoutcome": "3"}]),
        report("102", serious="2")])]
    wh = W.Warehouse(spark, new_work_dir(spark, "example"))
    run_full_load(pages_df(spark, rows), wh)
    gold = W.gold_from_warehouse(wh)
    assert _rows(gold.dim, "id", "medicinal_product", "active_substance") == \
        [(1, "advil", "ibuprofen"), (2, "zorvex", "unknown")]
    assert _rows(gold.drugs, "event_id", "drug_id", "drug_role", "drug_start_date", "dosage", "dosage_unit") == \
        [(101, 1, "suspect", dt.date(2024, 1, 1), 200.0, "mg"), (101, 2, "concomitant", None, None, None)]
    assert _rows(gold.reactions, "event_id", "reaction_name", "reaction_outcome") == \
        [(101, "nausea", "not recovered")]
    events = {r["id"]: r for r in gold.events.collect()}
    assert events[101]["seriousness_hospitalization"] and events[101]["patient_sex"] == "female"
    assert events[102]["patient_sex"] == "unknown" and not events[102]["serious"]
    assert _rows(analytics.top_substances(gold), "active_substance", "total_reports", "serious_pct") == \
        [("ibuprofen", 1, 100.0), ("unknown", 1, 100.0)]
    assert _rows(analytics.co_reported_pairs(gold), "drug_a", "drug_b", "co_reported_events") == \
        [("ibuprofen", "unknown", 1)]
    assert _rows(analytics.monthly_report_volume(gold.events), "month", "report_count") == \
        [(dt.date(2024, 3, 1), 2)]
    assert wh.read(W.LOAD_SUMMARY).first()["missing_id_reports"] == 0


def test_stray_files_give_no_rows(spark):
    rows = [page("last_processed.json", [], raw='{"date": "2024-01-01"}'),
            page("2024-01-02_0.json", [], raw='{"meta": {}, "results": [{"safetyreportid": "1"'),
            page("2024-01-03_0.json", []),
            page("2024-01-04_0.json.tmp", [report("9")])]
    parsed = parse_pages(pages_df(spark, rows))
    assert _rows(parsed, "source_file", "status") == [
        ("2024-01-02_0.json", "corrupt"), ("2024-01-03_0.json", "empty"),
        ("2024-01-04_0.json.tmp", "not_a_page"), ("last_processed.json", "not_a_page")]
    assert star_from_pages(pages_df(spark, rows)).fact_event.count() == 0


def test_missing_field_in_whole_batch_reads_false(spark):
    rows = [page("2024-01-02_0.json", [report("1", serious=1), report("2")])]
    events = {r["id"]: r for r in star_from_pages(pages_df(spark, rows)).fact_event.collect()}
    assert events[1]["serious"] and not events[1]["seriousness_death"]
    assert not events[2]["serious"]


def test_page_order_is_numeric(spark):
    rows = [page("2024-01-02_10.json", []), page("2024-01-02_2.json", []), page("2024-01-01_0.bak", [])]
    order = page_manifest(pages_df(spark, rows)).orderBy("ordinal").collect()
    assert [r["source_file"] for r in order] == ["2024-01-01_0.bak", "2024-01-02_2.json", "2024-01-02_10.json"]


def _revision_pages():
    v1 = report("7", day="20240101", drugs=[drug("ALPHA", "A"), drug("BETA", "B")],
                reactions=[{"reactionmeddrapt": "Rash", "reactionoutcome": "3"}])
    v2 = report("7", day="20240201", drugs=[drug("ALPHA", "A")],
                reactions=[{"reactionmeddrapt": "Rash", "reactionoutcome": "1"}])
    return [page("2024-01-01_0.json", [v1]), page("2024-02-01_0.json", [v2])]


@pytest.mark.parametrize("mode,products,outcome", [
    (REPLACE, ["alpha"], "recovered"),
    (ACCUMULATE, ["alpha", "beta"], "not recovered"),
])
def test_revision_modes(spark, mode, products, outcome):
    star = star_from_pages(pages_df(spark, _revision_pages()), mode)
    assert sorted(r["medicinal_product"] for r in star.drug_entries.collect()) == products
    assert [r["reaction_outcome"] for r in star.reactions.collect()] == [outcome]
    assert [r["transmission_date"] for r in star.fact_event.collect()] == [dt.date(2024, 2, 1)]


def test_emptied_children_leave_none(spark):
    rows = [page("2024-01-01_0.json", [report("7", reactions=[{"reactionmeddrapt": "Rash"}])]),
            page("2024-01-02_0.json", [report("7", reactions=[])])]
    assert star_from_pages(pages_df(spark, rows)).reactions.count() == 0


def test_duplicate_in_one_batch_later_page_wins(spark):
    rows = [page("2024-01-05_1.json", [report("7", day="20240105", patientsex="1")]),
            page("2024-01-05_0.json", [report("7", day="20240105", patientsex="2")])]
    events = star_from_pages(pages_df(spark, rows)).fact_event.collect()
    assert [(r["id"], r["patient_sex"]) for r in events] == [(7, "male")]


def test_stream_backfill_replay_and_stable_ids(spark):
    sw = _sw(spark)
    newer = page("2024-02-01_0.json", [report("7", day="20240201", drugs=[drug("M", "S"), drug("Z", "S")])])
    older = page("2024-01-01_0.json", [report("7", day="20240101", drugs=[drug("A", "S")])])
    other = page("2024-02-02_0.json", [report("8", day="20240202", drugs=[drug("A", "S"), drug("M", "S")])])
    sw.process_batch(pages_df(spark, [newer]), 0)
    sw.process_batch(pages_df(spark, [older, other]), 1)
    sw.process_batch(pages_df(spark, [newer, older, other]), 2)
    assert _rows(sw.fact_event(), "id", "transmission_date") == \
        [(7, dt.date(2024, 2, 1)), (8, dt.date(2024, 2, 2))]
    assert _rows(sw.dim_drug_ingredient(), "medicinal_product", "id") == [("a", 3), ("m", 1), ("z", 2)]
    named = named_drugs(sw.fact_event_drug(), sw.dim_drug_ingredient())
    assert _rows(named, "event_id", "medicinal_product") == [(7, "m"), (7, "z"), (8, "a"), (8, "m")]
    assert _rows(sw.monthly_report_volume(), "month", "report_count") == [(dt.date(2024, 2, 1), 2)]


def test_rerun_of_a_batch_gives_the_same_tables(spark):
    sw = _sw(spark)
    rows = _revision_pages()
    sw.process_batch(pages_df(spark, rows[:1]), 0)
    sw.process_batch(pages_df(spark, rows[1:]), 1)
    before = _rows(sw.fact_event_drug(), "event_id", "drug_id")
    sw.process_batch(pages_df(spark, rows[1:]), 1)
    assert _rows(sw.fact_event_drug(), "event_id", "drug_id") == before
    assert sw.committed_batches() == [0, 1]


def test_shared_substance_pairs(spark):
    rows = [page("2024-01-01_0.json", [report("5", serious="1",
                                              drugs=[drug("BRAND ONE", "A"), drug("BRAND TWO", "A")])])]
    star = star_from_pages(pages_df(spark, rows))
    from vigilant.plans.star import key_drugs
    dim = star.dimension(0)
    gold = W.GoldTables(star.fact_event, key_drugs(star.drug_entries, dim), star.reactions, dim)
    assert _rows(analytics.co_reported_pairs(gold), "drug_a", "drug_b", "co_reported_events") == [("a", "a", 1)]
    assert analytics.co_reported_pairs_canonical(gold).count() == 0


def test_planted_quality_faults(spark):
    events = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), True), (1, dt.date(2024, 1, 2), False), (2, None, False)],
        "id long, transmission_date date, serious boolean")
    dim = spark.createDataFrame([(10, "p", "s")], "id long, medicinal_product string, active_substance string")
    drugs = spark.createDataFrame([(1, 10, "suspect"), (3, 10, "other"), (2, 11, "unknown")],
                                  "event_id long, drug_id long, drug_role string")
    reactions = spark.createDataFrame([(1, "rash"), (9, None)], "event_id long, reaction_name string")
    report_rows = quality.quality_report(W.GoldTables(events, drugs, reactions, dim)).collect()
    got = {(r["table_name"], r["column_name"], r["check_name"]): (r["failures"], r["status"])
           for r in report_rows}
    assert len(got) == 16
    assert got[("fact_event", "id", "unique")] == (1, "fail")
    assert got[("fact_event", "transmission_date", "not_null")] == (1, "fail")
    assert got[("fact_event_drug", "event_id", "relationships")] == (1, "fail")
    assert got[("fact_event_drug", "drug_id", "relationships")] == (1, "fail")
    assert got[("fact_event_drug", "drug_role", "accepted_values")] == (1, "warn")
    assert got[("fact_event_reaction", "event_id", "relationships")] == (1, "fail")
    assert got[("fact_event_reaction", "reaction_name", "not_null")] == (1, "fail")
    assert got[("dim_drug_ingredient", "id", "unique")] == (0, "pass")
