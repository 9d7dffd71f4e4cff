"""Page validity, restarts with new files, load counts and small hand-worked answers.

Every page, report and name here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tests.pages_util import drug, page, pages_df, report
from vigilant import jobs
from vigilant.plans import analytics, quality, signals
from vigilant.plans.load import run_full_load, run_merge
from vigilant.plans.star import star_from_pages
from vigilant.session import new_work_dir
from vigilant.sources import warehouse as W
from vigilant.sources.pages import parse_pages
from vigilant.streaming.loader import backfill_then_daily, drain_manifest
from vigilant.streaming.warehouse import StreamingWarehouse


def gold(spark, events=(), drugs=(), reactions=(), dim=()):
    return W.GoldTables(
        events=spark.createDataFrame(list(events), "id long, transmission_date date, serious boolean"),
        drugs=spark.createDataFrame(list(drugs), "event_id long, drug_id long, drug_role string"),
        reactions=spark.createDataFrame(list(reactions), "event_id long, reaction_name string"),
        dim=spark.createDataFrame(list(dim), "id long, medicinal_product string, active_substance string"))


def test_a_misshapen_field_leaves_the_rest_of_its_page(spark):
    good = report("1", drugs=[drug("a", "a")])
    odd = [{**report("2"), "patient": "text"}, report("3", drugs={"medicinalproduct": "b"}),
           report("4", reactions="none", drugs=[drug("c", "c")])]
    pages = pages_df(spark, [page("2024-01-01_0.json", [good, *odd])])
    assert [r["status"] for r in parse_pages(pages).collect()] == ["ok"]
    assert sorted(r["id"] for r in star_from_pages(pages).fact_event.collect()) == [1, 2, 3, 4]


def test_a_page_is_exactly_one_object(spark):
    one = json.dumps({"results": [report("1")]})
    bodies = {"one": f" \n{one}\n ", "text": one + " trailing", "two": one + one, "comma": f"{one},{one}",
              "list": f"[{one}]", "cut": one[:-4], "number": "3", "blank": " ", "none": "{}", "closed": one + "]", "more": one + "] x",
              "quotes": one.replace('"', "'"), "sealed": one + ',{"seal":"1"}]'}
    names = {f"2024-01-01_{i}.json": key for i, key in enumerate(bodies)}
    rows = parse_pages(pages_df(spark, [page(n, None, raw=bodies[k]) for n, k in names.items()])).collect()
    status = {names[r["source_file"]]: r["status"] for r in rows}
    assert status == {"one": "ok", "none": "empty"} | dict.fromkeys(
        ("text", "two", "comma", "list", "cut", "number", "blank", "closed", "more", "quotes", "sealed"), "corrupt")


def test_only_the_latest_landing_of_a_file_counts(spark):
    whole = json.dumps({"results": [report("1")]})
    at = [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)]
    rows = [page(f"2024-01-01_{i}.json", None, landed, body) for i, bodies in enumerate(
        [(whole[:-4], whole), (whole, whole[:-4]), (whole, whole)]) for landed, body in zip(at, bodies)]
    pages = pages_df(spark, rows + rows[-1:])
    loads = [W.Warehouse(spark, new_work_dir(spark, "landings")) for _ in range(2)]
    done = [run_full_load(pages, loads[0]),
            run_merge(pages, spark.createDataFrame([], "file_name string"), gold(spark), loads[1])]
    for wh, summary in zip(loads, done):
        assert (summary.loaded_files, summary.corrupt_files) == (2, 1)
        assert rows_of_spark(wh.read(W.LOAD_LEDGER)) == [("2024-01-01_0.json",), ("2024-01-01_2.json",)]
        assert [tuple(r) for r in wh.read(W.REJECTED_FILES).collect()] == [("2024-01-01_1.json", at[1])]


def _files(numbers, day="2024-03-05", landed=dt.datetime(2024, 3, 6)):
    return [page(f"{day}_{n}.json", [report(str(n))], landed=landed) for n in numbers]


def test_a_drain_continues_with_new_and_late_files(spark):
    wh = StreamingWarehouse(spark, new_work_dir(spark, "drain"))
    seen = _files([1, 2, 4])
    for more in ([], _files([5, 6, 7]), _files([3]), []):
        seen += more
        drain_manifest(pages_df(spark, seen), wh, new_work_dir(spark, "drain-staging"), size=2)
    assert sorted(r["id"] for r in wh.fact_event().collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert wh.committed_batches() == [0, 1, 2, 3, 4]
    assert wh.last_mark() == "2024-03-05_3.json"


def test_a_backfill_continues_with_later_days(spark):
    wh = StreamingWarehouse(spark, new_work_dir(spark, "backfill"))
    days = [page(f"2024-01-0{d}_0.json", [report(str(d))], landed=dt.datetime(2024, 1, d, 12)) for d in range(1, 9)]
    for upto in (4, 4, 8):
        backfill_then_daily(pages_df(spark, days[:upto]), wh, recent_days=2)
        assert sorted(r["id"] for r in wh.fact_event().collect()) == list(range(1, upto + 1))


def test_a_load_counts_its_own_files_and_each_page_once(spark):
    twice = [page("2024-01-01_0.json", [report(None), report("1"), report("99999999999")],
                  landed=dt.datetime(2024, 1, day)) for day in (2, 3)]
    wh = W.Warehouse(spark, new_work_dir(spark, "counts"))
    done = run_full_load(pages_df(spark, twice), wh)
    assert (done.loaded_files, done.missing_id_reports, done.unusable_id_reports) == (1, 1, 1)
    after = W.Warehouse(spark, new_work_dir(spark, "counts-merge"))
    merged = run_merge(pages_df(spark, twice + _files([8])), wh.read(W.LOAD_LEDGER), W.gold_from_warehouse(wh), after)
    assert merged.loaded_files == 1
    assert after.read(W.LOAD_LEDGER).count() == 2
    again = W.Warehouse(spark, new_work_dir(spark, "counts-again"))
    run_merge(pages_df(spark, twice + _files([8])), after.read(W.LOAD_LEDGER), W.gold_from_warehouse(after), again)
    assert rows_of_spark(again.read(W.FACT_EVENT)) == rows_of_spark(after.read(W.FACT_EVENT))


def test_accepted_values_count_rows(spark):
    tables = gold(spark, drugs=[(1, 1, "other"), (2, 1, "other"), (3, 1, "suspect"), (4, 1, None)])
    failures = {(r["column_name"], r["check_name"]): r["failures"] for r in quality.quality_report(tables).collect()}
    assert failures["drug_role", "accepted_values"] == 2


def test_pairs_of_one_substance_and_of_all(spark):
    dim = [(1, "p1", "x"), (2, "p2", "y"), (3, "p3", "x"), (4, "p4", "z")]
    drugs = [(10, 1), (10, 2), (10, 2), (11, 2), (11, 3), (12, 1), (12, 4), (13, 2), (13, 4), (14, 1), (14, 3)]
    events = [(i, None, i != 12) for i in (10, 11, 12, 13, 14)]
    tables = gold(spark, events=events, drugs=[(e, d, "suspect") for e, d in drugs], dim=dim)
    every = {("x", "y"): 1, ("y", "x"): 1, ("y", "z"): 1, ("x", "x"): 1}
    found = lambda df: {(r["drug_a"], r["drug_b"]): r["co_reported_events"] for r in df.collect()}
    assert found(analytics.co_reported_pairs_all(tables)) == every
    assert found(analytics.co_reported_pairs_for_substance(tables, "x")) == {
        pair: n for pair, n in every.items() if "x" in pair}


def test_the_least_unit_wins_between_equal_doses(spark):
    doses = [drug("a", "a", drugstructuredosagenumb="5", drugstructuredosageunit=unit) for unit in ("003", "002")]
    rows = star_from_pages(pages_df(spark, [page("2024-01-01_0.json", [report("1", drugs=doses)])])).drug_entries
    assert [(r["dosage"], r["dosage_unit"]) for r in rows.collect()] == [(5.0, "g")]


def test_signals_by_hand(spark):
    # 3 of 4 reports with x have the reaction, 1 of 6 others has it.
    events = [(i, None, True) for i in range(10)]
    drugs = [(i, 1 if i < 4 else 2, "suspect") for i in range(10)]
    reactions = [(i, "rash") for i in (0, 1, 2, 9)] + [(0, "rash"), (3, None), (77, "rash")]
    rows = {r["active_substance"]: r for r in signals.substance_reaction_signals(gold(
        spark, events, drugs, reactions, [(1, "p", "x"), (2, "q", "y")])).collect()}
    x = rows["x"]
    assert (x["reports"], x["substance_reports"], x["reaction_reports"]) == (3, 4, 4)
    assert abs(x["prr"] - (3 / 4) / (1 / 6)) < 1e-12
    assert abs(x["chi_square"] - 10 * (3 * 10 - 16) ** 2 / (4 * 4 * 6 * 6)) < 1e-12
    assert not x["signal"] and not rows["y"]["signal"]


def test_approximate_monthly_reports_are_close(spark, folder):
    exact = {r[0]: r[1] for r in jobs.gold(spark, folder).events.groupBy(
        F.trunc("transmission_date", "month")).agg(F.countDistinct("id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_monthly_distinct_reports(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[month] - n) <= max(1, 0.06 * n) for month, n in exact.items())
