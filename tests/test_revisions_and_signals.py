"""Changes between versions of a report, and signals that a load brings. All reports are made up."""

from __future__ import annotations

from tests.conftest import rows_of_spark
from tests.pages_util import drug, page, pages_df, report
from vigilant import jobs
from vigilant.operators.staging import report_copies
from vigilant.operators.winners import with_report_id
from vigilant.plans import signals
from vigilant.plans.revisions import revision_changes
from vigilant.sources import warehouse as W
from vigilant.sources.pages import parse_pages


def reaction(term, outcome="1"):
    return {"reactionmeddrapt": term, "reactionoutcome": outcome}


def test_three_versions_of_a_report(spark):
    first = report("7", serious="2", drugs=[drug("B"), drug("a 5 mg"), drug("b")],
                   reactions=[reaction("Rash", "3"), reaction("rash", "1"), reaction("pain"), reaction(None)])
    second = report("007", serious="1", drugs=[drug("b"), drug("c")],
                    reactions=[reaction("rash", "2"), reaction("Pain."), reaction("cough")], patientsex="1")
    pages = pages_df(spark, [page("2024-01-02_0.json", [second, report(None), second]),
                             page("2024-01-01_9.json", [first, report("8")]), page("2024-01-03_0.json", [report("7")])])
    found = revision_changes(with_report_id(report_copies(parse_pages(pages)))).orderBy("to_file", "to_position").collect()
    assert [tuple(r) for r in found] == [
        (7, "2024-01-01_9.json", 0, "2024-01-02_0.json", 0, ["patientsex", "serious"], ["a"], ["c"], [], ["cough"], ["rash"]),
        (7, "2024-01-02_0.json", 0, "2024-01-02_0.json", 2, [], [], [], [], [], []),
        (7, "2024-01-02_0.json", 2, "2024-01-03_0.json", 0, ["patientsex", "serious"], ["b", "c"], [],
         ["cough", "pain", "rash"], [], [])]


def test_new_signals_equal_two_full_counts(spark, data_root_small):
    wh = jobs.merge(spark, data_root_small)
    was, now = (signals.substance_reaction_signals(g) for g in (
        jobs.gold(spark, data_root_small), W.gold_from_warehouse(wh)))
    before = {(r[0], r[1]): (r["reports"], r["signal"]) for r in was.collect()}
    want = sorted((r[0], r[1], before.get((r[0], r[1]), (0,))[0], r["reports"]) for r in now.where("signal").collect()
                  if not before.get((r[0], r[1]), (0, False))[1])
    found = jobs.new_safety_signals(spark, data_root_small)
    assert want and rows_of_spark(found.select("active_substance", "reaction_name", "reports_before", "reports")) == want


def test_large_counts_do_not_overflow(spark):
    one = lambda n, *names: spark.createDataFrame([(*names, n)], ", ".join(
        f"{c} string" for c in (["active_substance"] if names == ("x",) else ["reaction_name"] if names == ("y",)
                                else ["active_substance", "reaction_name"])) + ", n long")
    counted = signals.Tallies(2 * 10 ** 9, one(10 ** 8, "x"), one(10 ** 8, "y"), one(9 * 10 ** 7, "x", "y"))
    row = signals.signals(counted).first()
    assert row["signal"] and row["chi_square"] > 1e9
