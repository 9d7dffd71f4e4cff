"""Likely duplicate reports, interactions, and variants of product names, against brute force. All rows are made up."""

from __future__ import annotations

import random
from itertools import combinations

from vigilant.operators.components import connected_components
from vigilant.plans.duplicates import duplicate_report_pairs
from vigilant.plans.interactions import drug_interaction_signals
from vigilant.plans.products import canonical_products, variant_links
from vigilant.session import cut_lineage
from vigilant.sources.warehouse import GoldTables

DIM = "id int, medicinal_product string, active_substance string"
DRUGS = "event_id int, drug_id int"
REACTIONS = "event_id int, reaction_name string"
EVENTS = "id int, serious boolean, patient_sex string, patient_onset_age float, patient_onset_age_unit string"


def groups_of(nodes, linked) -> dict:
    """The smallest member of every node's component."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3), (3, None), (500, 500)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + links[:5]
    real = [(a, b) for a, b in links if None not in (a, b) and a != b]
    want = groups_of({n for link in real for n in link}, real)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found.keys() == want.keys()
    assert len({(found[n], want[n]) for n in want}) == len(set(want.values())) == len(set(found.values()))
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_canonical_products_equal_all_pairs(spark):
    rng = random.Random(9)
    names = {"unknown", "unknowm", "ab", "ba", "é", "ab-forte", "ab forte x", "", " a", "b" * 300, "b" * 301}
    names |= {"".join(rng.choices("abc -", k=rng.randint(1, 6))) for _ in range(120)}
    dim = [(i, name, rng.choice(("s", "s", "s", "t", "unknown"))) for i, name in enumerate(sorted(names) + ["ab", "ab"])]
    drugs = [(rng.choice((None, *range(20))), rng.randrange(-3, len(dim))) for _ in range(400)]
    known = [d for d in dim if "unknown" not in d[1:]]
    alike = lambda a, b: one_apart(a, b) or a.startswith((b + " ", b + "-")) or b.startswith((a + " ", a + "-"))
    root = groups_of([d[0] for d in dim], [(a[0], b[0]) for a, b in combinations(known, 2) if a[2] == b[2] and alike(a[1], b[1])])
    reports = {d[0]: len({e for e, drug in drugs if drug == d[0] and e is not None}) for d in dim}
    want = set()
    for i, name, substance in dim:
        group = [d for d in dim if root[d[0]] == root[i]]
        want.add((i, name, substance, reports[i], min(group, key=lambda d: (-reports[d[0]], d[1]))[1], len(group)))
    found = canonical_products(spark.createDataFrame(dim, DIM), spark.createDataFrame(drugs, DRUGS)).collect()
    assert len(found) == len(dim) and {tuple(r) for r in found} == want


def test_shortened_names_are_not_broadcast(spark, capsys):
    dim = cut_lineage(spark.createDataFrame([(i, f"{i} " + "b" * 300, "s") for i in range(50)], DIM))
    variant_links(dim).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def made_up_reports(spark, rng, n):
    events = [(i if i else None, rng.choice((True, True, False, None)), rng.choice("mf"), rng.choice((40.0, 40.0, 41.0, None)),
               rng.choice(("year", "year", None))) for i in range(n)]
    events += events[:10] + [(5, True, "m", 40.0, "year"), (5, False, "f", 41.0, "year")]
    dim = [(i, f"p{i}", f"s{i // 2}") for i in range(12)]
    drugs = [(rng.choice((None, *range(n + 3))), min(rng.randrange(14), rng.randrange(14))) for _ in range(3 * n)]
    reactions = [(rng.randrange(n + 3), rng.choice((None, "s0", "r1", "r1", "r2", "r3"))) for _ in range(2 * n)]
    gold = GoldTables(events=spark.createDataFrame(events, EVENTS), drugs=spark.createDataFrame(drugs + drugs[:20], DRUGS),
                      reactions=spark.createDataFrame(reactions + reactions[:20], REACTIONS), dim=spark.createDataFrame(dim, DIM))
    ids = {e[0] for e in events} - {None}
    substances = {i: {f"s{d // 2}" for e, d in drugs if e == i and d < 12} for i in ids}
    return gold, events, substances, {i: {r for e, r in reactions if e == i and r} for i in ids}


def test_duplicate_reports_equal_all_pairs(spark):
    gold, events, substances, reactions = made_up_reports(spark, random.Random(2), 150)
    items = {i: {("s", s) for s in substances[i]} | {("r", r) for r in reactions[i]} for i in substances}
    want = set()
    for a, b in combinations([e for e in events if e[0] and None not in e[2:]], 2):
        shared, union = len(items[a[0]] & items[b[0]]), len(items[a[0]] | items[b[0]])
        if a[0] != b[0] and a[2:] == b[2:] and union and 2 * shared >= union:
            want.add((min(a[0], b[0]), max(a[0], b[0]), shared, shared / union))
    found = [tuple(r) for r in duplicate_report_pairs(gold).collect()]
    assert want and len(found) == len(want) and set(found) == want
    assert duplicate_report_pairs(GoldTables(gold.events.limit(0), gold.drugs, gold.reactions, gold.dim)).count() == 0


def test_interactions_equal_all_pairs(spark):
    gold, events, substances, reactions = made_up_reports(spark, random.Random(3), 60)
    serious = {e[0] for e in events if e[0] and e[1]}
    rate = lambda ids, r: sum(r in reactions[i] for i in ids) / len(ids) if ids else None
    want = {}
    for a, b in combinations(sorted({s for i in serious for s in substances[i]}), 2):
        has_a, has_b = ({i for i in serious if s in substances[i]} for s in (a, b))
        for r in ("s0", "r1", "r2", "r3"):
            n = sum(r in reactions[i] for i in has_a & has_b)
            if n >= 3:
                both, *alone = rate(has_a & has_b, r), rate(has_a - has_b, r), rate(has_b - has_a, r)
                most = max([x for x in alone if x is not None], default=None)
                want[a, b, r] = (n, both, *alone, both / most if most else None)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in drug_interaction_signals(gold).collect()}
    assert want and found == want


def test_interactions_without_reports_of_one_substance_alone(spark):
    gold = GoldTables(
        events=spark.createDataFrame([(i, True, None, None, None) for i in range(1, 5)], EVENTS),
        drugs=spark.createDataFrame([(i, d) for i in range(1, 5) for d in (1, 2) if (i, d) != (4, 2)], DRUGS),
        reactions=spark.createDataFrame([(i, "rash") for i in range(1, 4)], REACTIONS),
        dim=spark.createDataFrame([(1, "p", "a"), (2, "q", "b")], DIM))
    assert [tuple(r) for r in drug_interaction_signals(gold).collect()] == [("a", "b", "rash", 3, 1.0, 0.0, None, None)]
