"""Communities, reach, name matches, passed-on money and unusual amounts against brute force, on rows made up for the tests."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from transfergraph import jobs
from transfergraph.functions.fingerprint import party_id
from transfergraph.functions.names import fold_text
from transfergraph.operators.communities import _requests, party_communities
from transfergraph.operators.cores import dense_cores
from transfergraph.operators.name_matches import match_name_only_parties, similar_names
from transfergraph.operators.passed_on import pass_through_transfers, unusual_amounts
from transfergraph.operators.reach import party_reach
from transfergraph.operators.round_trips import round_trips
from transfergraph.session import Scratch

EDGES = "sourceid bigint, targetid bigint, weight double, resource string, resourceid bigint"


def graph(spark, pairs):
    return spark.createDataFrame([(a, b, 1.0) for a, b in pairs], "sourceid bigint, targetid bigint, weight double")


def test_planted_communities_are_found(spark):
    rng = random.Random(1)
    groups = [list(range(100 * g, 100 * g + 8)) for g in range(1, 9)]
    pairs = [(a, b) for g in groups for a in g for b in g if a < b and rng.random() < 0.8]
    pairs += [(groups[i][0], groups[(i + 1) % 8][3]) for i in range(8)]
    # a house account that everybody pays once, a loner, and a pair apart
    pairs += [(v, 1) for g in groups for v in g[:2]] + [(9000, 9000), (9001, 9002), (9002, 9001)]
    rng.shuffle(pairs)
    first = {r["vertexid"]: r for r in party_communities(graph(spark, pairs)).collect()}
    assert first.keys() == {v for p in pairs for v in p}
    for g in groups:
        assert len({first[v]["communityid"] for v in g}) == 1
    assert len({first[g[0]]["communityid"] for g in groups}) == 8
    assert first[9000]["members"] == 1 and first[9001]["communityid"] == first[9002]["communityid"] == 9001
    again = party_communities(graph(spark, pairs[::-1]).repartition(5)).collect()
    assert {r["vertexid"]: r for r in again} == first
    small = party_communities(graph(spark, pairs), max_members=5, rounds=(4,)).collect()
    assert max(r["members"] for r in small) <= 5
    assert party_communities(graph(spark, [])).count() == 0


def test_links_are_shuffled_once_in_a_round_of_communities(spark):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before, partitions = spark.conf.get(broadcast), int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = spark.createDataFrame([(1, 2, 3), (2, 1, 3)], "node bigint, other bigint, weight bigint").repartition(partitions, "other").persist()
    links.count()  # a cached table tells how it is dealt out once it is filled
    columns = ("node", "community", "degree", "size", "community_degree", "community_size")
    state = spark.createDataFrame([(v, v, 3, 1, 3, 1) for v in (1, 2)], ", ".join(f"{c} bigint" for c in columns))
    spark.conf.set(broadcast, "-1")
    try:
        plan = _requests(links, state, 3, 2, 0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
        links.unpersist()
    # communities to the links, links to the nodes that ask, and those nodes
    assert sum("Exchange hashpartitioning" in line and "REPARTITION" not in line for line in plan.splitlines()) == 3


def test_reach_counts_other_parties(spark):
    rng = random.Random(2)
    example = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 7), (7, 7), (1, 2)]
    got = {r["vertexid"]: r["reach"] for r in party_reach(graph(spark, example)).collect()}
    assert got == {1: 4, 2: 5, 3: 6, 4: 3, 5: 2, 6: 1, 7: 0}
    pairs = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(7000)]
    after = defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
    near = 0
    rows = party_reach(graph(spark, pairs)).collect()
    for row in rows:
        seen, edge = {row["vertexid"]}, {row["vertexid"]}
        for _ in range(4):
            edge = {b for a in edge for b in after[a]} - seen
            seen |= edge
        error = abs(row["reach"] - (len(seen) - 1))
        near += error <= max(1, 0.05 * len(seen))
        assert error <= max(3, 0.3 * len(seen))
    assert near >= 0.95 * len(rows)


def plain_cores(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    core, k, left = {}, 0, set(near)
    while left:
        weak = {v for v in left if len(near[v] & left) <= k}
        core |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    def group(v):
        seen = edge = {v}
        while edge:
            edge = {b for a in edge for b in near[a] if core[b] >= core[v]} - seen
            seen = seen | edge
        return min(seen)
    return {(v, core[v], group(v)) for v in near}


def test_dense_cores_equal_brute_force(spark):
    rng = random.Random(6)
    example = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (6, 7), (7, 5), (8, 8)]
    assert {tuple(r) for r in dense_cores(graph(spark, example)).collect()} == {
        (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 1), (5, 2, 5), (6, 2, 5), (7, 2, 5), (8, 0, 8)
    }
    pairs = [(-rng.randrange(60), -rng.randrange(60)) for _ in range(110)] + [(a, b) for a in range(100, 107) for b in range(100, 107)] + [(100, -5), (1, 1)]
    assert {tuple(r) for r in dense_cores(graph(spark, pairs)).collect()} == plain_cores(pairs)


def test_cores_of_a_long_loose_chain_take_few_steps(spark, monkeypatch):
    written = []
    save = Scratch.save
    monkeypatch.setattr(Scratch, "save", lambda self, df, **metrics: written.append(1) or save(self, df, **metrics))
    pairs = [(0, 1), (1, 2), (2, 0)] + [(i, i + 1) for i in range(2, 400)]
    rows = {tuple(r) for r in dense_cores(graph(spark, pairs)).collect()}
    assert rows == {(i, 2, 0) for i in range(3)} | {(i, 1, 0) for i in range(3, 401)}
    assert len(written) < 150


def test_round_trips_equal_brute_force(spark):
    rng, start = random.Random(7), datetime(2026, 1, 1)
    rows = [(rng.randrange(1, 9), rng.randrange(1, 9), 1.0, "x", i, start + timedelta(days=rng.randrange(45))) for i in range(110)]
    rows += [(1, 2, 1.0, "x", 900, None)] + [(50, 51 + i, 1.0, "x", 1000 + i, start) for i in range(30)]
    usable = sorted((r for r in rows if r[0] != r[1] and r[5]), key=lambda r: r[5])
    want = []

    def follow(way):
        for e in usable:
            if e[0] == way[-1][1] and e[5] > way[-1][5] and e[5] - way[0][5] <= timedelta(days=30):
                if e[1] == way[0][0]:
                    want.append((tuple(x[4] for x in [*way, e]), e[1], way[0][5], e[5]))
                elif len(way) < 4 and e[1] not in {x[0] for x in way} | {x[1] for x in way}:
                    follow([*way, e])

    for e in usable:
        follow([e])
    got = [(tuple(r[0]), *tuple(r)[1:]) for r in round_trips(spark.createDataFrame(rows, f"{EDGES}, transfertime timestamp")).collect()]
    assert len(want) > 100 and sorted(got) == sorted(want)


def slips(a, b):
    """0, 1 or 2 for more."""
    if a == b:
        return 0
    one = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in set(b)}
    one |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in set(b)}
    one |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return 1 if b in one else 2


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("AB ", k=rng.randint(1, 7))) for _ in range(150)} | {"ÇA", "\U0001f600A", "A\U0001f600", "X" * 600, "X" * 599 + "Y"}
    frame = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    got = similar_names(frame, frame).collect()
    want = {(a, b, slips(a, b)) for a in names for b in names if abs(len(a) - len(b)) < 2 and len(a) < 500 and slips(a, b) < 2}
    want |= {("X" * 600,) * 2 + (0,), ("X" * 599 + "Y",) * 2 + (0,), ("X" * 600, "X" * 599 + "Y", 1), ("X" * 599 + "Y", "X" * 600, 1)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_name_only_parties(spark):
    assert fold_text("  İsmail ŞAHİN\x1f ") == "ISMAIL SAHIN\x1f" and fold_text("Straße") == "STRASSE" and fold_text("́ ") == ""
    people = ["Zumeay Rave", "ZUMEAY  RAVE", "Zumeay Rav", "Zumaey Rave", "Zumeay", "́"]
    ids = dict(spark.createDataFrame([(n,) for n in people], "n string").select("n", party_id("n")).collect())
    rows = [(ids[n], 0, 0, n) for n in people] + [(5, 1, 5, "zumeay rave"), (5, 1, 5, "Other"), (6, 0, 0, None), (7, 1, 0, "Zumeay Ra")]
    vertices = spark.createDataFrame(rows, "vertexid bigint, vertexhasaccount int, vertexaccountnumber bigint, vertexname string")
    names = defaultdict(set)
    for vertex, _, _, name in rows:
        if name and fold_text(name):
            names[vertex].add(fold_text(name))
    want = {}
    for a in (ids[n] for n in people[:5]):
        for b in names.keys() - {a}:
            least = min(slips(x, y) for x in names[a] for y in names[b])
            if least < 2:
                want[a, b] = least
    assert {(r["nameid"], r["vertexid"]): r["slips"] for r in match_name_only_parties(vertices).collect()} == want


def test_pass_through_equals_brute_force(spark):
    rng, start, hours = random.Random(4), datetime(2026, 1, 1), timedelta(hours=72)
    rows = [
        (rng.randrange(1, 6), rng.randrange(1, 6), rng.choice([100.0, 90.0, 89.99, 0.1, rng.uniform(50, 150)]), "x", i, start + timedelta(hours=rng.randrange(0, 600, 6)))
        for i in range(500)
    ]
    rows += [(1, 2, w, "x", 600 + i, start) for i, w in enumerate([math.nan, math.inf, 0.0, -5.0])] + [(1, 2, 100.0, "x", 700, None)]
    edges = spark.createDataFrame(rows, f"{EDGES}, transfertime timestamp")
    usable = [r for r in rows if r[0] != r[1] and r[5] and 0 < r[2] < math.inf]
    want = {
        (a[1], a[4], b[4]) for a in usable for b in usable
        if a[1] == b[0] and timedelta(0) < b[5] - a[5] <= hours and 0.9 * a[2] <= b[2] <= a[2]
    }
    got = pass_through_transfers(edges).collect()
    assert len(got) == len(want) > 100 and {tuple(r)[:3] for r in got} == want


def test_unusual_amounts(spark):
    usual = [(1, 2, float(w), "x", w) for w in range(1, 102)]
    rows = [*usual, (1, 1, 511.0, "x", 200), (1, 2, 540.0, "x", 201), (1, 2, 540.0, "x", 201), (1, 2, math.inf, "x", 202), (1, 2, math.nan, "x", 203)]
    rows += [(2, 1, 1.0, "x", 300 + i) for i in range(18)] + [(2, 1, 900.0, "x", 400)]
    got = unusual_amounts(spark.createDataFrame(rows, EDGES)).collect()
    # the median of 1 to 101 and three larger amounts is 52 or 53
    assert sorted(r["resourceid"] for r in got) == [201, 201] and {r["typical"] for r in got} <= {51.0, 52.0, 53.0}


@pytest.mark.parametrize("job", [jobs.party_communities, jobs.dense_cores, jobs.round_trips, jobs.party_reach, jobs.match_name_only_parties, jobs.pass_through_transfers, jobs.unusual_amounts])
def test_jobs_run_over_feeds_with_odd_rows(spark, data_dir, job):
    assert job(spark, f"{data_dir}/odd").count() > 0
