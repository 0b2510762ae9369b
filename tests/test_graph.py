"""Graph algorithms against golden values and brute-force versions."""

import random
from collections import defaultdict
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from transfergraph.operators.components import connected_components
from transfergraph.operators.reports import component_leaders, party_degrees, top_ranked
from transfergraph.operators.triangles import _oriented, closed_triangles, triangle_count, triangle_total
from transfergraph.session import Scratch

SMALL = [(1, 2), (1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (1, 4), (5, 6), (7, 7)]
SMALL_RANKS = {1: 1.064623, 2: 0.947703, 3: 0.747184, 4: 0.963529, 5: 0.344476, 6: 0.637280, 7: 2.295205}


def edges_df(spark, pairs):
    return spark.createDataFrame([(a, b, 1.0) for a, b in pairs], "sourceid bigint, targetid bigint, weight double")


def brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def brute_triangles(pairs):
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    verts = {v for p in pairs for v in p}
    return {v: sum(1 for x in adj[v] for y in adj[v] if x < y and y in adj[x]) for v in verts}


def brute_pagerank(pairs, tol=1e-4, reset=0.15):
    verts = sorted({v for p in pairs for v in p})
    out = defaultdict(list)
    for a, b in pairs:
        out[a].append(b)
    rank = {v: reset for v in verts}
    delta = dict(rank)
    rounds = 0
    while True:
        got = defaultdict(float)
        sent = False
        for v, d in delta.items():
            if d > tol and out[v]:
                sent = True
                for w in out[v]:
                    got[w] += d / len(out[v])
        if not sent:
            break
        rounds += 1
        delta = {w: (1 - reset) * s for w, s in got.items()}
        for w, d in delta.items():
            rank[w] += d
    total = sum(rank.values())
    return {v: r * len(verts) / total for v, r in rank.items()}, rounds


def test_chain_star_and_negative_ids(spark):
    chain = [(i, i + 1) for i in range(-40, 40)]
    star = [(1000, 1000 + k) for k in range(1, 60)] + [(1000 + k, 1000) for k in range(1, 10)]
    pairs = chain + star + [(-5000, -5000)]
    e = edges_df(spark, pairs)
    assert dict(connected_components(e).collect()) == brute_components(pairs)


def test_neighbour_sets_travel_in_slices(spark):
    pairs = [(a, b) for a in range(24) for b in range(a)] + [(0, 100 + k) for k in range(200)]
    found = closed_triangles(edges_df(spark, pairs), slice_size=4).where(F.size("common") > 0)
    rows = found.select("u", "v", F.explode("common").alias("w")).collect()
    assert len(rows) == len({frozenset(r) for r in rows}) == 24 * 23 * 22 // 6
    assert found.groupBy("u", "v").count().where("count > 1").count() > 0
    assert found.where("u = 0").isEmpty()


@contextmanager
def settings(spark, **values):
    """Session settings for a block, names written with ``__`` for a dot."""
    values = {f"spark.sql.{k.replace('__', '.')}": v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_busy_party_is_split_in_the_degree_joins(spark):
    rng = random.Random(8)
    pairs = [(0, k) for k in range(1, 60_000)] + [(rng.randrange(60_000), rng.randrange(60_000)) for _ in range(20_000)]
    skew = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive__autoBroadcastJoinThreshold": "-1",
        "adaptive__coalescePartitions__enabled": "false",
        "adaptive__advisoryPartitionSizeInBytes": "20k",
        "adaptive__skewJoin__skewedPartitionThresholdInBytes": "20k",
        "adaptive__skewJoin__skewedPartitionFactor": "1.5",
    }
    with settings(spark, **skew):
        oriented = _oriented(edges_df(spark, pairs).repartition(16), Scratch(spark, "test"))
        # run this very plan, so that its final form can be read
        oriented._jdf.queryExecution().executedPlan().execute().count()
        assert "skew=true" in plan_text(oriented)


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    one = edges_df(spark, pairs).coalesce(1)
    many = edges_df(spark, pairs).repartition(7)
    assert dict(connected_components(one).collect()) == dict(connected_components(many).collect())
    assert dict(triangle_count(one).collect()) == dict(triangle_count(many).collect())


def test_components_of_a_chain_write_little_more_than_the_chain(spark, monkeypatch):
    written = []
    save = Scratch.save

    def counted(self, df, **metrics):
        frame, seen = save(self, df, **metrics)
        written.append(frame.count())
        return frame, seen

    monkeypatch.setattr(Scratch, "save", counted)
    n = 2000
    chain = spark.range(n - 1).selectExpr("id * 7919 % 2003 AS sourceid", "(id + 1) * 7919 % 2003 AS targetid")
    rows = connected_components(chain).collect()
    assert len(rows) == n and {r.componentid for r in rows} == {0}
    assert sum(written) < 12 * n
