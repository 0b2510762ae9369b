"""Reports whose result is an estimate or an extension, checked against exact versions."""

import pytest
from pyspark.sql import functions as F

from transfergraph import jobs
from transfergraph.operators.other_channels import RESOLVED_OTHER_CHANNELS
from transfergraph.operators.quality import feed_quality
from transfergraph.operators.transfers import KASOUTGOING_PROJECTION
from transfergraph.sources.channels import KASOUTGOING, bind_schema


def test_approx_party_counts_within_two_percent(spark, data_dir):
    feeds = f"{data_dir}/sf0.01"
    estimates = dict(jobs.approx_party_counts(spark, feeds).collect())
    ends = jobs.valid_edges(spark, feeds).select("resource", F.explode(F.array("sourceid", "targetid")).alias("v"))
    exact = dict(ends.groupBy("resource").agg(F.count_distinct("v")).collect())
    exact["ALL"] = ends.select("v").distinct().count()
    assert set(estimates) == set(exact)
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= 0.02 * value, key


def test_other_channels_resolve_every_row_once(spark, data_dir):
    feeds = f"{data_dir}/sf0.001"
    rows = jobs.other_channel_transfers(spark, feeds)
    per_channel = dict(rows.groupBy("resource").count().collect())
    for projection in RESOLVED_OTHER_CHANNELS:
        channel = projection.channel
        assert per_channel[channel.tag] == spark.read.parquet(f"{feeds}/{channel.table}.parquet").count()
    resolved = rows.where((F.col("sourceid") != 0) & (F.col("targetid") != 0)).count()
    assert resolved > 0
    # an account-resolved side records its account number and flag together
    bad = rows.where((F.col("targethasaccount") == 1) & (F.col("targetaccountnumber") == 0)).count()
    assert bad == 0


def test_repeats_are_counted_as_delivered(spark):
    # made-up payments: a copy, and one row again with state 0 instead of null
    rows = [(1, 2, "5"), (1, 2, "5"), (2, None, "6"), (2, 0, "6"), (2, None, "6"), (3, 2, None)]
    feed = spark.createDataFrame(rows, "outgoindid bigint, state int, amount string")
    absent = {n: F.lit("7").cast(kind) for n, kind in KASOUTGOING.columns if n not in feed.columns}
    got = feed_quality(bind_schema(feed.withColumns(absent), KASOUTGOING), KASOUTGOING_PROJECTION).first()
    assert tuple(got) == ("Kasoutgoing", 6, 3, 2, 1, 3, 3)


def test_party_counts_without_edges(spark):
    from transfergraph.operators.reports import approx_party_counts

    empty = spark.createDataFrame([], "sourceid bigint, targetid bigint, weight double, resource string, resourceid bigint")
    assert [tuple(r) for r in approx_party_counts(empty).collect()] == [("ALL", 0.0)]


def _groups(labels: dict) -> dict:
    members: dict = {}
    for vertex, label in labels.items():
        members.setdefault(label, set()).add(vertex)
    return {vertex: frozenset(members[label]) for vertex, label in labels.items()}


def test_component_changes_match_member_sets(spark):
    from transfergraph.operators.reports import component_changes

    # merge (1,2 + 3), split (10,11,12 -> 10,11 | 12), relabel only (20,21),
    # untouched (30,31), single vertices, a new and a gone party
    before = {1: 1, 2: 1, 3: 3, 10: 10, 11: 10, 12: 10, 20: 20, 21: 20, 30: 30, 31: 30, 40: 40, 50: 50}
    after = {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 12, 20: 21, 21: 21, 30: 30, 31: 30, 40: 40, 60: 60}
    schema = "vertexid bigint, componentid bigint"
    rows = component_changes(
        spark.createDataFrame(list(before.items()), schema), spark.createDataFrame(list(after.items()), schema)
    ).collect()
    got = {r["vertexid"]: (r["change"], r["beforeid"], r["afterid"], r["beforesize"], r["aftersize"]) for r in rows}
    assert len(got) == len(rows)

    old, new = _groups(before), _groups(after)
    expected = {}
    for vertex in before.keys() | after.keys():
        if vertex not in before:
            expected[vertex] = ("new", None, after[vertex], None, len(new[vertex]))
        elif vertex not in after:
            expected[vertex] = ("gone", before[vertex], None, len(old[vertex]), None)
        elif old[vertex] != new[vertex]:
            expected[vertex] = ("regrouped", before[vertex], after[vertex], len(old[vertex]), len(new[vertex]))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_component_changes_when_cash_desk_joins(spark, data_dir, folder):
    feeds = f"{data_dir}/{folder}"
    changes = jobs.intrabank_to_graph_component_changes(spark, feeds)
    kinds = dict(changes.groupBy("change").count().collect())
    # the intrabank graph is a subgraph of the saved graph: no party disappears
    assert "gone" not in kinds
    intrabank = jobs.intrabank_component_sizes(spark, feeds).agg(F.sum("size")).first()[0]
    full = jobs.graph_vertices(spark, feeds).count()
    assert kinds.get("new", 0) == full - intrabank
    # a regrouped party's group can only have grown
    assert changes.where((F.col("change") == "regrouped") & (F.col("aftersize") <= F.col("beforesize"))).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_component_changes_on_random_labellings(spark, seed):
    import random

    from transfergraph.operators.reports import component_changes

    rng = random.Random(seed)
    # labels drawn from a small range so the two sides reuse each other's labels
    before = {v: rng.randrange(12) for v in rng.sample(range(300), 200)}
    after = {}
    for v in rng.sample(range(300), 200):
        after[v] = rng.randrange(12) if rng.random() < 0.2 else before.get(v, rng.randrange(12))
    schema = "vertexid bigint, componentid bigint"
    rows = component_changes(
        spark.createDataFrame(list(before.items()), schema), spark.createDataFrame(list(after.items()), schema)
    ).collect()
    got = {r["vertexid"]: r["change"] for r in rows}
    assert len(got) == len(rows)

    old, new = _groups(before), _groups(after)
    expected = {}
    for vertex in before.keys() | after.keys():
        if vertex not in before:
            expected[vertex] = "new"
        elif vertex not in after:
            expected[vertex] = "gone"
        elif old[vertex] != new[vertex]:
            expected[vertex] = "regrouped"
    assert got == expected
