"""Daily deliveries, fund tracing, linked parties and the whole-bank graph, on rows made up for the tests."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from transfergraph import jobs
from transfergraph.functions.fingerprint import party_id
from transfergraph.operators import deliveries, split_parties
from transfergraph.operators.transfers import valid_edges
from transfergraph.sources.channels import read_feed

DAILY = "moneytransferid bigint, senderaccountnumber int, receiveraccountnumber int, sendermoneytransfertype int, totalamount string, isactive int, transfertime timestamp, deliveryno bigint"
START = datetime(2026, 1, 1)


def ids(spark, numbers):
    rows = spark.createDataFrame([(str(n),) for n in numbers], "n string").select("n", party_id("n")).collect()
    return {int(n): i for n, i in rows}


def versions(spark, rows):
    raw = spark.createDataFrame(rows, DAILY)
    absent = {n: F.lit(None).cast(kind) for n, kind in deliveries.INTRABANK_DAILY.columns if n not in raw.columns}
    return deliveries.delivered_versions(read_feed(spark, raw.withColumns(absent), deliveries.INTRABANK_DAILY))


def test_latest_delivery_counts_in_any_order(spark):
    first = [(1, 10, 11, 1, "5", 1, START, 1), (2, 10, 12, 1, "6", 1, None, 1), (3, 10, 13, 1, "7", None, START, 1)]
    second = [(1, 10, 11, 1, "50", 0, START, 2), (1, 10, 11, 1, "50", 0, START, 2), (2, 10, 12, 2, "6", 1, None, 2)]
    one, two = versions(spark, first), versions(spark, second)
    id_of = ids(spark, [10, 11, 13])
    want = [(1, id_of[11], 50.0, 0, 2), (3, id_of[13], 7.0, None, 1)]
    for merged in (
        deliveries.merge_versions(one.unionByName(two)),
        deliveries.merge_versions(one, deliveries.merge_versions(two)),
        deliveries.merge_versions(two, deliveries.merge_versions(two, deliveries.merge_versions(one))),
    ):
        rows = valid_edges(merged).select("resourceid", "targetid", "weight", "isactive", "deliveryno").collect()
        assert sorted(map(tuple, rows)) == want


def timed_edges(spark, rows):
    """Edges from ``(source number, target number, hours or None)``, numbered from 0."""
    id_of = ids(spark, {n for a, b, _ in rows for n in (a, b)} | {1})
    table = [(id_of[a], id_of[b], i, None if t is None else START + timedelta(hours=t)) for i, (a, b, t) in enumerate(rows)]
    return spark.createDataFrame(table, "sourceid bigint, targetid bigint, resourceid bigint, transfertime timestamp"), id_of


def test_funds_move_forward_in_time(spark):
    s, a, b, c = 1, 2, 3, 4
    edges, id_of = timed_edges(spark, [(s, a, 5), (a, b, 4), (a, c, 7), (c, b, 9), (s, a, 5), (b, s, 10), (c, 5, 7), (s, 6, None)])
    got = {r["vertexid"]: (r["reachedat"], r["transferid"]) for r in deliveries.trace_funds(edges, s).collect()}
    assert got == {id_of[a]: (START + timedelta(hours=5), 0), id_of[c]: (START + timedelta(hours=7), 2), id_of[b]: (START + timedelta(hours=9), 3)}
    assert deliveries.trace_funds(edges, 999).count() == 0


def test_traces_match_a_sweep_over_time(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(1, 40), rng.randrange(1, 40), rng.randrange(60)) for _ in range(150)]
    edges, id_of = timed_edges(spark, rows)
    reached = {1: -1}
    for hour in range(60):
        arrived = {b for a, b, t in rows if t == hour and reached.get(a, 99) < hour}
        reached |= {b: hour for b in arrived if b not in reached}
    got = {r["vertexid"]: r["reachedat"] for r in deliveries.trace_funds(edges, 1).collect()}
    assert got == {id_of[v]: START + timedelta(hours=t) for v, t in reached.items() if v != 1}


def test_split_parties_link_through_absent_ids(spark):
    feed = spark.createDataFrame([(10, "20", "0"), (11, "020", "x"), (None, "30", "31"), (12, "12", "13")], "a int, b string, c string")
    pairs = split_parties.identifier_pairs(feed, [("a", "b"), ("b", "c")])
    id_of = ids(spark, [10, 11, 12, 30, 31])
    # 10 and 11 meet in number 20, which is no vertex; so do 12 and 13
    vertices = spark.createDataFrame([(i,) for i in id_of.values()], "vertexid bigint")
    got = dict(split_parties.link_split_parties(vertices, [pairs]).collect())
    low, other = min(id_of[10], id_of[11]), min(id_of[30], id_of[31])
    assert got == {id_of[10]: low, id_of[11]: low, id_of[12]: id_of[12], id_of[30]: other, id_of[31]: other}


def test_whole_bank_graph_holds_the_standard_one(spark, data_dir):
    feeds = f"{data_dir}/sf0.001"
    bank = jobs.prepare_all_channels(spark, feeds)
    per_channel = dict(bank.groupBy("resource").count().collect())
    standard = dict(jobs.valid_edges(spark, feeds).groupBy("resource").count().collect())
    assert len(per_channel) == 7 and standard.items() <= per_channel.items()
    daily = jobs.merge_daily_edges(spark, feeds)
    assert daily.count() == daily.select("resourceid").distinct().count() > 0
    assert jobs.link_split_parties(spark, feeds).where("partyid < vertexid").count() > 0
