"""Result tables and the key-value export."""

import uuid

import pytest
from pyspark.sql import functions as F

from transfergraph import jobs
from transfergraph.operators.other_channels import CHEQUE_RESOLVED
from transfergraph.plans.analyze import analyze_graph
from transfergraph.plans.prepare import prepare_graph
from transfergraph.sinks import keyvalue, tables
from transfergraph.sinks.keyvalue import LookupFolder, LookupServer


def test_overwrite_replaces_whole_table(spark):
    first = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "vertexid bigint, componentid bigint")
    second = spark.createDataFrame([(5, 5)], "vertexid bigint, componentid bigint")
    assert sorted(map(tuple, tables.save_components(first, "cc_test").collect())) == [(1, 10), (2, 20), (3, 30)]
    assert sorted(map(tuple, tables.save_components(second, "cc_test").collect())) == [(5, 5)]
    assert sorted(map(tuple, tables.save_components(second, "cc_test").collect())) == [(5, 5)]
    assert spark.table("cc_test").columns == ["vertexid", "componentid"]


def test_rewrites_leave_running_readers_alone(spark):
    old = spark.range(1000).selectExpr("id AS sourceid", "id AS targetid", "1D AS weight", "'x' AS resource", "id AS resourceid")
    tables.save_edges(old.repartition(4), "rewritten_edges")
    other = spark.newSession()
    reader = other.table("rewritten_edges")
    rows = reader.toLocalIterator()
    first = next(rows)
    kept = tables.save_edges(old.limit(7), "rewritten_edges")
    assert 1 + sum(1 for _ in rows) == 1000 and first["resource"] == "x"
    assert reader.count() == 1000
    assert spark.table("rewritten_edges").count() == kept.count() == 7
    tables.save_edges(old.limit(0), "rewritten_edges")
    assert kept.count() == 7 and other.newSession().table("rewritten_edges").count() == 0


def test_columns_are_written_in_table_order(spark):
    swapped = spark.createDataFrame([(3, 7)], "componentid bigint, vertexid bigint")
    assert tables.save_components(swapped, "cc_order").first().asDict() == {"vertexid": 7, "componentid": 3}


def test_folder_upserts_and_keeps_other_keys(spark, tmp_path):
    store = LookupFolder(str(tmp_path / "kv"))
    store.upsert(spark.createDataFrame([("1", "-5"), ("2", "-5"), ("9", "9")], "key string, value string"))
    second = spark.createDataFrame([("1", "-7"), ("2", "-7")], "key string, value string")
    store.upsert(second)
    store.upsert(second)
    store.upsert(second.limit(0))
    keys = spark.createDataFrame([("1",), ("2",), ("9",), ("404",)], "key string")
    assert dict(store.read(keys).select("key", "value").collect()) == {"1": "-7", "2": "-7", "9": "9"}


def test_each_key_goes_to_its_node(spark, tmp_path):
    store = LookupFolder(str(tmp_path / "nodes"), nodes=3)
    known = {"1": 9842, "-1": 5832, "123456789": 12739, "-7477632427391525529": 10525}
    pairs = spark.createDataFrame([(key, "x") for key in known], "key string, value string")
    for _ in range(2):
        held = {r["key"]: (r["slot"], r["node"]) for r in keyvalue.export_lookup(pairs, store).collect()}
        assert held == {"1": (9842, 2), "-1": (5832, 2), "123456789": (12739, 3), "-7477632427391525529": (10525, 2)}
    in_third = spark.read.parquet(str(tmp_path / "nodes" / "node=3")).select("key").distinct()
    assert [r["key"] for r in in_third.collect()] == ["123456789"]


def test_nodes_share_the_slots_evenly(spark):
    slots = spark.createDataFrame([(s,) for s in (0, 5460, 5461, 10922, 10923, 16383)], "slot int")
    assert [r[0] for r in slots.select(keyvalue.node_of_slot(F.col("slot"), 3)).collect()] == [1, 1, 2, 2, 3, 3]


def made_up_store(folder, fail=False):
    """Makes clients that stand in for those of a store: each key is kept as a file, closing is logged."""

    class Pipeline:
        def __init__(self):
            self.commands = []

        def set(self, key, value):
            self.commands.append(lambda: bool((folder / f"key {key}").write_text(value)))

        def get(self, key):
            file = folder / f"key {key}"
            self.commands.append(lambda: file.read_text() if file.exists() else None)

        def execute(self):
            assert 0 < len(self.commands) <= 3
            if fail:
                raise ConnectionError("store went away")
            return [command() for command in self.commands]

    class Client:
        def pipeline(self, transaction):
            return Pipeline()

        def close(self):
            (folder / f"closed {uuid.uuid4().hex}").touch()

    return lambda url: Client()


def test_server_gets_bounded_batches_and_clients_are_closed(spark, tmp_path):
    pairs = spark.createDataFrame([(str(i), f"v{i}") for i in range(20)], "key string, value string").repartition(2)
    store = LookupServer("redis://cachehost", made_up_store(tmp_path), batch_size=3)
    store.upsert(pairs)
    assert len(list(tmp_path.glob("key *"))) == 20 and len(list(tmp_path.glob("closed *"))) == 2
    wanted = pairs.select("key").union(spark.createDataFrame([("absent",)], "key string"))
    assert dict(store.read(wanted).collect()) == {str(i): f"v{i}" for i in range(20)}

    failing = tmp_path / "failing"
    failing.mkdir()
    with pytest.raises(Exception, match="store went away"):
        LookupServer("redis://cachehost", made_up_store(failing, fail=True), batch_size=3).upsert(pairs)
    assert list(failing.glob("closed *")) and not list(failing.glob("key *"))


def test_store_from_conf(spark):
    spark.conf.set(keyvalue.STORE_CONF, "redis://cachehost:6380/1")
    try:
        assert keyvalue.store_from_conf(spark).url == "redis://cachehost:6380/1"
    finally:
        spark.conf.unset(keyvalue.STORE_CONF)
    assert isinstance(keyvalue.store_from_conf(spark), LookupFolder)


def test_default_store_is_usable_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")
    store = keyvalue.store_from_conf(spark)
    pairs = spark.createDataFrame([("1", "1"), ("2", "1")], "key string, value string")
    assert sorted(map(tuple, keyvalue.export_lookup(pairs, store).select("key", "value").collect())) == [("1", "1"), ("2", "1")]


def test_analysis_exports_to_the_default_store_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")
    edges = spark.createDataFrame([(1, 2, 1.0)], "sourceid bigint, targetid bigint, weight double")
    rows = analyze_graph(spark, component_table="small_cc", rank_table="small_rank", hub_table="small_hub", saved_edges=edges)
    assert sorted((r.vertexid, r.componentid, r.triangles) for r in rows.collect()) == [(1, 1, 0), (2, 1, 0)]
    keys = spark.createDataFrame([("1",), ("2",)], "key string")
    assert {r.key: r.value for r in keyvalue.store_from_conf(spark).read(keys).collect()} == {"1": "1", "2": "1"}


def test_saved_edges_are_counted_in_the_write(spark, data_dir, tmp_path):
    edges = jobs.valid_edges(spark, f"{data_dir}/sf0.001")
    table, count = tables.save_counted_edges(edges, "counted_edges", str(tmp_path / "edges"))
    assert count == table.count() == edges.count() > 0


def test_other_channels_can_join_the_graph(spark, data_dir):
    feeds = f"{data_dir}/sf0.001"
    sources = [f"{feeds}/{name}.parquet" for name in ("intrabank", "kasoutgoing")]
    # a made-up cheque: drawn by tax number 1234567890 on account 77
    cheque = spark.createDataFrame(
        [(1, 77, None, "1234567890", "A DRAWER", 1, "10.5", "1")],
        "chequeid bigint, accountnumber int, draweraccountno string, drawetaxnumber string, drawername string, "
        "fec int, amount string, effectivebid string",
    )
    plain = prepare_graph(spark, *sources, "plain_edges", "plain_vertices").edge_count
    joined = prepare_graph(spark, *sources, "joined_edges", "joined_vertices", [(cheque, CHEQUE_RESOLVED)])
    assert joined.edge_count == plain + 1
    added = joined.edges.where("resourceid = 1 and weight = 10.5").collect()
    assert len(added) == 1 and added[0]["sourceid"] != added[0]["targetid"]
