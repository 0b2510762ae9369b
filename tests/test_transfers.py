"""Hand-worked transfers through projection, preparation and analysis."""

from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import fingerprint_array
from transfergraph.operators.transfers import (
    INTRABANK_PROJECTION,
    KASOUTGOING_PROJECTION,
    MONEYGRAM_PROJECTION,
    project_transfers,
    transfer_edges,
    valid_edges,
)
from transfergraph.plans.analyze import analyze_graph
from transfergraph.plans.prepare import prepare_graph
from transfergraph.sinks.keyvalue import LookupFolder
from transfergraph.sources.channels import INTRABANK, KASOUTGOING, MONEYGRAM, read_feed


def pid(key):
    return int(fingerprint_array(["Intrabank" + key])[0])


def _party(account, tax, phone, name):
    return account, tax, phone, name


# made-up parties and transfers for the test
ADA = _party(1001, "11", "21", "Ada")
BO = _party(1002, "12", "22", "Bo")


def intrabank_rows(spark):
    def row(tid, sender, receiver, stype, rtype, amount):
        return (
            sender[0], receiver[0], rtype, stype, receiver[1], receiver[2], receiver[3], amount,
            sender[1], sender[2], sender[3], tid, 1,
        )

    rows = [
        row(1, ADA, BO, 1, 0, "100.5"),
        row(2, ADA, BO, 0, 1, "1,5"),
        row(3, ADA, BO, 2, 2, "9"),
        row(4, _party(None, "011", "21", "Ada"), _party(0, "N/A", "022", "Bo"), 1, 1, "7"),
        row(5, _party(0, None, None, "Ada"), _party(0, "", "", None), 1, 0, "3"),
        row(6, _party(0, "1001", "", "ADA"), BO, 1, 0, None),
    ]
    return spark.createDataFrame(rows, INTRABANK.ddl)


def kasoutgoing_rows(spark):
    rows = [
        (1001, 2, "1002", "12", "Bo", "50", "Ada", 7, "5", "6"),
        (0, 2, "TR99", "13", "Cy", "8", "Bo", 8, "1002", "12"),
        (0, None, "TR99", "13", "Cy", "8", "Bo", 9, "1002", "12"),
    ]
    return spark.createDataFrame(rows, KASOUTGOING.ddl)


def test_intrabank_projection(spark):
    feed = read_feed(spark, intrabank_rows(spark), INTRABANK)
    got = {
        r["resourceid"]: (r["sourceid"], r["targetid"], r["weight"], r["sourcehasaccount"])
        for r in project_transfers(feed, INTRABANK_PROJECTION).collect()
    }
    assert got[1] == (pid("1001"), pid("1002"), 100.5, 1)
    assert got[2] == (pid("1001"), pid("1002"), 0.0, 1)
    assert got[3] == (0, 0, 9.0, 0)
    assert got[4] == (pid("11"), pid("22"), 7.0, 0)
    assert got[5] == (pid("Ada"), 0, 3.0, 0)
    assert got[6] == (pid("1001"), pid("1002"), 0.0, 0)


def test_kasoutgoing_projection(spark):
    feed = read_feed(spark, kasoutgoing_rows(spark), KASOUTGOING)
    got = {r["resourceid"]: r for r in project_transfers(feed, KASOUTGOING_PROJECTION).collect()}
    assert (got[7]["sourceid"], got[7]["targetid"], got[7]["sourceaccountnumber"]) == (pid("1001"), pid("1001"), 1001)
    assert (got[8]["sourceid"], got[8]["targetid"], got[8]["weight"]) == (pid("1002"), pid("13"), 8.0)
    assert (got[9]["sourceid"], got[9]["targetid"], got[9]["sourcename"]) == (0, 0, None)


def test_parties_of_valid_edges_are_hashed_once(spark):
    feed = read_feed(spark, intrabank_rows(spark), INTRABANK)
    edges = valid_edges(transfer_edges(project_transfers(feed, INTRABANK_PROJECTION)))
    assert edges._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_stub_channel_adds_no_party(spark):
    rows = [("SEND", None, None, None, "Doe", 5, 77, "Ada", "Lovelace", "2026-01-01", "12.5", "TRY",
             "2026-01-02", "1", "1", 31)]
    feed = read_feed(spark, spark.createDataFrame(rows, MONEYGRAM.ddl), MONEYGRAM)
    row = project_transfers(feed, MONEYGRAM_PROJECTION).first()
    assert (row["sourceid"], row["targetid"], row["sourcename"], row["weight"], row["resourceid"]) == (0, 0, None, 12.5, 31)


def test_prepare_and_analyze_hand_worked_rows(spark, tmp_path):
    prepared = prepare_graph(spark, intrabank_rows(spark), kasoutgoing_rows(spark))
    assert prepared.edge_count == 6
    edges = sorted((r["sourceid"], r["targetid"], r["weight"]) for r in prepared.edges.collect())
    want = sorted(
        [
            (pid("1001"), pid("1002"), 100.5),
            (pid("1001"), pid("1002"), 0.0),
            (pid("11"), pid("22"), 7.0),
            (pid("1001"), pid("1002"), 0.0),
            (pid("1001"), pid("1001"), 50.0),
            (pid("1002"), pid("13"), 8.0),
        ]
    )
    assert edges == want
    vertices = sorted(tuple(r) for r in spark.table("graphvertex").collect())
    want_vertices = sorted(
        [
            (pid("1001"), 1, 0, "Ada"),
            (pid("1001"), 0, 0, "ADA"),
            (pid("1001"), 1, 1001, "Ada"),
            (pid("1001"), 1, 1001, "Bo"),
            (pid("1002"), 1, 0, "Bo"),
            (pid("1002"), 0, 0, "Bo"),
            (pid("11"), 0, 0, "Ada"),
            (pid("22"), 0, 0, "Bo"),
            (pid("13"), 0, 0, "Cy"),
            (pid("Ada"), 0, 0, "Ada"),
        ]
    )
    assert vertices == want_vertices

    store = LookupFolder(str(tmp_path / "lookup"))
    result = {r["vertexid"]: r for r in analyze_graph(spark, store=store).collect()}
    assert set(result) == {pid("1001"), pid("1002"), pid("13"), pid("11"), pid("22")}
    big = min(pid("1001"), pid("1002"), pid("13"))
    small = min(pid("11"), pid("22"))
    for v in (pid("1001"), pid("1002"), pid("13")):
        assert result[v]["componentid"] == big
    for v in (pid("11"), pid("22")):
        assert result[v]["componentid"] == small
    assert all(r["triangles"] == 0 for r in result.values())
    assert abs(sum(r["rank"] for r in result.values()) - 5.0) < 1e-9
    assert spark.table("hub").count() == 0
    lookup = {r["key"]: r["value"] for r in store.read(spark.table("cc").select(F.col("vertexid").cast("string").alias("key"))).collect()}
    assert lookup == {str(v): str(r["componentid"]) for v, r in result.items()}

    # a second run replaces every table with the same content
    prepare_graph(spark, intrabank_rows(spark), kasoutgoing_rows(spark))
    assert spark.table("graphedge").count() == 6
    assert spark.table("graphvertex").count() == 10
