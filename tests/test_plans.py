"""Query plans: pruned scans, pushed filters, no cartesian products, no row-at-a-time Python."""

import contextlib
import io
import threading

from transfergraph import jobs
from transfergraph.operators.name_matches import similar_names
from transfergraph.plans.run import run_all
from transfergraph.sources.channels import INTRABANK, KASOUTGOING


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_projection_prunes_and_uses_batched_hash(spark, data_dir):
    plan = _plan(jobs.intrabank_edges(spark, f"{data_dir}/sf0.001"))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan
    assert "isactive" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_gate_queries_read_only_what_they_need(spark, data_dir):
    plan = _plan(jobs.payment_state_gate(spark, f"{data_dir}/sf0.001"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<state:int,outgoindid:bigint>"


def test_graph_jobs_have_no_cartesian_product(spark, data_dir):
    feeds = f"{data_dir}/sf0.001"
    for job in (
        jobs.triangle_count,
        jobs.party_degrees,
        jobs.component_sizes,
        jobs.vertex_profiles,
        jobs.feed_quality_report,
        jobs.intrabank_to_graph_component_changes,
    ):
        plan = _plan(job(spark, feeds))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_name_writings_are_never_broadcast(spark):
    names = spark.createDataFrame([("ANNA",), ("ANA",)], "name string")
    plan = _plan(similar_names(names, names))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_whole_job_runs_on_a_cluster_without_a_configured_store(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-host:7077")
    # one made-up transfer from account 11 to account 12
    transfer = {"senderaccountnumber": 11, "receiveraccountnumber": 12, "sendermoneytransfertype": 1, "totalamount": "5", "moneytransferid": 1}
    intrabank = spark.createDataFrame([tuple(transfer.get(name) for name in INTRABANK.column_names)], INTRABANK.ddl)
    rows = run_all(spark, intrabank, spark.createDataFrame([], KASOUTGOING.ddl)).collect()
    assert len(rows) == 2 and len({r.componentid for r in rows}) == 1


def _meeting_searches(spark, monkeypatch, count):
    """Replace the searches of the graph jobs: each waits until ``count`` have begun, so one that runs alone fails."""
    meeting = threading.Barrier(count)
    frame = lambda rows, schema: spark.createDataFrame(rows, f"vertexid bigint, {schema}")
    together = lambda result: lambda *_: (meeting.wait(timeout=30), result)[1]
    labels = frame([(1, 1), (2, 1)], "componentid bigint")
    edges = spark.createDataFrame([(1, 2, 5.0)], "sourceid bigint, targetid bigint, weight double")
    monkeypatch.setattr(jobs, "valid_edges", lambda *_: edges)
    monkeypatch.setattr(jobs, "vertex_table", lambda *_: labels)
    monkeypatch.setattr(jobs.cc, "connected_components", together(labels))
    monkeypatch.setattr(jobs, "pagerank_with_rounds", together((frame([(1, 0.7), (2, 1.3)], "rank double"), 3)))
    monkeypatch.setattr(jobs.triangles, "triangle_count", together(frame([(1, 0), (2, 0)], "triangles int")))


def test_component_leaders_runs_its_searches_at_once(spark, monkeypatch):
    _meeting_searches(spark, monkeypatch, 2)
    assert [tuple(r) for r in jobs.component_leaders(spark, "").collect()] == [(1, 2, 1.3, 2)]


def test_graph_summary_runs_its_searches_at_once(spark, monkeypatch):
    _meeting_searches(spark, monkeypatch, 3)
    assert tuple(jobs.graph_summary(spark, "").first()) == (1, 0, 2, 2, 2, 1, 2, 0, 0, 3)
