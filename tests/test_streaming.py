"""Streaming jobs give the batch result whatever the batch boundaries and restarts."""

import math
import os
import time

import pyarrow.parquet as pq

from transfergraph import jobs
from transfergraph.operators.components import connected_components
from transfergraph.operators.graph import graph_edges
from transfergraph.operators.transfers import transfer_vertices, valid_edges, valid_vertices, distinct_vertices
from transfergraph.streaming import intrabank as streams


def _rows(df):
    fix = lambda v: "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(fix(v) for v in r) for r in df.collect()), key=repr)


def _deliver(feed_file, arrivals, parts, start, stop, days_old=0):
    table = pq.read_table(feed_file)
    step = -(-table.num_rows // parts)
    for i in range(start, stop):
        path = f"{arrivals}/intrabank-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        written = time.time() - days_old * 86_400
        os.utime(path, (written, written))


def test_streams_match_batch_across_restarts(spark, data_dir, tmp_path):
    feeds = f"{data_dir}/sf0.001"
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    source = f"{arrivals}/intrabank*.parquet"
    out = tmp_path / "out"

    def run_all_streams():
        edges = streams.stream_edges(spark, source, f"{out}/edges", f"{out}/ck-edges", max_files_per_trigger=1)
        verts = streams.stream_vertex_merge(spark, source, f"{out}/verts", f"{out}/ck-verts", max_files_per_trigger=1)
        labels = streams.stream_component_labels(
            spark, source, f"{out}/labels", f"{out}/ck-labels", max_files_per_trigger=2
        )
        return edges, verts, labels

    # first deliveries, then a stop, then the rest, then a restart with nothing new
    _deliver(f"{feeds}/intrabank.parquet", arrivals, 5, 0, 2)
    _, _, first_labels = run_all_streams()
    early = dict(first_labels.collect())
    _deliver(f"{feeds}/intrabank.parquet", arrivals, 5, 2, 5, days_old=30)
    run_all_streams()
    edges, verts, labels = run_all_streams()

    batch_edges = valid_edges(jobs.intrabank_edges(spark, feeds))
    assert _rows(edges) == _rows(batch_edges)

    batch_vertices = distinct_vertices(valid_vertices(jobs.intrabank_vertices(spark, feeds)))
    assert _rows(verts) == _rows(batch_vertices)

    want = dict(connected_components(graph_edges(batch_edges)).collect())
    got = dict(labels.collect())
    assert got == want
    # labels only decrease as components merge, and a label is written once
    assert all(got[v] <= c for v, c in early.items())
    written = spark.read.parquet(f"{out}/labels").select("vertexid", "componentid")
    assert written.count() == written.distinct().count()
