"""Every job with a SQL statement of its result matches DuckDB over the same feeds."""

import math

import duckdb
import numpy as np
import pytest

from transfergraph import jobs
from transfergraph.jobs_sql import ORACLE_SQL
from transfergraph.sources.channels import ALL_CHANNELS

JOBS = {
    "fingerprint_keys": jobs.name_fingerprints,
    "assign_party_ids": jobs.account_party_ids,
    "normalize_identifiers": jobs.intrabank_identifiers,
    "normalize_amounts": jobs.feed_amounts,
    "gate_transfer_type": jobs.transfer_type_gate,
    "gate_payment_state": jobs.payment_state_gate,
    "resolve_parties": jobs.intrabank_parties,
    "transfers_intrabank": jobs.transfers_intrabank,
    "transfers_kasoutgoing": jobs.transfers_kasoutgoing,
    "transfers_kasincoming": jobs.transfers_kasincoming,
    "transfers_outgoinggold": jobs.transfers_outgoinggold,
    "transfers_incominggold": jobs.transfers_incominggold,
    "transfers_cheque": jobs.transfers_cheque,
    "transfers_moneygram": jobs.transfers_moneygram,
    "all_channel_transfers": jobs.all_channel_transfers,
    "project_edges": jobs.intrabank_edges,
    "explode_vertices": jobs.intrabank_vertices,
    "union_edges": jobs.union_edges,
    "union_vertices": jobs.union_vertices,
    "valid_edges": jobs.valid_edges,
    "valid_vertices": jobs.valid_vertices,
    "distinct_vertices": jobs.vertex_table,
    "edge_count": jobs.saved_edge_count,
    "graph_edges": jobs.graph_edges,
    "graph_vertices": jobs.graph_vertices,
    "connected_components": jobs.connected_components,
    "component_lookup": jobs.component_lookup,
    "component_members": jobs.component_members,
    "intrabank_component_sizes": jobs.intrabank_component_sizes,
    "pagerank": jobs.pagerank,
    "triangle_count": jobs.triangle_count,
    "hubs": jobs.hubs,
    "approx_triangle_total": jobs.approx_triangle_total,
    "pair_flows": jobs.pair_flows,
    "party_degrees": jobs.party_degrees,
    "self_loop_summary": jobs.self_loop_summary,
    "cross_channel_parties": jobs.cross_channel_parties,
    "component_sizes": jobs.component_sizes,
    "duplicate_feed_rows": jobs.duplicate_feed_rows,
    "unresolved_transfers": jobs.unresolved_transfers,
    "stream_intrabank_edges": jobs.stream_intrabank_edges,
    "stream_vertex_merge": jobs.stream_vertex_merge,
    "stream_component_updates": jobs.stream_component_updates,
    "feed_quality_report": jobs.feed_quality_report,
    "vertex_profiles": jobs.vertex_profiles,
    "hub_profiles": jobs.hub_profiles,
    "graph_summary": jobs.graph_summary,
    "save_edges": jobs.save_edges,
    "save_vertices": jobs.save_vertices,
    "save_components": jobs.save_components,
    "save_ranks": jobs.save_ranks,
    "save_hubs": jobs.save_hubs,
    "export_lookup": jobs.export_lookup,
    "prepare_graph": jobs.prepare_graph,
    "analyze_graph": jobs.analyze_saved_graph,
    "run_all": jobs.run_all,
}

# Jobs also checked on the small tables with nulls, repeated rows and repeated keys.
ODD_CHECKS = [
    "normalize_identifiers",
    "normalize_amounts",
    "assign_party_ids",
    "transfers_intrabank",
    "transfers_kasoutgoing",
    "distinct_vertices",
    "connected_components",
    "triangle_count",
    "duplicate_feed_rows",
    "unresolved_transfers",
    "feed_quality_report",
    "vertex_profiles",
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(sorted(_norm(x) for x in v))
    return v


def _compare(spark, feed_dir, name):
    con = duckdb.connect()
    for ch in ALL_CHANNELS:
        con.execute(f"CREATE VIEW {ch.table} AS SELECT * FROM '{feed_dir}/{ch.table}.parquet'")
    df = JOBS[name](spark, feed_dir)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    want_df = con.sql(ORACLE_SQL[name]).df()
    want = sorted((tuple(_norm(x) for x in row) for row in want_df[cols].itertuples(index=False)), key=repr)
    assert got == want


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, name):
    _compare(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_CHECKS)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    _compare(spark, f"{data_dir}/odd", name)
