"""Analysis job: saved edge table to components, ranks, hubs and the exported lookup."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transfergraph.operators.components import connected_components
from transfergraph.operators.graph import graph_edges
from transfergraph.operators.pagerank import pagerank
from transfergraph.operators.reports import component_lookup
from transfergraph.operators.triangles import hubs, triangle_count
from transfergraph.sinks.keyvalue import LookupStore, export_lookup, store_from_conf
from transfergraph.sinks.tables import save_components, save_hubs, save_ranks


def vertex_results(components: DataFrame, ranks: DataFrame, hub_rows: DataFrame) -> DataFrame:
    """One row per graph vertex with its component, rank and triangle count, from the saved tables."""
    return (
        components.join(ranks, "vertexid")
        .join(hub_rows, "vertexid", "left")
        .select("vertexid", "componentid", "rank", F.coalesce(F.col("triangles"), F.lit(0)).alias("triangles"))
    )


def analyze_graph(
    spark: SparkSession,
    edge_table: str = "graphedge",
    component_table: str = "cc",
    rank_table: str = "rank",
    hub_table: str = "hub",
    store: LookupStore | None = None,
    saved_edges: DataFrame | None = None,
) -> DataFrame:
    """Compute and save components, PageRank and hubs; export the component lookup.

    Reads the saved edge table as it is now, or the version of it given as
    ``saved_edges``.  Every result table is
    replaced as a whole and the export is an upsert, so a rerun after a stop
    gives the same tables and store content.  Returns one row per graph
    vertex with its component, rank and triangle count, built from the saved
    tables.
    """
    edges = graph_edges(spark.table(edge_table) if saved_edges is None else saved_edges)
    target = store or store_from_conf(spark)

    def components_and_export() -> DataFrame:
        saved = save_components(connected_components(edges), component_table)
        export_lookup(component_lookup(saved), target)
        return saved

    # The three analyses are independent Spark jobs; submitting them from separate
    # threads lets the scheduler overlap their rounds on the same executors.
    with ThreadPoolExecutor(max_workers=3) as pool:
        cc_job = pool.submit(components_and_export)
        rank_job = pool.submit(lambda: save_ranks(pagerank(edges), rank_table))
        hub_job = pool.submit(lambda: save_hubs(hubs(triangle_count(edges)), hub_table))
        components, ranks, hub_rows = cc_job.result(), rank_job.result(), hub_job.result()
    return vertex_results(components, ranks, hub_rows)
