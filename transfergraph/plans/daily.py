"""Daily run: new intrabank deliveries to up-to-date components, ranks and hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfergraph.operators.deliveries import INTRABANK_DAILY, delivered_versions, merge_versions
from transfergraph.operators.transfers import valid_edges
from transfergraph.plans.analyze import analyze_graph, vertex_results
from transfergraph.session import cut_lineage
from transfergraph.sinks.keyvalue import LookupStore
from transfergraph.sinks.tables import overwrite_table, save_daily_transfers
from transfergraph.sources.channels import read_feed


def run_daily(
    spark: SparkSession, source: str | DataFrame, prefix: str = "daily", store: LookupStore | None = None
) -> DataFrame:
    """Apply the deliveries that no earlier run has finished, and analyse the edges that then hold.

    Tables, each named with ``prefix``: ``transfer`` holds the latest version of every transfer, ``cc``,
    ``rank`` and ``hub`` the results, and ``delivery`` the numbers of the finished deliveries.
    Those are saved last: a run that stopped is repeated as a whole, and merging a delivery again
    changes nothing.  A newer version can take an edge away and so split a component, hence
    the results are computed from all edges.  Runs with the same prefix must not overlap.

    Returns one row per party that has an edge, with its component, rank and triangle count.
    """
    transfers, finished = f"{prefix}transfer", f"{prefix}delivery"
    results = {kind: f"{prefix}{kind}" for kind in ("cc", "rank", "hub")}
    feed = read_feed(spark, source, INTRABANK_DAILY)
    numbers = feed.select("deliveryno").distinct()
    before = spark.table(finished) if spark.catalog.tableExists(finished) else numbers.limit(0)
    arrived = cut_lineage(numbers.join(before, "deliveryno", "left_anti"))
    if arrived.isEmpty() and spark.catalog.tableExists(finished):
        return vertex_results(*[spark.table(name) for name in results.values()])

    saved = spark.table(transfers) if spark.catalog.tableExists(transfers) else None
    delivered = delivered_versions(feed.join(arrived, "deliveryno", "left_semi"))
    merged = save_daily_transfers(merge_versions(delivered, saved), transfers)
    rows = analyze_graph(
        spark,
        component_table=results["cc"],
        rank_table=results["rank"],
        hub_table=results["hub"],
        store=store,
        saved_edges=valid_edges(merged),
    )
    overwrite_table(before.union(arrived), finished, "deliveryno bigint")
    return rows
