"""Preparation job: two channel feeds to the saved edge and vertex tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from transfergraph.operators.transfers import (
    INTRABANK_PROJECTION,
    KASOUTGOING_PROJECTION,
    Projection,
    distinct_vertices,
    project_transfers,
    transfer_edges,
    transfer_vertices,
    union_all,
    valid_edges,
    valid_vertices,
)
from transfergraph.sinks.tables import save_counted_edges, save_vertices
from transfergraph.sources.channels import INTRABANK, KASOUTGOING, read_feed

@dataclass
class PreparedGraph:
    edges: DataFrame
    vertices: DataFrame
    edge_count: int


def graph_transfers(intrabank: DataFrame, kasoutgoing: DataFrame) -> DataFrame:
    """Transfers of the two resolved channels, as one multiset."""
    return union_all(
        [
            project_transfers(intrabank, INTRABANK_PROJECTION),
            project_transfers(kasoutgoing, KASOUTGOING_PROJECTION),
        ]
    )


def prepare_graph(
    spark: SparkSession,
    intrabank_source: str | DataFrame,
    kasoutgoing_source: str | DataFrame,
    edge_table: str = "graphedge",
    vertex_table: str = "graphvertex",
    others: list[tuple[str | DataFrame, Projection]] = (),
) -> PreparedGraph:
    """Load both feeds, resolve parties once, and replace the edge and vertex tables.

    ``others`` adds further channels to the graph: each a source with its
    projection from ``operators.other_channels``.

    The transfers are persisted so both table writes reuse one pass of party
    resolution; both writes replace their table as a whole, so a rerun after
    a failure leaves the content of one clean run.
    """
    intrabank = read_feed(spark, intrabank_source, INTRABANK)
    kasoutgoing = read_feed(spark, kasoutgoing_source, KASOUTGOING)
    added = [project_transfers(read_feed(spark, source, rule.channel), rule) for source, rule in others]
    transfers = union_all([graph_transfers(intrabank, kasoutgoing), *added]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges, count = save_counted_edges(valid_edges(transfer_edges(transfers)), edge_table)
        vertices = save_vertices(distinct_vertices(valid_vertices(transfer_vertices(transfers))), vertex_table)
    finally:
        transfers.unpersist()
    return PreparedGraph(edges, vertices, count)
