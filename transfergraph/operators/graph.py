"""The transfer graph as DataFrames: edges and the vertex set they span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def graph_edges(edge_table: DataFrame) -> DataFrame:
    """Weighted directed multigraph: one row per saved edge row.

    Parallel edges, opposite pairs and self-loops all stay as separate rows.
    """
    return edge_table.select(
        F.col("sourceid").cast("bigint").alias("sourceid"),
        F.col("targetid").cast("bigint").alias("targetid"),
        F.col("weight").cast("double").alias("weight"),
    )


def edge_ends(edges: DataFrame) -> DataFrame:
    """Both ends of every edge row as ``vertexid`` (two rows per edge)."""
    return edges.select(F.explode(F.array("sourceid", "targetid")).alias("vertexid"))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ends of the edges; ids that occur in no edge are not graph vertices."""
    return edge_ends(edges).distinct()


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Simple undirected graph: no self-loops, one ``(a, b)`` row with ``a < b`` per pair."""
    return (
        edges.where(F.col("sourceid") != F.col("targetid"))
        .select(
            F.least("sourceid", "targetid").alias("a"),
            F.greatest("sourceid", "targetid").alias("b"),
        )
        .distinct()
    )
