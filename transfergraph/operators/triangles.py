"""Triangle counts on the simple undirected transfer graph, and hubs.

Busy accounts make naive wedge enumeration quadratic in their degree.  Each
undirected edge is therefore oriented from the endpoint with the smaller
``(degree, id)`` to the larger one (Suri and Vassilvitskii, *Counting
Triangles and the Curse of the Last Reducer*, WWW 2011): every vertex then has
at most ``sqrt(2m)`` out-neighbours, and a busy account has almost none, since
nearly all its neighbours rank below it.  Each oriented edge ``u -> v`` closes
exactly the triangles ``{u, v, w}`` with ``w`` in both out-neighbour sets, so a
triangle is found once, at its lowest-ranked edge; no pairs of neighbours are
ever emitted.

Of the two sets only the smaller one travels with an edge, which on sparse graphs
keeps the traffic near the number of edges.  Sets are dealt into slices by
neighbour, so no row holds more than about ``SLICE_SIZE`` of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.operators.graph import graph_vertices, simple_undirected
from transfergraph.session import Scratch

SLICE_SIZE = 1000


def _oriented(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Simple undirected edges as ``(u, v)`` with ``(deg u, u) < (deg v, v)``."""
    simple = scratch.table(simple_undirected(edges))
    # written before they are joined, so that Spark can split the rows of a busy account
    degree = scratch.table(
        simple.select(F.explode(F.array("a", "b")).alias("vertexid"))
        .groupBy("vertexid")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    da = degree.select(F.col("vertexid").alias("a"), F.col("degree").alias("da"))
    db = degree.select(F.col("vertexid").alias("b"), F.col("degree").alias("db"))
    ranked = simple.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )


def neighbour_slices(oriented: DataFrame, slices: int) -> DataFrame:
    """``(vertexid, slice, outs)``: the out-neighbours of every vertex, dealt into slices by their hash."""
    dealt = F.pmod(F.xxhash64("v"), F.lit(slices)).alias("slice")
    return oriented.groupBy(F.col("u").alias("vertexid"), dealt).agg(F.collect_list("v").alias("outs"))


def closed_triangles(edges: DataFrame, slice_size: int = SLICE_SIZE) -> DataFrame:
    """``(u, v, common)``: oriented edges with out-neighbours that close a triangle on them, a row per slice."""
    # written once: every later step reads the oriented edges and their neighbour sets
    scratch = Scratch(edges.sparkSession, "triangles")
    oriented, seen = scratch.save(_oriented(edges, scratch), n=F.count(F.lit(1)))
    sizes = scratch.table(oriented.groupBy("u").agg(F.count(F.lit(1)).alias("outs")))
    # no vertex has more than sqrt(2m) out-neighbours
    sets = scratch.table(neighbour_slices(oriented, 1 + math.isqrt(2 * seen["n"]) // slice_size))

    # a vertex with one out-neighbour starts no triangle, and one without any, like most busy ones, has no set to meet
    starts = sizes.where("outs > 1").select("u", F.col("outs").alias("of_u"))
    meets = sizes.select(F.col("u").alias("v"), F.col("outs").alias("of_v"))
    u_first = F.col("of_u") <= F.col("of_v")
    open_edges = oriented.join(starts, "u").join(meets, "v").select(
        "u",
        "v",
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("smaller"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("larger"),
    )
    small = sets.select(F.col("vertexid").alias("smaller"), "slice", F.col("outs").alias("carried"))
    large = sets.select(F.col("vertexid").alias("larger"), "slice", "outs")
    met = open_edges.join(small, "smaller").join(large, ["larger", "slice"])
    return met.select("u", "v", F.array_intersect("carried", "outs").alias("common"))


def triangle_count(edges: DataFrame) -> DataFrame:
    """``(vertexid, triangles)`` for every graph vertex, zeros included."""
    closed = closed_triangles(edges).where(F.size("common") > 0)
    credit = lambda vid, t: F.struct(vid.alias("vertexid"), t.alias("t"))
    per_vertex = (
        closed.select(
            F.inline(
                F.concat(
                    F.array(credit(F.col("u"), F.size("common")), credit(F.col("v"), F.size("common"))),
                    F.transform("common", lambda w: credit(w, F.lit(1))),
                )
            )
        )
        .groupBy("vertexid")
        .agg(F.sum("t").alias("t"))
    )
    return (
        graph_vertices(edges)
        .join(per_vertex, "vertexid", "left")
        .select("vertexid", F.coalesce(F.col("t"), F.lit(0)).cast("int").alias("triangles"))
    )


def triangle_total(edges: DataFrame) -> DataFrame:
    """Single row: the number of distinct triangles (exact, via the oriented count)."""
    return closed_triangles(edges).agg(
        F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("double").alias("estimate")
    )


def hubs(triangles: DataFrame) -> DataFrame:
    """Graph vertices in at least one triangle, with their counts."""
    return triangles.where(F.col("triangles") > 0)
