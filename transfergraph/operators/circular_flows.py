"""Groups of parties among which money can travel in a circle back to its sender.

These are the strongly connected components of the directed graph.  Each round
first trims parties that nobody pays or that pay nobody, since no circle passes
them.  Then every party learns the smallest party that can reach it; the
parties with one such origin form a block, and no circle leaves a block.
Within a block, those that can reach the origin in turn are its circle group.
They leave the graph, as do the edges between blocks, and the next round
works on what is left.

Every step is a grouped ``min`` over edges, partially aggregated, and joins of
written tables, so a busy party is split.  The number of steps grows with
the longest path inside the circles, chains counted as one edge, not with the number of parties.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.operators.components import star_forest
from transfergraph.operators.graph import graph_vertices
from transfergraph.session import Scratch


# Trimming steps between two searches for chains.
TRIMS = 3


def _trimmed(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(a, b)`` edges without those whose sender is never paid or whose receiver never pays, a few times over."""
    for _ in range(TRIMS):
        inner = scratch.table(
            edges.select(F.col("a").alias("v")).distinct().join(edges.select(F.col("b").alias("v")).distinct(), "v")
        )
        kept = scratch.table(
            edges.join(inner.withColumnRenamed("v", "a"), "a", "left_semi")
            .join(inner.withColumnRenamed("v", "b"), "b", "left_semi")
            .select("a", "b")
        )
        scratch.drop(edges, inner)
        edges = kept
    return edges


def _without_chains(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Edges with one edge in place of each chain, and ``(v, first, last)``: the parties of the chains with the ends.

    A chain's party is paid by one other party and pays one.  A circle of such parties alone
    has no ends; its smallest party stands for both.
    """
    ways = edges.select(F.col("a").alias("v"), F.lit(1).alias("pays")).unionByName(edges.select(F.col("b").alias("v"), F.lit(0).alias("pays")))
    passing = scratch.table(
        ways.groupBy("v").agg(F.sum("pays").alias("pays"), F.count(F.lit(1)).alias("all")).where("pays = 1 AND all = 2").select("v")
    )
    side = lambda v: passing.select(F.col("v").alias(v), F.lit(True).alias(f"passing_{v}"))
    marked = scratch.table(
        edges.join(side("a"), "a", "left")
        .join(side("b"), "b", "left")
        .select("a", "b", F.col("passing_a").isNotNull().alias("from_chain"), F.col("passing_b").isNotNull().alias("to_chain"))
    )
    steps = marked.where("from_chain AND to_chain").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"))
    stars = star_forest(steps)
    parties = scratch.table(passing.join(stars, F.col("v") == F.col("x"), "left").select("v", F.coalesce("y", "v").alias("chain")))
    into = marked.where("NOT from_chain AND to_chain").select(F.col("a").alias("first"), F.col("b").alias("v")).join(parties, "v")
    out = marked.where("from_chain AND NOT to_chain").select(F.col("a").alias("v"), F.col("b").alias("last")).join(parties, "v")
    ends = scratch.table(into.select("chain", "first").join(out.select("chain", "last"), "chain"))
    members = scratch.table(
        parties.join(ends, "chain", "left").select("v", F.coalesce("first", "chain").alias("first"), F.coalesce("last", "chain").alias("last"))
    )
    shorter = scratch.table(
        marked.where("NOT from_chain AND NOT to_chain")
        .select("a", "b")
        .unionByName(ends.select(F.col("first").alias("a"), F.col("last").alias("b")).where("a != b"))
        .distinct()
    )
    scratch.drop(edges, passing, marked, parties, ends)
    return shorter, members


def _reduced(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int, list[DataFrame]]:
    """Edges trimmed and without chains until neither changes them, their number, and the chains taken out in order."""
    edges, seen = scratch.save(edges, n=F.count(F.lit(1)))
    left, chains = seen["n"], []
    while left:
        edges, members = _without_chains(_trimmed(edges, scratch), scratch)
        chains.append(members)
        before, left = left, edges.count()
        if left == before:
            break
    return edges, left, chains


def _origins(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(v, origin)``: the smallest party that can reach v, v included."""
    labels = scratch.table(
        edges.select(F.explode(F.array("a", "b")).alias("v")).distinct().withColumn("origin", F.col("v"))
    )
    changed = labels
    while True:
        # only parties whose origin fell in the last step pass it on
        offers = scratch.table(
            edges.join(changed, F.col("a") == F.col("v")).groupBy("b").agg(F.min("origin").alias("offer"))
        )
        lower = F.coalesce(F.col("offer") < F.col("origin"), F.lit(False))
        following, seen = scratch.save(
            labels.select("v", "origin")
            .join(offers, F.col("v") == F.col("b"), "left")
            .select("v", F.least("origin", "offer").alias("origin"), lower.alias("fell")),
            n=F.count_if("fell"),
        )
        scratch.drop(offers, labels)
        labels = following
        if not seen["n"]:
            return labels.select("v", "origin")
        changed = labels.where("fell").select("v", "origin")


def _returning(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(v, origin)`` of the parties that can reach their origin, from edges ``(a, b, origin)`` inside blocks."""
    reached = [scratch.table(edges.select(F.col("origin").alias("v"), "origin").distinct())]
    while True:
        known = reached[0]
        for part in reached[1:]:
            known = known.unionByName(part)
        found, seen = scratch.save(
            edges.join(reached[-1].select(F.col("v").alias("b")), "b")
            .select(F.col("a").alias("v"), "origin")
            .distinct()
            .join(known.select("v"), "v", "left_anti"),
            n=F.count(F.lit(1)),
        )
        if not seen["n"]:
            return known
        reached.append(found)
        if len(reached) > 8:
            # the newest step stays apart, the earlier ones become one table
            reached = [scratch.table(known), found]


def circular_flow_groups(edges: DataFrame) -> DataFrame:
    """``(vertexid, groupid, size)`` for every graph vertex.

    ``groupid`` is the smallest vertex of the group.  A party on no circle with
    others is a group of its own; self-loops and repeated edges change nothing.
    """
    scratch = Scratch(edges.sparkSession, "circular-flows")
    left = edges.select(F.col("sourceid").alias("a"), F.col("targetid").alias("b")).where("a != b").distinct()
    groups, chains = [], []
    while True:
        left, n, taken = _reduced(left, scratch)
        chains += taken
        if not n:
            break
        origins = scratch.table(_origins(left, scratch))
        inside = scratch.table(
            left.join(origins.withColumnRenamed("v", "a"), "a")
            .join(origins.select(F.col("v").alias("b"), F.col("origin").alias("other")), "b")
            .where(F.col("origin") == F.col("other"))
            .select("a", "b", "origin")
        )
        found = scratch.table(_returning(inside, scratch))
        groups.append(found)
        left = (
            inside.join(found.select(F.col("v").alias("a")), "a", "left_anti")
            .join(found.select(F.col("v").alias("b")), "b", "left_anti")
            .select("a", "b")
        )
    vertices = graph_vertices(edges)
    members = scratch.table(reduce(DataFrame.unionByName, groups)) if groups else None
    # the ends of a chain may lie in chains that were taken out later
    for parties in reversed(chains):
        if members is not None:
            end = lambda name: members.select(F.col("v").alias(name), F.col("origin").alias(f"{name}_origin"))
            parties = (
                parties.join(end("first"), "first", "left")
                .join(end("last"), "last", "left")
                .select("v", F.coalesce("first_origin", "first").alias("first"), F.coalesce("last_origin", "last").alias("last"))
            )
        circling = parties.where(F.col("first") == F.col("last")).select("v", F.col("first").alias("origin"))
        members = scratch.table(circling if members is None else members.unionByName(circling))
    if members is None:
        return vertices.select("vertexid", F.col("vertexid").alias("groupid"), F.lit(1).cast("bigint").alias("size"))
    placed = scratch.table(
        vertices.join(members, F.col("vertexid") == F.col("v"), "left").select("vertexid", F.coalesce("origin", "vertexid").alias("origin"))
    )
    groups = scratch.table(placed.groupBy("origin").agg(F.min("vertexid").alias("groupid"), F.count(F.lit(1)).alias("size")))
    return placed.join(groups, "origin").select("vertexid", "groupid", "size")
