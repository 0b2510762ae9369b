"""Weakly connected components, labelled by the smallest (signed) vertex id.

Plain min-label propagation needs as many rounds as the graph's diameter, and
transfer chains are long.  This contracts the graph instead (Bögeholz, Brand
and Todor, *In-database Connected Component Analysis*, ICDE 2020): in each round every
vertex joins the neighbour, or itself, that comes first in an order drawn anew for the
round, and the next round works on the links between the groups so formed.  At least
a quarter of the vertices of a chain goes in an average round, so all rounds
together move little more than the first few.  Finally every vertex follows its
groups from round to round.

Every step is a grouped ``min``, partially aggregated before the shuffle, and
an equi-join of the links with those minima.  The minima are written before
they are joined: Spark splits the rows of a busy vertex over many tasks only
where both join inputs are shuffled for that join alone.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.operators.graph import graph_vertices, simple_undirected
from transfergraph.session import Scratch


def _joined(links: DataFrame, number: int) -> DataFrame:
    """``(v, into)``: the first vertex of v's closed neighbourhood in the order of round ``number``."""
    # ids with some of their bits flipped are ordered differently, and flipping them again gives the ids back
    flips = F.lit(random.Random(number).getrandbits(64) - 2**63).cast("bigint")
    flipped = lambda v: F.col(v).bitwiseXOR(flips)
    both = links.select("x", "y").unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y")))
    first = both.groupBy("x").agg(F.min(flipped("y")).alias("first"))
    return first.select(F.col("x").alias("v"), F.least("first", flipped("x")).bitwiseXOR(flips).alias("into"))


def star_forest(pairs: DataFrame) -> DataFrame:
    """``(x, y)``: every linked vertex but the centres, with the smallest vertex it can reach.

    ``pairs`` has bigint columns ``x > y``.  The loop ends when no link is left
    between groups, so it needs no round limit.
    """
    scratch = Scratch(pairs.sparkSession, "components")
    links, seen = scratch.save(pairs.select("x", "y"), n=F.count(F.lit(1)))
    rounds = []
    while seen["n"] or not rounds:
        joined = scratch.table(_joined(links, len(rounds)))
        rounds.append(joined)
        end = lambda old, new: joined.select(F.col("v").alias(old), F.col("into").alias(new))
        between = links.join(end("x", "a"), "x").join(end("y", "b"), "y").where(F.col("a") != F.col("b"))
        following, seen = scratch.save(
            between.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct(), n=F.count(F.lit(1))
        )
        scratch.drop(links)
        links = following
    group = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = group.select(F.col("v").alias("into"), F.col("into").alias("last"))
        group = earlier.join(later, "into", "left").select("v", F.coalesce("last", "into").alias("into"))
    members = scratch.table(group)
    smallest = scratch.table(members.groupBy("into").agg(F.min("v").alias("y")))
    stars = scratch.table(members.join(smallest, "into").where(F.col("v") != F.col("y")).select(F.col("v").alias("x"), "y"))
    scratch.drop(links, members, smallest, *rounds)
    return stars


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertexid, componentid)`` for every graph vertex; direction is ignored.

    A vertex with only self-loops is its own component.
    """
    stars = star_forest(simple_undirected(edges).select(F.col("b").alias("x"), F.col("a").alias("y")))
    return (
        graph_vertices(edges)
        .join(stars, F.col("vertexid") == F.col("x"), "left")
        .select("vertexid", F.coalesce("y", "vertexid").alias("componentid"))
    )
