"""Dense cores: how tightly the most tightly linked group around each party is knit.

The k-core of a graph is what is left when parties with fewer than k neighbours are taken away again
and again.  Core numbers are found from all sides at once (Montresor et al., *Distributed
k-Core Decomposition*, 2013): every party starts with its number of neighbours and lowers it to the largest
k for which k neighbours have at least k, until nothing changes.  Only counts per value are shuffled, and
only for parties with a neighbour whose number fell.  That would take n/2 rounds for a loose chain of n parties, so
chains with a loose end are taken away whole before.

The groups of all cores come from one run of the component search, over one copy of each party per
core that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transfergraph.operators.components import star_forest
from transfergraph.operators.graph import graph_vertices, simple_undirected
from transfergraph.session import Scratch


# Times that single loose ends are taken away before the search for whole chains.
TRIMS = 3


def _without(pairs: DataFrame, taken: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs with neither end among the parties ``taken`` (column ``v``)."""
    rest = scratch.table(
        pairs.join(taken.select(F.col("v").alias("a")), "a", "left_anti")
        .join(taken.select(F.col("v").alias("b")), "b", "left_anti")
        .select("a", "b")
    )
    scratch.drop(pairs, taken)
    return rest


def _without_loose_chains(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs of the 2-core: every chain with a loose end is taken away whole, until none is left.

    Such a chain leaves no more than one loose end where it was tied, and at least two must have been tied
    there for that, so the number of rounds grows with the logarithm of their number.
    """
    counted = lambda rest: rest.select(F.explode(F.array("a", "b")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("links"))
    for _ in range(TRIMS):
        pairs = _without(pairs, scratch.table(counted(pairs).where("links = 1").select("v")), scratch)
    while True:
        thin, seen = scratch.save(counted(pairs).where("links <= 2"), loose=F.count_if(F.col("links") == 1))
        if not seen["loose"]:
            scratch.drop(thin)
            return pairs
        side = lambda v: thin.select(F.col("v").alias(v))
        stars = star_forest(pairs.join(side("a"), "a").join(side("b"), "b").select(F.col("b").alias("x"), F.col("a").alias("y")))
        chains = scratch.table(
            thin.join(stars, F.col("v") == F.col("x"), "left").select("v", "links", F.coalesce("y", "v").alias("chain"))
        )
        loose = chains.where("links = 1").select("chain").distinct()
        taken = scratch.table(chains.join(loose, "chain", "left_semi").select("v"))
        pairs = _without(pairs, taken, scratch)
        scratch.drop(thin, chains)


def core_numbers(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """``(vertexid, core)`` for every end of the simple undirected ``pairs`` ``(a, b)``, with ``a < b``.

    Each round lowers at least one number, so the search ends.
    """
    knit = _without_loose_chains(scratch.table(pairs.select("a", "b")), scratch)
    links = scratch.table(knit.select("a", "b").unionByName(knit.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    state, seen = scratch.save(
        links.groupBy(F.col("a").alias("vertexid")).agg(F.count(F.lit(1)).cast("int").alias("core")).withColumn("fell", F.lit(True)),
        n=F.count(F.lit(1)),
    )
    downwards = Window.partitionBy("a", "own").orderBy(F.col("value").desc())
    while seen["n"]:
        fell = state.where("fell").select(F.col("vertexid").alias("b"))
        touched = scratch.table(links.join(fell, "b", "left_semi").select("a").distinct())
        values = (
            links.join(touched, "a", "left_semi")
            .join(state.select(F.col("vertexid").alias("b"), F.col("core").alias("other")), "b")
            .join(state.select(F.col("vertexid").alias("a"), F.col("core").alias("own")), "a")
            .groupBy("a", "own", F.least("own", "other").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        supported = F.least("value", F.sum("n").over(downwards)).cast("int")
        lowered = values.select("a", supported.alias("lower")).groupBy(F.col("a").alias("vertexid")).agg(F.max("lower").alias("lower"))
        following, seen = scratch.save(
            state.join(lowered, "vertexid", "left").select(
                "vertexid", F.coalesce("lower", "core").alias("core"), F.coalesce(F.col("lower") < F.col("core"), F.lit(False)).alias("fell")
            ),
            n=F.count_if("fell"),
        )
        scratch.drop(state, touched)
        state = following
    ends = pairs.select(F.explode(F.array("a", "b")).alias("vertexid")).distinct()
    numbers = scratch.table(
        ends.join(state.select("vertexid", "core"), "vertexid", "left").select("vertexid", F.coalesce("core", F.lit(1)).alias("core"))
    )
    scratch.drop(knit, links, state)
    return numbers


def dense_cores(edges: DataFrame) -> DataFrame:
    """``(vertexid, core, groupid)`` for every graph vertex.

    ``core`` is the largest k whose k-core holds the party, 0 without neighbours.  ``groupid`` is the
    smallest party that it reaches inside that core, itself included.
    """
    scratch = Scratch(edges.sparkSession, "cores")
    pairs = scratch.table(simple_undirected(edges))
    cores = core_numbers(pairs, scratch)
    # written once, so that the numbers given to the copies stay the same
    copies = scratch.table(
        cores.select("vertexid", F.explode(F.sequence(F.lit(1), "core")).alias("k"), "core").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    end = lambda side: cores.select(F.col("vertexid").alias(side), F.col("core").alias(f"core{side}"))
    shared = pairs.join(end("a"), "a").join(end("b"), "b")
    levels = shared.select("a", "b", F.explode(F.sequence(F.lit(1), F.least("corea", "coreb"))).alias("k"))
    copy = lambda side: copies.select(F.col("vertexid").alias(side), "k", F.col("copy").alias(f"copy{side}"))
    linked = levels.join(copy("a"), ["a", "k"]).join(copy("b"), ["b", "k"])
    stars = star_forest(linked.select(F.greatest("copya", "copyb").alias("x"), F.least("copya", "copyb").alias("y")))
    grouped = scratch.table(
        copies.join(stars, F.col("copy") == F.col("x"), "left").select("vertexid", "k", "core", F.coalesce("y", "copy").alias("centre"))
    )
    smallest = scratch.table(grouped.groupBy("centre").agg(F.min("vertexid").alias("groupid")))
    found = grouped.where(F.col("k") == F.col("core")).join(smallest, "centre").select("vertexid", "core", "groupid")
    return (
        graph_vertices(edges)
        .join(found, "vertexid", "left")
        .select("vertexid", F.coalesce("core", F.lit(0)).alias("core"), F.coalesce("groupid", "vertexid").alias("groupid"))
    )
