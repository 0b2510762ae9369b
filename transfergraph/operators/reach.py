"""How many parties money from a party can reach within a few transfers.

Every party keeps a distinct-count sketch of the parties reached so far.  In each step
the sketches travel back along the edges and are merged, so the sets themselves are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.operators.graph import graph_vertices
from transfergraph.session import Scratch

STEPS = 4
# 2**12 registers a sketch: a standard error of 1.6 %.  Sketches of few parties are exact and take a few bytes.
SKETCH_BITS = 12


def party_reach(edges: DataFrame, steps: int = STEPS) -> DataFrame:
    """``(vertexid, reach)``: about how many other parties a path of one to ``steps`` edges leads to."""
    scratch = Scratch(edges.sparkSession, "reach")
    links = scratch.table(edges.where(F.col("sourceid") != F.col("targetid")).select("sourceid", "targetid").distinct())
    start = graph_vertices(edges).groupBy("vertexid").agg(F.hll_sketch_agg("vertexid", SKETCH_BITS).alias("reached"))
    own = scratch.table(start)
    known = own
    for _ in range(steps):
        # written before it is joined, so that Spark can split the links of a busy party
        passed = links.join(known, F.col("targetid") == F.col("vertexid")).select(F.col("sourceid").alias("vertexid"), "reached")
        following = scratch.table(own.unionByName(passed).groupBy("vertexid").agg(F.hll_union_agg("reached").alias("reached")))
        if known is not own:
            scratch.drop(known)
        known = following
    # every sketch holds the party itself
    return known.select("vertexid", (F.hll_sketch_estimate("reached") - 1).cast("double").alias("reach"))
