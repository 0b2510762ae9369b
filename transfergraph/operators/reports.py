"""Investigation reports over the transfer graph and its results.

All reports are single-pass aggregations or equi-joins on ids: partial
aggregation before every shuffle, no per-party collection except where the
report's output is itself a per-party set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transfergraph.session import Scratch

# Relative standard deviation of the HyperLogLog++ distinct-party sketches.
PARTY_COUNT_RSD = 0.005


def component_lookup(components: DataFrame) -> DataFrame:
    """Party-to-component pairs as decimal strings, one per graph vertex."""
    return components.select(
        F.col("vertexid").cast("string").alias("key"),
        F.col("componentid").cast("string").alias("value"),
    )


def component_members(components: DataFrame) -> DataFrame:
    """Every component with the set of its member ids (partially aggregated per task)."""
    return components.groupBy("componentid").agg(F.collect_list("vertexid").alias("members"))


def component_size_counts(components: DataFrame) -> DataFrame:
    """Number of vertices per component."""
    return components.groupBy("componentid").agg(F.count(F.lit(1)).alias("size"))


def component_sizes(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices, edge rows and total amount per component."""
    sizes = components.groupBy("componentid").agg(F.count(F.lit(1)).alias("vertices"))
    # summed per source first, so a busy party joins as one row
    sources = edges.groupBy("sourceid").agg(F.count(F.lit(1)).alias("edges"), F.sum("weight").alias("totalweight"))
    labelled = sources.join(components.withColumnRenamed("vertexid", "sourceid"), "sourceid")
    flows = labelled.groupBy("componentid").agg(
        F.sum("edges").alias("edges"), F.sum("totalweight").alias("totalweight")
    )
    return sizes.join(flows, "componentid", "left").select(
        "componentid",
        "vertices",
        F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.col("totalweight"), F.lit(0.0)).alias("totalweight"),
    )


def party_degrees(edges: DataFrame) -> DataFrame:
    """Out/in edge counts and amount sums per graph vertex (a self-loop counts both ways)."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("sourceid").alias("vertexid"), F.lit(True).alias("out"), F.col("weight").alias("w")),
                F.struct(F.col("targetid").alias("vertexid"), F.lit(False).alias("out"), F.col("weight").alias("w")),
            )
        )
    )
    return ends.groupBy("vertexid").agg(
        F.count(F.when(F.col("out"), 1)).alias("outdegree"),
        F.count(F.when(~F.col("out"), 1)).alias("indegree"),
        F.coalesce(F.sum(F.when(F.col("out"), F.col("w"))), F.lit(0.0)).alias("outweight"),
        F.coalesce(F.sum(F.when(~F.col("out"), F.col("w"))), F.lit(0.0)).alias("inweight"),
    )


def pair_flows(edges: DataFrame) -> DataFrame:
    """Edge rows and total amount per ordered (source, target) pair."""
    return edges.groupBy("sourceid", "targetid").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("weight").alias("totalweight")
    )


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks, ties broken by the smaller id, numbered from 1."""
    top = ranks.orderBy(F.col("rank").desc(), F.col("vertexid").asc()).limit(k)
    order = Window.orderBy(F.col("rank").desc(), F.col("vertexid").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "vertexid", "rank")


def component_leaders(components: DataFrame, ranks: DataFrame) -> DataFrame:
    """Highest-ranked member of each component (smaller id on ties) and its size."""
    best = components.join(ranks, "vertexid").groupBy("componentid").agg(
        F.min(F.struct((-F.col("rank")).alias("negrank"), F.col("vertexid"))).alias("best"),
        F.count(F.lit(1)).alias("size"),
    )
    return best.select(
        "componentid",
        F.col("best.vertexid").alias("leaderid"),
        (-F.col("best.negrank")).alias("leaderrank"),
        "size",
    )


def vertex_profiles(vertices: DataFrame, graph_vertex_ids: DataFrame) -> DataFrame:
    """One row per party id: any-account flag, account numbers, names, graph membership."""
    profiles = vertices.groupBy("vertexid").agg(
        F.max("vertexhasaccount").cast("int").alias("hasaccount"),
        F.collect_set(F.when(F.col("vertexaccountnumber") != 0, F.col("vertexaccountnumber"))).alias(
            "accountnumbers"
        ),
        F.collect_set("vertexname").alias("names"),
    )
    in_graph = graph_vertex_ids.select("vertexid", F.lit(True).alias("ingraph"))
    return profiles.join(in_graph, "vertexid", "left").select(
        "vertexid", "hasaccount", "accountnumbers", "names", F.coalesce(F.col("ingraph"), F.lit(False)).alias("ingraph")
    )


def hub_profiles(hub_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Hubs with their triangle counts, flags, account numbers and names."""
    return hub_rows.join(profiles, "vertexid").select(
        "vertexid", "triangles", "hasaccount", "accountnumbers", "names"
    )


def cross_channel_parties(edges: DataFrame, first: str = "Intrabank", second: str = "Kasoutgoing") -> DataFrame:
    """Parties at an end of edges of both channels, with per-channel edge counts."""
    ends = edges.where(F.col("resource").isin(first, second)).select(
        F.explode(F.array_distinct(F.array("sourceid", "targetid"))).alias("vertexid"), "resource"
    )
    counts = ends.groupBy("vertexid").agg(
        F.count(F.when(F.col("resource") == first, 1)).alias(f"{first.lower()}edges"),
        F.count(F.when(F.col("resource") == second, 1)).alias(f"{second.lower()}edges"),
    )
    return counts.where((F.col(f"{first.lower()}edges") > 0) & (F.col(f"{second.lower()}edges") > 0))


def self_loop_summary(edges: DataFrame) -> DataFrame:
    """Edge rows, self-loops and their share per channel."""
    return (
        edges.groupBy("resource")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.count(F.when(F.col("sourceid") == F.col("targetid"), 1)).alias("selfloops"),
        )
        .withColumn("share", F.col("selfloops") / F.col("edges"))
    )


def approx_party_counts(edges: DataFrame, rsd: float = PARTY_COUNT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct parties per channel and for all edges (``ALL``).

    The ``ALL`` row is a global aggregate, so it exists (as 0) even without edges.
    """
    ends = edges.select("resource", F.explode(F.array("sourceid", "targetid")).alias("vertexid"))
    estimate = F.approx_count_distinct("vertexid", rsd).cast("double").alias("estimate")
    per_channel = ends.groupBy("resource").agg(estimate)
    overall = ends.agg(F.lit("ALL").alias("resource"), estimate)
    return per_channel.unionByName(overall)


def component_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Parties whose group differs between two component labellings.

    Both inputs are ``(vertexid, componentid)``.  A party keeps its group when
    the set of parties sharing its label is the same on both sides, whatever
    the labels are; otherwise it is ``regrouped``.  Parties on one side only
    are ``new`` or ``gone``.  The test is exact and needs no member lists:
    the vertices of a (before, after) label cell are an unchanged group
    exactly when the cell's count equals the sizes of both components.  One
    full join labels the vertices, one partially aggregated count gives the
    cells, component sizes are sums over the (much smaller) cell table, and
    only the changed cells are joined back to the vertices, null-safely so the
    one-sided cells come along.  A component holding a large share of all
    parties is one skewed key of that last join (split by AQE), never one
    task holding its members.
    """
    scratch = Scratch(before.sparkSession, "component-changes")
    pairs = scratch.table(
        before.select("vertexid", F.col("componentid").alias("beforeid")).join(
            after.select("vertexid", F.col("componentid").alias("afterid")), "vertexid", "full"
        )
    )
    cells = pairs.groupBy("beforeid", "afterid").agg(F.count(F.lit(1)).alias("cell"))
    before_sizes = (
        cells.where(F.col("beforeid").isNotNull()).groupBy("beforeid").agg(F.sum("cell").alias("beforesize"))
    )
    after_sizes = cells.where(F.col("afterid").isNotNull()).groupBy("afterid").agg(F.sum("cell").alias("aftersize"))
    # written before the last join, so that Spark can split the rows of a giant component
    changed = scratch.table(
        cells.join(before_sizes, "beforeid", "left")
        .join(after_sizes, "afterid", "left")
        .select(
            F.col("beforeid").alias("cellbefore"),
            F.col("afterid").alias("cellafter"),
            "beforesize",
            "aftersize",
            F.when(F.col("beforeid").isNull(), "new")
            .when(F.col("afterid").isNull(), "gone")
            .when((F.col("cell") != F.col("beforesize")) | (F.col("cell") != F.col("aftersize")), "regrouped")
            .alias("change"),
        )
        .where(F.col("change").isNotNull())
    )
    on = F.col("beforeid").eqNullSafe(F.col("cellbefore")) & F.col("afterid").eqNullSafe(F.col("cellafter"))
    return pairs.join(changed, on).select("vertexid", "beforeid", "afterid", "beforesize", "aftersize", "change")
