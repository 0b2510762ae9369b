"""Communities of parties that mostly trade with each other, each small enough to review.

Modularity-driven local moving (the first half of Blondel et al., *Fast Unfolding of
Communities in Large Networks*, 2008) with a size limit.  Every party starts alone.  In each round half of
the parties, drawn by hash, ask to join the neighbouring community with the largest gain in modularity;
a community admits the best requests for which it has room.  Its room doubles from round to
round, up to the limit: groups that grow slowly rarely swallow each other over a single link.  The communities
found this way are then moved as wholes by the same rules, which joins small ones.

All weights are counts of transfers, so gains are the same in every run.  Links are summed
per pair and cached by one end; in a round they are shuffled once, to the other end, where the best move is
found.  One task reads all links of a busy account, as a stream in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from transfergraph.operators.components import connected_components
from transfergraph.operators.graph import graph_vertices
from transfergraph.session import Scratch

MAX_MEMBERS = 100
# Rounds of each level; a level ends early when nothing moves.
ROUNDS = (10, 6)


def _requests(links: DataFrame, state: DataFrame, total: int, limit: int, number: int) -> DataFrame:
    """``(node, size, target, gain, room)``: the best move of every node that gains by moving and may move in this round."""
    offered = state.select(
        F.col("node").alias("other"),
        F.col("community").alias("target"),
        F.col("community_degree").alias("target_degree"),
        F.col("community_size").alias("target_size"),
    )
    asking = state.where(F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0).drop("community_size")
    stays = F.col("target") == F.col("community")
    gain = lambda weight, rest: weight - F.col("degree").cast("double") * rest / (2 * total)
    # the links meet the communities where they lie, and travel once, to the node that asks
    towards = (
        links.join(offered, "other")
        .drop("other")
        .join(asking, "node")
        .where(stays | (F.col("target_size") + F.col("size") <= limit))
        .groupBy("node", "target", "target_degree", "target_size", *[c for c in asking.columns if c != "node"])
        .agg(F.sum("weight").alias("weight"))
    )
    move = F.struct(
        gain(F.col("weight"), F.col("target_degree")).alias("gain"),
        F.bitwise_not("target").alias("order"),
        (limit - F.col("target_size")).alias("room"),
    )
    best = towards.groupBy("node", "size", "degree", "community_degree").agg(
        F.max(F.when(~stays, move)).alias("move"),
        # a node without links inside its community has none to lose
        F.coalesce(F.max(F.when(stays, F.col("weight"))), F.lit(0)).alias("kept"),
    )
    return best.where(F.col("move.gain") > gain(F.col("kept"), F.col("community_degree") - F.col("degree"))).select(
        "node", "size", F.bitwise_not("move.order").alias("target"), "move.gain", "move.room"
    )


def _admitted(requests: DataFrame, limit: int) -> DataFrame:
    """``(node, target)``: the best requests for which each community has room."""
    by_gain = Window.partitionBy("target").orderBy(F.col("gain").desc(), "node")
    # a community takes no more nodes than its limit, so longer queues are cut before they are shuffled
    queue = requests.withColumn("place", F.row_number().over(by_gain)).where(F.col("place") <= limit)
    return queue.withColumn("taken", F.sum("size").over(by_gain)).where(F.col("taken") <= F.col("room")).select("node", "target")


def _move_locally(scratch: Scratch, links: DataFrame, nodes: DataFrame, total: int, first_limit: int, limit: int, rounds: int) -> DataFrame:
    """``nodes`` (node, degree, size) with the ``community`` of each after local moving, and what that community sums up to."""
    state = scratch.table(
        nodes.select(
            "*", F.col("node").alias("community"), F.col("degree").alias("community_degree"), F.col("size").alias("community_size")
        )
    )
    within = Window.partitionBy("community")
    quiet = 0
    for number in range(rounds):
        room = min(limit, first_limit << number)
        admitted, seen = scratch.save(_admitted(_requests(links, state, total, room, number), room), n=F.count(F.lit(1)))
        if seen["n"]:
            following = scratch.table(
                state.join(admitted, "node", "left")
                .select("node", "degree", "size", F.coalesce("target", "community").alias("community"))
                .withColumns({f"community_{c}": F.sum(c).over(within) for c in ("degree", "size")})
            )
            scratch.drop(state)
            state = following
        scratch.drop(admitted)
        quiet = 0 if seen["n"] or room < limit else quiet + 1
        # either half of the nodes had its turn
        if quiet == 2:
            break
    return state


def _with_communities(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with the communities ``ca`` and ``cb`` of both ends."""
    end = lambda node, community: members.select(F.col("node").alias(node), F.col("community").alias(community))
    return pairs.join(end("a", "ca"), "a").join(end("b", "cb"), "b")


def party_communities(edges: DataFrame, max_members: int = MAX_MEMBERS, rounds: tuple[int, ...] = ROUNDS) -> DataFrame:
    """``(vertexid, communityid, members)`` for every graph vertex.

    No community has more than ``max_members`` parties, and its members are linked with each other
    inside it, so it lies within one component.  ``communityid`` is its smallest party.
    Parties that only trade with themselves are communities of one.
    """
    scratch = Scratch(edges.sparkSession, "communities")
    one_way = (
        edges.where(F.col("sourceid") != F.col("targetid"))
        .groupBy(F.least("sourceid", "targetid").alias("a"), F.greatest("sourceid", "targetid").alias("b"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    pairs, seen = scratch.save(one_way, total=F.coalesce(F.sum("weight"), F.lit(0)))
    members = scratch.table(graph_vertices(edges).select(F.col("vertexid").alias("node"), F.col("vertexid").alias("community")))
    for level, level_rounds in enumerate(rounds if seen["total"] else ()):
        # at first every party is a community
        ends = _with_communities(pairs, members) if level else pairs.select(F.col("a").alias("ca"), F.col("b").alias("cb"), "weight")
        both = ends.select(
            F.inline(
                F.array(
                    F.struct(F.col("ca").alias("node"), F.col("cb").alias("other"), "weight"),
                    F.struct(F.col("cb").alias("node"), F.col("ca").alias("other"), "weight"),
                )
            )
        )
        links = scratch.table(both.groupBy("node", "other").agg(F.sum("weight").alias("weight")))
        degrees = links.groupBy("node").agg(F.sum("weight").alias("degree"))
        sizes = members.groupBy(F.col("community").alias("node")).agg(F.count(F.lit(1)).alias("size"))
        nodes = sizes.join(degrees, "node", "left").select("node", "size", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
        # a fixed number of partitions, the one that the communities are shuffled into
        partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        between = links.where(F.col("node") != F.col("other")).repartition(partitions, "other").sortWithinPartitions("other")
        between = between.persist(StorageLevel.MEMORY_AND_DISK)
        state = _move_locally(scratch, between, nodes, seen["total"], max_members if level else 2, max_members, level_rounds)
        merged = state.select(F.col("node").alias("before"), F.col("community").alias("after"))
        following = scratch.table(
            members.join(merged, F.col("community") == F.col("before")).select("node", F.col("after").alias("community"))
        )
        between.unpersist()
        scratch.drop(members, links, state)
        members = following
    # a community that lost the member holding it together falls into its parts
    inside = (
        _with_communities(pairs, members)
        .where(F.col("ca") == F.col("cb"))
        .select(F.col("a").alias("sourceid"), F.col("b").alias("targetid"))
    )
    alone = members.select(F.col("node").alias("sourceid"), F.col("node").alias("targetid"))
    parts = scratch.table(connected_components(scratch.table(inside.unionByName(alone))))
    sizes = parts.groupBy("componentid").agg(F.count(F.lit(1)).alias("members"))
    return parts.join(sizes, "componentid").select("vertexid", F.col("componentid").alias("communityid"), "members")
