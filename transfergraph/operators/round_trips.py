"""Money that returns to its sender: short circles of transfers, each later than the one before.

Following transfers from every party would pass busy accounts again and again, and each visit pairs all
their transfers in with all those out.  So a circle is looked for only from its busiest party, and
its other parties are less busy.  Seen from there the times may fall once, where the circle really
begins.  One half of a circle is followed forwards, the other backwards, and the halves are joined
where they meet.  Each step drops ways that fall twice or take too long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transfergraph.session import Scratch

MAX_DAYS = 30
MAX_TRANSFERS = 5


def _falls(times: Column, closed: bool = False) -> Column:
    """How often a transfer is not later than the one before it; ``closed`` compares the first with the last as well."""
    after = F.concat(times, F.slice(times, 1, 1)) if closed else times
    steps = F.zip_with(F.slice(after, F.lit(1), F.size(after) - 1), F.slice(after, F.lit(2), F.size(after) - 1), lambda a, b: b <= a)
    return F.size(F.filter(steps, lambda fell: fell))


def _possible(way: DataFrame, span: int) -> DataFrame:
    times = F.col("times")
    return way.where((_falls(times) <= 1) & (F.array_max(times) - F.array_min(times) <= span))


def _longer(way: DataFrame, steps: DataFrame, forwards: bool, span: int) -> DataFrame:
    """Ways one transfer longer, over parties less busy than where they started."""
    here, there = ("sourceid", "targetid") if forwards else ("targetid", "sourceid")
    rank = "targetrank" if forwards else "sourcerank"
    join = (lambda old, new: F.concat(old, F.array(new))) if forwards else (lambda old, new: F.concat(F.array(new), old))
    onward = way.join(steps, F.col("at") == F.col(here)).where(
        (F.col(rank) < F.col("busiest")) & ~F.array_contains("parties", F.col(there))
    )
    return _possible(
        onward.select(
            "start",
            "busiest",
            F.col(there).alias("at"),
            join(F.col("parties"), F.col(there)).alias("parties"),
            join(F.col("ids"), F.col("resourceid")).alias("ids"),
            join(F.col("times"), F.col("micros")).alias("times"),
        ),
        span,
    )


def round_trips(edges: DataFrame, max_transfers: int = MAX_TRANSFERS, max_days: int = MAX_DAYS) -> DataFrame:
    """``(transferids, vertexid, startedat, returnedat)`` of every circle of two to ``max_transfers`` transfers.

    Times rise strictly from transfer to transfer, the last one is at most ``max_days`` times 24 hours after the
    first, and no party but the first is visited twice.  Edges need a ``transfertime``; those without one and self-loops are left out.
    """
    span = max_days * 86_400_000_000
    scratch = Scratch(edges.sparkSession, "round-trips")
    timed = scratch.table(
        edges.where((F.col("sourceid") != F.col("targetid")) & F.col("transfertime").isNotNull()).select(
            "sourceid", "targetid", "resourceid", F.unix_micros("transfertime").alias("micros")
        )
    )
    ranks = scratch.table(
        timed.select(F.explode(F.array("sourceid", "targetid")).alias("party"))
        .groupBy("party")
        .agg(F.struct(F.count(F.lit(1)).alias("n"), F.col("party").alias("id")).alias("rank"))
    )
    end = lambda side: ranks.select(F.col("party").alias(f"{side}id"), F.col("rank").alias(f"{side}rank"))
    steps = scratch.table(timed.join(end("source"), "sourceid").join(end("target"), "targetid"))

    def first(forwards: bool) -> DataFrame:
        start, there = ("source", "target") if forwards else ("target", "source")
        return steps.where(F.col(f"{there}rank") < F.col(f"{start}rank")).select(
            F.col(f"{start}id").alias("start"),
            F.col(f"{start}rank").alias("busiest"),
            F.col(f"{there}id").alias("at"),
            F.array(f"{there}id").alias("parties"),
            F.array("resourceid").alias("ids"),
            F.array("micros").alias("times"),
        )

    out, back = [scratch.table(first(True))], [scratch.table(first(False))]
    while len(out) < (max_transfers + 1) // 2:
        out.append(scratch.table(_longer(out[-1], steps, True, span)))
    while len(back) < max_transfers // 2:
        back.append(scratch.table(_longer(back[-1], steps, False, span)))

    found = None
    for length in range(2, max_transfers + 1):
        second = back[length // 2 - 1].select(
            "start", "at", F.col("parties").alias("rest"), F.col("ids").alias("more"), F.col("times").alias("later")
        )
        # the halves share the party where they meet and no other
        met = out[(length + 1) // 2 - 1].join(second, ["start", "at"]).where(F.size(F.array_intersect("parties", "rest")) == 1)
        circle = met.select(
            F.concat(F.array("start"), "parties", F.slice("rest", F.lit(2), F.size("rest"))).alias("parties"),
            F.concat("ids", "more").alias("ids"),
            F.concat("times", "later").alias("times"),
        )
        found = circle if found is None else found.unionByName(circle)
    begun = F.array_position("times", F.array_min("times")).cast("int")
    turned = F.concat(F.slice("ids", begun, F.size("ids")), F.slice("ids", F.lit(1), begun - 1))
    return (
        found.where((_falls(F.col("times"), closed=True) == 1) & (F.array_max("times") - F.array_min("times") <= span))
        .select(
            turned.alias("transferids"),
            F.get("parties", begun - 1).alias("vertexid"),
            F.timestamp_micros(F.array_min("times")).alias("startedat"),
            F.timestamp_micros(F.array_max("times")).alias("returnedat"),
        )
    )
