"""Money that an account only passes on, and senders who suddenly send far more than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transfergraph.session import Scratch

MAX_HOURS = 72
LEAST_SHARE = 0.9
MIN_TRANSFERS = 20
FACTOR = 10
# Rank error of the typical amount: one in so many transfers of a sender.
MEDIAN_ACCURACY = 1000


def _positive(weight: Column) -> Column:
    """A finite amount above 0 (Spark takes NaN for the largest number)."""
    return (weight > 0) & (weight < float("inf"))


def pass_through_transfers(edges: DataFrame, max_hours: int = MAX_HOURS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a transfer in and a later one out of the same party, soon after and of nearly the same amount.

    ``(vertexid, inid, outid, inweight, outweight, inat, outat)``; the transfer out follows strictly later, within
    ``max_hours``, and carries between ``least_share`` of the amount and all of it.  Edges need a
    ``transfertime``.  Self-loops, edges without a time and amounts that are not above 0 are left out.

    An interval join: time and amount are cut into spans as long as the allowed distance, so a transfer
    in can only meet those out in its own spans and the neighbouring ones.  The spans are part of the join key,
    which spreads the transfers of a busy party.
    """
    span = F.lit(max_hours * 3_600_000_000)
    slot = lambda micros: F.floor(micros / span)
    # rounding down a rising function keeps the order of amounts, so no pair at the edge of a span is lost
    size = lambda weight: F.floor(F.log(weight) / F.log(F.lit(1 / least_share)))
    usable = edges.where(
        (F.col("sourceid") != F.col("targetid")) & F.col("transfertime").isNotNull() & _positive(F.col("weight"))
    ).withColumn("micros", F.unix_micros("transfertime"))
    incoming = (
        usable.select(
            F.col("targetid").alias("vertexid"),
            F.col("resourceid").alias("inid"),
            F.col("weight").alias("inweight"),
            F.col("transfertime").alias("inat"),
            F.col("micros").alias("inmicros"),
        )
        .withColumn("slot", F.explode(F.sequence(slot(F.col("inmicros")), slot(F.col("inmicros") + span))))
        .withColumn("size", F.explode(F.sequence(size(F.lit(least_share) * F.col("inweight")), size(F.col("inweight")))))
    )
    outgoing = usable.select(
        F.col("sourceid").alias("vertexid"),
        F.col("resourceid").alias("outid"),
        F.col("weight").alias("outweight"),
        F.col("transfertime").alias("outat"),
        F.col("micros").alias("outmicros"),
        slot(F.col("micros")).alias("slot"),
        size(F.col("weight")).alias("size"),
    )
    waited = F.col("outmicros") - F.col("inmicros")
    return (
        incoming.join(outgoing, ["vertexid", "slot", "size"])
        .where((waited > 0) & (waited <= span))
        .where((F.col("outweight") <= F.col("inweight")) & (F.col("outweight") >= F.lit(least_share) * F.col("inweight")))
        .select("vertexid", "inid", "outid", "inweight", "outweight", "inat", "outat")
    )


def unusual_amounts(edges: DataFrame, min_transfers: int = MIN_TRANSFERS, factor: float = FACTOR) -> DataFrame:
    """Edges whose amount is more than ``factor`` times the typical one of their sender, with it as ``typical``.

    The typical amount is the median of a sender's positive amounts, up to a small error in rank.  It comes from
    quantile sketches, which every task builds for its own rows and which are merged, so a busy
    sender costs one small row a task.  Senders with fewer than ``min_transfers`` amounts have none.
    """
    counted = edges.where(_positive(F.col("weight")))
    typical = (
        counted.groupBy("sourceid")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("weight", 0.5, MEDIAN_ACCURACY).alias("typical"))
        .where(F.col("n") >= min_transfers)
        .select("sourceid", "typical")
    )
    # written before it is joined, so that Spark can split the rows of a busy sender
    known = Scratch(edges.sparkSession, "typical-amounts").table(typical)
    return counted.join(known, "sourceid").where(F.col("weight") > factor * F.col("typical")).select(*edges.columns, "typical")
