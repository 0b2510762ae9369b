"""Feed validation: repeated deliveries, rejected rows and per-channel quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.functions.parsing import amount_is_readable
from transfergraph.operators.transfers import Projection, gate_column, project_transfers
from transfergraph.sources.channels import fill_defaults


def duplicate_rows(feed: DataFrame, id_column: str, tag: str) -> DataFrame:
    """Row ids delivered more than once: copies, and distinct whole rows among them.

    Whole rows are compared with nulls equal and text exact, by grouping on
    every column first (partially aggregated), then on the id.
    """
    whole = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        whole.groupBy(F.col(id_column).alias("resourceid"))
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
        .select(F.lit(tag).alias("resource"), "resourceid", "copies", "versions")
    )


def unresolved_transfers(feed: DataFrame, projection: Projection) -> DataFrame:
    """Rows that give no edge, with why: failed gate, or which end is unresolved."""
    transfers = project_transfers(feed.withColumn("_passes", gate_column(projection)), projection, keep=("_passes",))
    return transfers.where((F.col("sourceid") == 0) | (F.col("targetid") == 0)).select(
        "resource",
        "resourceid",
        F.when(~F.col("_passes"), "gate")
        .when((F.col("sourceid") == 0) & (F.col("targetid") == 0), "both")
        .when(F.col("sourceid") == 0, "source")
        .otherwise("target")
        .alias("reason"),
    )


def feed_quality(feed: DataFrame, projection: Projection) -> DataFrame:
    """One row of quality counts for a channel feed, bound to its schema but without the null fill.

    Whole rows are grouped first, as delivered, so repeats are counted from the group sizes
    (a null and a 0 state are two rows).  The null fill follows, and each distinct
    row is parsed and resolved only once.
    """
    channel = projection.channel
    whole = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    whole = fill_defaults(whole, [channel.fill_column])
    resolved = projection.source is not None and projection.target is not None
    rows = project_transfers(
        whole.withColumn("_passes", gate_column(projection) if resolved else F.lit(False))
        .withColumn("_bad", ~amount_is_readable(channel.amount_column)),
        projection,
        keep=("_n", "_passes", "_bad"),
    )
    n = F.col("_n")
    return rows.agg(
        F.lit(channel.tag).alias("resource"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
        F.count_distinct("resourceid").cast("bigint").alias("distinctids"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("exactrepeats"),
        F.coalesce(F.sum(F.when(F.col("_bad"), n)), F.lit(0)).cast("bigint").alias("badamounts"),
        F.coalesce(F.sum(F.when(F.col("_passes"), n)), F.lit(0)).cast("bigint").alias("passed"),
        F.coalesce(F.sum(F.when((F.col("sourceid") != 0) & (F.col("targetid") != 0), n)), F.lit(0))
        .cast("bigint")
        .alias("edges"),
    )
