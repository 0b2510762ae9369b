"""Daily deliveries of intrabank transfers, and the ways that money takes through them.

A delivery may re-send a transfer of an earlier one with other content.  The
version of the latest delivery counts, in whatever order deliveries are
applied, so applying one again changes nothing.  Versions that give no edge
are remembered as well: they keep older versions from coming back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import party_id
from transfergraph.operators.transfers import EDGE_COLUMNS, INTRABANK_PROJECTION, project_transfers
from transfergraph.session import Scratch
from transfergraph.sources.channels import INTRABANK

INTRABANK_DAILY = replace(
    INTRABANK,
    table="intrabankdaily",
    columns=(*INTRABANK.columns, ("transfertime", "timestamp"), ("deliveryno", "bigint")),
)
_VERSION = ("deliveryno", "isactive", "transfertime", "sourceid", "targetid", "weight", "resource")


def delivered_versions(feed: DataFrame) -> DataFrame:
    """One row per delivered row: its edge, ids 0 where it gives none, with status, time and delivery number."""
    transfers = project_transfers(feed, INTRABANK_PROJECTION, keep=("isactive", "transfertime", "deliveryno"))
    return transfers.select(*EDGE_COLUMNS, "isactive", "transfertime", "deliveryno")


def merge_versions(delivered: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """The latest version of every transfer, delivered or saved by an earlier merge."""
    versions = delivered if saved is None else saved.unionByName(delivered)
    latest = versions.groupBy("resourceid").agg(F.max(F.struct(*_VERSION)).alias("version"))
    return latest.select("resourceid", "version.*").select(*delivered.columns)


def trace_funds(edges: DataFrame, account: int) -> DataFrame:
    """``(vertexid, reachedat, transferid)``: whom funds of an account could have reached, and when at the earliest.

    A transfer carries funds if it leaves the account itself, or a party that
    funds had reached strictly earlier.  ``transferid`` is the transfer that
    arrived first, the smallest id on ties.  Transfers without a time are left out.

    Every round follows the transfers of the parties whose time improved in the round before.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark, "trace-funds")
    start = spark.range(1).select(party_id(F.lit(str(account))).alias("startid")).first()["startid"]
    timed = scratch.table(
        edges.where(F.col("transfertime").isNotNull() & (F.col("targetid") != start)).select(
            "sourceid", F.col("targetid").alias("vertexid"), F.struct("transfertime", "resourceid").alias("arrival")
        )
    )
    found = timed.where(F.col("sourceid") == start).groupBy("vertexid").agg(F.min("arrival").alias("arrival"))
    reached, seen = scratch.save(found.withColumn("improved", F.lit(True)), n=F.count(F.lit(1)))
    while seen["n"]:
        senders = reached.where("improved").select(
            F.col("vertexid").alias("sourceid"), F.col("arrival.transfertime").alias("since")
        )
        carried = timed.join(senders, "sourceid").where(F.col("arrival.transfertime") > F.col("since"))
        known = reached.select("vertexid", "arrival", F.col("arrival.transfertime").alias("before"))
        following = (
            known.unionByName(carried.select("vertexid", "arrival", F.lit(None).cast("timestamp").alias("before")))
            .groupBy("vertexid")
            .agg(F.min("arrival").alias("arrival"), F.min("before").alias("before"))
            .select(
                "vertexid",
                "arrival",
                (F.col("before").isNull() | (F.col("arrival.transfertime") < F.col("before"))).alias("improved"),
            )
        )
        previous = reached
        reached, seen = scratch.save(following, n=F.count_if("improved"))
        scratch.drop(previous)
    return reached.select(
        "vertexid", F.col("arrival.transfertime").alias("reachedat"), F.col("arrival.resourceid").alias("transferid")
    )
