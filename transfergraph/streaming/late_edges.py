"""Transfers that are booked late, collected from a stream of daily deliveries.

Every delivery has a watermark: the latest transfer time in all earlier deliveries, less a delay.
Edges older than the watermark of their delivery go to a sink of their own.  Deliveries may
arrive in any order and in any portions.  A watermark can only rise when more of the earlier deliveries
arrive, so edges once found late stay late; edges of older batches that a risen watermark has passed are
added then.

Besides the stream's own progress, a batch leaves four small-to-medium tables under its number: the
latest time of each delivery, the first delivery of each transfer, the timed edges, and the late
ones.  A repeated batch replaces what it wrote before, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transfergraph.operators.deliveries import INTRABANK_DAILY
from transfergraph.operators.transfers import EDGE_COLUMNS, INTRABANK_PROJECTION, project_transfers, valid_edges
from transfergraph.session import Scratch
from transfergraph.sources.channels import bind_schema, fill_defaults

DELAY = "7 days"
_EDGE = "sourceid bigint, targetid bigint, weight double, resource string, resourceid bigint, transfertime timestamp, deliveryno bigint"
TABLES = {
    "times": "deliveryno bigint, latest timestamp",
    "firsts": "resourceid bigint, firstdelivery bigint",
    "edges": _EDGE,
    "late": _EDGE,
}


def read_daily_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily intrabank deliveries as a stream of arriving Parquet files."""
    # files may be of any age: a delivery can come in weeks after newer ones
    reader = spark.readStream.schema(INTRABANK_DAILY.ddl).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return fill_defaults(bind_schema(reader.parquet(source), INTRABANK_DAILY), [INTRABANK_DAILY.fill_column])


class LateEdges:
    """The tables of one stream, below ``home``."""

    def __init__(self, spark: SparkSession, home: str, delay: str = DELAY):
        self.spark, self.home, self.delay = spark, home, delay
        for name, ddl in TABLES.items():
            # appending no rows creates the table or leaves it as it is
            self.spark.createDataFrame([], f"{ddl}, batch bigint").write.mode("append").partitionBy("batch").parquet(f"{home}/{name}")

    def read(self, name: str, condition: Column | None = None) -> DataFrame:
        table = self.spark.read.schema(f"{TABLES[name]}, batch bigint").parquet(f"{self.home}/{name}")
        return (table if condition is None else table.where(condition)).drop("batch")

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        (
            rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{self.home}/{name}")
        )

    def watermarks(self, condition: Column | None = None) -> DataFrame:
        """``(deliveryno, watermark)``, one row per delivery seen; null where no earlier delivery has a time."""
        days = self.read("times", condition).groupBy("deliveryno").agg(F.max("latest").alias("latest"))
        # one row a day, so a single task orders them
        earlier = Window.orderBy("deliveryno").rowsBetween(Window.unboundedPreceding, -1)
        return days.select("deliveryno", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {self.delay}")).alias("watermark"))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of transfers with their delivery and time."""
        scratch = Scratch(self.spark, "late-edges")
        rows = scratch.table(batch)
        self._write(rows.groupBy("deliveryno").agg(F.max("transfertime").alias("latest")), "times", batch_id)
        self._write(rows.groupBy("resourceid").agg(F.min("deliveryno").alias("firstdelivery")), "firsts", batch_id)
        timed = valid_edges(rows).where(F.col("transfertime").isNotNull())
        self._write(timed, "edges", batch_id)

        before = self.watermarks(F.col("batch") < batch_id).withColumnRenamed("watermark", "previous")
        now = scratch.table(self.watermarks(F.col("batch") <= batch_id).join(before, "deliveryno", "left"))
        late = timed.join(now, "deliveryno").where(F.col("transfertime") < F.col("watermark"))
        risen = now.where(F.col("watermark") > F.coalesce("previous", F.lit(0).cast("timestamp")))
        passed = (
            self.read("edges", F.col("batch") < batch_id)
            .join(risen, "deliveryno")
            .where(F.col("transfertime") < F.col("watermark"))
            .where(F.col("previous").isNull() | (F.col("transfertime") >= F.col("previous")))
        )
        columns = [*EDGE_COLUMNS, "transfertime", "deliveryno"]
        self._write(late.select(*columns).unionByName(passed.select(*columns)), "late", batch_id)
        scratch.drop(rows, now)

    def result(self) -> DataFrame:
        """All late edges so far, with the watermark of their delivery and whether an earlier one had the same transfer."""
        firsts = self.read("firsts").groupBy("resourceid").agg(F.min("firstdelivery").alias("firstdelivery"))
        return (
            self.read("late")
            .join(self.watermarks(), "deliveryno")
            .join(firsts, "resourceid")
            .select(
                *EDGE_COLUMNS, "transfertime", "deliveryno", "watermark", (F.col("firstdelivery") < F.col("deliveryno")).alias("resend")
            )
        )


def stream_late_edges(
    spark: SparkSession,
    source: str,
    home: str,
    delay: str = DELAY,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Collect the late edges of arriving deliveries below ``home``.

    ``(sourceid, targetid, weight, resource, resourceid, transfertime, deliveryno, watermark, resend)``, one row for every
    delivered row that gives an edge and is older than its delivery's watermark; copies and re-sends count.
    Rows without a time are never late.  With ``available_now=False`` the running query is returned.
    """
    tables = LateEdges(spark, home, delay)
    feed = read_daily_stream(spark, source, max_files_per_trigger)
    transfers = project_transfers(feed, INTRABANK_PROJECTION, keep=("transfertime", "deliveryno"))
    rows = transfers.select(*EDGE_COLUMNS, "transfertime", "deliveryno")
    writer = rows.writeStream.foreachBatch(tables.add).option("checkpointLocation", f"{home}/progress")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if not available_now:
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables.result()
