"""Intrabank transfers as a stream of arriving feed files.

Three Structured Streaming jobs share one source: the intrabank feed folder (or
glob) read with its declared schema.  Each records its progress in its own
checkpoint location, so a stopped job resumes where it left off and a replayed
micro-batch leaves its sink unchanged:

* :func:`stream_edges` appends resolved edges to a parquet folder through the
  file sink, whose commit log makes every micro-batch land exactly once.
* :func:`stream_vertex_merge` merges each batch's vertex rows into a vertex
  table, inserting only rows not already present (an anti-join on all four
  columns with nulls equal), so replays and batch boundaries change nothing.
* :func:`stream_component_labels` keeps a table of label changes: each batch
  links its new edges to the current labels of the parties they touch, finds
  the merged components of that small graph, and writes new labels for the
  parties of the affected components only.  Labels only ever decrease, since
  components only merge, so a party's current label is its smallest one.

Each function runs the stream until the files present have been processed
(``availableNow``) and returns the sink as a batch DataFrame; pass
``available_now=False`` to get the running query instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transfergraph.operators.components import connected_components
from transfergraph.operators.graph import graph_edges
from transfergraph.operators.transfers import (
    INTRABANK_PROJECTION,
    VERTEX_COLUMNS,
    project_transfers,
    transfer_edges,
    transfer_vertices,
    valid_edges,
    valid_vertices,
)
from transfergraph.session import Scratch
from transfergraph.sources.channels import INTRABANK, bind_schema, fill_defaults

VERTEX_DDL = "vertexid bigint, vertexhasaccount int, vertexaccountnumber bigint, vertexname string"
LABEL_DDL = "vertexid bigint, componentid bigint, batch bigint"


def read_intrabank_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The intrabank feed as a stream of appended parquet files, bound and null-filled."""
    # a delivery may carry any date: without this, files a week older than the newest one seen are skipped
    reader = spark.readStream.schema(INTRABANK.ddl).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    return fill_defaults(bind_schema(raw, INTRABANK), [INTRABANK.fill_column])


def _finish(query: StreamingQuery, available_now: bool) -> None:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def stream_edges(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Append the resolved edges of arriving intrabank rows to a parquet folder, exactly once."""
    feed = read_intrabank_stream(spark, source, max_files_per_trigger)
    edges = valid_edges(transfer_edges(project_transfers(feed, INTRABANK_PROJECTION)))
    writer = edges.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).outputMode("append").start()
    if not available_now:
        return query
    _finish(query, True)
    return spark.read.schema("sourceid bigint, targetid bigint, weight double, resource string, resourceid bigint").parquet(sink)


def _ensure_table(spark: SparkSession, path: str, ddl: str, partition: str | None = None) -> None:
    """Create an empty parquet table folder (appending no rows leaves an existing one as it is)."""
    writer = spark.createDataFrame([], ddl).write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path)


def stream_vertex_merge(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Merge the parties of arriving intrabank rows into a vertex table, insert-only."""
    _ensure_table(spark, table, VERTEX_DDL)
    feed = read_intrabank_stream(spark, source, max_files_per_trigger)
    vertices = valid_vertices(transfer_vertices(project_transfers(feed, INTRABANK_PROJECTION)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.select(*VERTEX_COLUMNS).distinct().persist()
        # only rows of the batch's parties take part in the comparison of all columns
        touched = fresh.select("vertexid").distinct()
        present = _read_or_empty(session, table, VERTEX_DDL).join(touched, "vertexid", "left_semi")
        same = [fresh[c].eqNullSafe(present[c]) for c in VERTEX_COLUMNS]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        fresh.join(present, cond, "left_anti").write.mode("append").parquet(table)
        fresh.unpersist()

    writer = vertices.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if not available_now:
        return query
    _finish(query, True)
    return _read_or_empty(spark, table, VERTEX_DDL)


def latest_labels(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The current label of every party (optionally as it was before a batch id)."""
    labels = _read_or_empty(spark, table, LABEL_DDL)
    if before is not None:
        labels = labels.where(F.col("batch") < before)
    return labels.groupBy("vertexid").agg(F.min("componentid").alias("componentid"))


def stream_component_labels(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Keep component labels of the intrabank graph current as transfers arrive."""
    _ensure_table(spark, table, LABEL_DDL, partition="batch")
    feed = read_intrabank_stream(spark, source, max_files_per_trigger)
    edges = graph_edges(valid_edges(transfer_edges(project_transfers(feed, INTRABANK_PROJECTION))))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        scratch = Scratch(session, "stream-labels")
        current = latest_labels(session, table, before=batch_id)
        new_edges = batch.select("sourceid", "targetid").distinct().persist()
        touched = new_edges.select(F.explode(F.array("sourceid", "targetid")).alias("vertexid")).distinct()
        # link every touched party to the label vertex of its current component
        anchors = current.join(touched, "vertexid").select(
            F.col("vertexid").alias("sourceid"), F.col("componentid").alias("targetid")
        )
        merged = scratch.table(connected_components(scratch.table(new_edges.unionByName(anchors))))
        moved = merged.where(F.col("vertexid") != F.col("componentid")).select(
            F.col("vertexid").alias("componentid"), F.col("componentid").alias("merged")
        )
        relabelled = current.join(moved, "componentid").select("vertexid", F.col("merged").alias("componentid"))
        added = merged.join(current, "vertexid", "left_anti")
        # materialise first: the changes are written into the table they were derived from
        changes = scratch.table(relabelled.unionByName(added))
        (
            changes.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(table)
        )
        scratch.drop(*[frame for frame, _ in scratch.saved])
        new_edges.unpersist()

    writer = edges.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if not available_now:
        return query
    _finish(query, True)
    return latest_labels(spark, table)
