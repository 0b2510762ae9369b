"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows_per_class`` labelled documents of each class.

    The ids are drawn by hash from the label table alone, held-out documents
    excluded, so the texts are scanned once against a short list of ids.  Of
    repeated labels the larger counts; null labels are skipped.
    """
    usable = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    order = F.xxhash64("doc_id")
    drawn = usable.where(F.col("label") == 1).orderBy(order, "doc_id").limit(rows_per_class)
    drawn = drawn.unionByName(usable.where(F.col("label") == 0).orderBy(order, "doc_id").limit(rows_per_class))
    # at most 2 * rows_per_class pairs of an id and a bit
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(
        F.broadcast(drawn), "doc_id"
    )
