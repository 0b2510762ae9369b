"""Exact duplicates, ignoring ASCII white space, by combining in three steps.

1. Each task combines the equal texts among its own rows (the partial aggregation).
2. The results are merged by digest and salt.  The salt spreads the copies of
   one text over several tasks, whatever their number.
3. The winners of the salts are combined per digest.

All steps group by the whole text beside its digest, so texts are equal only
if their contents are.  The classes are then attached to the documents by
the digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.session import Scratch

SALTS = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs``.

    Of equal texts the row with the most code points stays, then the smallest
    doc_id.  A null text counts as empty.  A null doc_id comes after all
    others; a group of such rows alone has a null ``keep_id``.  Repeated rows count one by one,
    and all rows with the id that stays are kept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.char_length(text).alias("points"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
    ).withColumn("digest", F.sha2("content", 256))
    # the complement turns the smallest id into the largest, without overflow
    rank = F.struct("points", F.col("doc_id").isNotNull().alias("named"), F.bitwise_not("doc_id").alias("order"))
    salted = (
        read.withColumn("salt", F.pmod(F.xxhash64("doc_id", "points"), F.lit(salts)))
        .groupBy("digest", "salt", "content")
        .agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n"))
    )
    classes = Scratch(docs.sparkSession, "exact-dedup").table(
        salted.groupBy("digest", "content")
        .agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        .select("digest", F.bitwise_not("best.order").alias("keep_id"), "group_size")
    )
    return read.select("doc_id", "digest").join(classes, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
