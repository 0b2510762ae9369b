"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, targets are shared out by weight, and each source
gets a repetition rate: its target over its size.  A document then appears
``floor(rate)`` times, and once more with a probability equal to the fraction.
Copies are always whole.

The extra copies are drawn systematically.  The documents of a source lie on a
circle in the order of their hashes, each as long as its words, and those that
begin within one arc are drawn.  The arc covers the fraction of the circle and
starts at a place hashed from the source.  So every document has the same
chance whatever its size, the total misses its target by less than the largest
document, and reruns agree.  Repeated rows have one hash and are drawn together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transfergraph.session import Scratch

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_RATE = 2.0
SEED = 17
# The hashes are cut into 2 ** BLOCK_BITS blocks to find the ends of an arc.
BLOCK_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _with_weights(sources: DataFrame, weights: tuple[float, ...], scratch: Scratch) -> DataFrame:
    """Number the sources in code point order, null last, and deal out the weights in turn.

    Sources are range-partitioned, numbered within each partition and shifted
    by the sizes of the partitions before it.
    """
    order = [F.col("source").isNull(), F.col("source")]
    placed = scratch.table(sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = 0
    shift = {}
    for row in placed.groupBy("part").count().orderBy("part").collect():
        shift[row["part"]] = before
        before += row["count"]
    shifts = F.create_map(*[F.lit(x) for pair in shift.items() for x in pair]) if shift else F.create_map(F.lit(0), F.lit(0))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1 + shifts[F.col("part")]
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    return placed.select("source", "source_size", dealt[(place % len(weights)).cast("int")].alias("weight"))


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    The targets sum to ``total_share`` of all sizes.  A target stops at
    ``max_rate`` times its source's size; the excess is shared again among the others
    by weight until none is above.
    """
    if total_share > max_rate:
        raise ValueError("the sources cannot fill a total above max_rate times their size")
    scratch = Scratch(sizes.sparkSession, "source-mix")
    summed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.table(_with_weights(summed, weights, scratch))
    limit = F.col("source_size") * float(max_rate)
    per_weight, full = 0.0, None
    while True:
        over = limit < F.col("weight") * per_weight if full is not None else F.lit(False)
        now = sources.agg(
            F.sum("source_size").alias("all"),
            F.count_if(over).alias("full"),
            F.sum(F.when(over, limit)).alias("taken"),
            F.sum(F.when(~over, F.col("weight"))).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full = now["full"]
        per_weight = (total_share * now["all"] - (now["taken"] or 0.0)) / now["open"]
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * per_weight).alias("target"))


def _with_arcs(targets: DataFrame, drawn: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` copies and the arc ``after`` .. ``until`` of hashes that get one more.

    ``drawn`` has ``(source, size, draw)`` per document.  Words are summed per
    block of hashes first; only the blocks with an end of an arc are read one by one.
    An end is the last hash whose document begins before it, null if none does.
    """
    words = F.col("source_size")
    rate = F.when(words > 0, F.col("target") / words).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64("source", F.lit(SEED)), F.lit(1 << 53)) / float(1 << 53) * words
    end = F.col("start") + (F.col("rate") - F.col("whole")) * words
    arcs = (
        targets.withColumn("rate", rate)
        .withColumn("whole", F.floor("rate"))
        .withColumn("start", start)
        .withColumn("wraps", end >= words)
        .withColumn("end", F.when(F.col("wraps"), end - words).otherwise(end))
    )
    ends = arcs.select(
        F.col("source").alias("of"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(c).alias("place")) for i, c in enumerate(("start", "end"))])).alias("at"),
    ).select("of", "at.*")
    placed = drawn.where("size > 0").withColumn("block", F.shiftright("draw", 64 - BLOCK_BITS))

    def before(*keys: str, order: str) -> Column:
        return F.sum("size").over(Window.partitionBy(*keys).orderBy(order)) - F.col("size")

    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("size")).withColumn("before", before("source", order="block"))
    split = (
        ends.join(blocks, F.col("of").eqNullSafe(F.col("source")) & (F.col("before") < F.col("place")))
        .groupBy("of", "side", "place")
        .agg(F.max(F.struct("block", "before")).alias("last"))
        .select("of", "side", "place", F.col("last.block").alias("in_block"), F.col("last.before").alias("earlier"))
    )
    cuts = (
        placed.join(split, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
        .groupBy("of", "side", "place", "earlier", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", F.col("earlier") + before("of", "side", order="draw"))
        .where(F.col("before") < F.col("place"))
        .groupBy("of")
        .agg(*[F.max(F.when(F.col("side") == i, F.col("draw"))).alias(c) for i, c in enumerate(("after", "until"))])
    )
    return arcs.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", "wraps", "after", "until"
    )


def _planned(docs: DataFrame, scratch: Scratch, **shares) -> DataFrame:
    """``docs`` with its source's size and target, its own size and its number of copies."""
    size, draw = word_count(F.col("text")), F.xxhash64("doc_id", "text", F.lit(SEED))
    drawn = scratch.table(docs.select("source", size.alias("size"), draw.alias("draw")))
    targets = scratch.table(source_targets(drawn.select("source", "size"), **shares))
    arcs = scratch.table(_with_arcs(targets, drawn))
    arcs = arcs.select(*[F.col(c).alias(f"_{c}") for c in arcs.columns])
    late = F.coalesce(F.col("_draw") > F.col("_after"), F.lit(True))
    early = F.coalesce(F.col("_draw") <= F.col("_until"), F.lit(False))
    extra = F.when(F.col("_wraps"), late | early).otherwise(late & early)
    return (
        docs.withColumn("_size", size)
        .withColumn("_draw", draw)
        .join(arcs, docs["source"].eqNullSafe(arcs["_source"]))
        .withColumn("_copies", (F.col("_whole") + extra.cast("int")).cast("int"))
    )


def mix_plan(docs: DataFrame, **shares) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``, one row per row of ``docs``.

    ``taken`` counts the words of all copies.  Null and empty texts have size
    0; rows without a source form a source of their own, the last one.
    """
    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    return _planned(narrow, Scratch(docs.sparkSession, "source-mix"), **shares).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_copies") * F.col("_size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, **shares) -> DataFrame:
    """``docs`` with each row as often as its source's rate says; all columns stay as they are.

    Texts without words weigh nothing and appear once.
    """
    planned = _planned(docs, Scratch(docs.sparkSession, "source-mix"), **shares)
    copies = F.when(F.col("_size") == 0, F.lit(1)).otherwise(F.col("_copies"))
    return planned.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*[docs[c] for c in docs.columns])
