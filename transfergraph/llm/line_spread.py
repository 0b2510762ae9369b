"""Boilerplate lines: lines that many sites carry, found by distinct-site sketches.

Every non-blank line counts by the digest of its trimmed text.  A HyperLogLog
sketch per digest gathers the sites that carry the line; sketches merge in the
aggregation, so a line on a third of all pages costs one small row per task.
Lines whose estimate is near the threshold get an exact distinct count.

A boilerplate line is removed everywhere except in the document with the
smallest doc_id that holds it.  So a document that was copied to many sites
keeps its text once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transfergraph.session import Scratch

MIN_SITES = 10
# Sketches of 2^12 registers err by 1.6 %; estimates within 10 % of the threshold are counted exactly.
SKETCH_BITS = 12
MARGIN = 0.1


def _digest(line: Column) -> Column:
    """Digest of a trimmed line, null for a blank one."""
    trimmed = F.trim(F.regexp_replace(line, r"[\t\r\f\x0B]", " "))
    return F.when(trimmed != "", F.unhex(F.md5(trimmed)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``(digest, first_id)`` of the lines on at least ``min_sites`` sites, from rows ``(doc_id, site, digest)``."""
    scratch = Scratch(lines.sparkSession, "line-spread")
    spread = scratch.table(
        lines.groupBy("digest")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
            F.min("doc_id").alias("first_id"),
        )
        .where(F.col("sites") >= min_sites * (1 - MARGIN))
    )
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = spread.where(~sure).select("digest", "first_id")
    exact = (
        lines.join(near.select("digest"), "digest", "left_semi")
        .select("digest", "site")
        .distinct()
        .groupBy("digest")
        .agg(F.count("site").alias("n"))
        .where(F.col("n") >= min_sites)
    )
    return spread.where(sure).select("digest", "first_id").unionByName(near.join(exact.select("digest"), "digest"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``docs`` with its cross-site boilerplate lines removed, and ``lines_removed`` (long) as last column.

    All rows stay, also those whose text ends up empty.  A null site counts as
    no site; null texts stay null.  Rows with a null doc_id count towards the
    spread of their lines but keep their text.
    """
    scratch = Scratch(docs.sparkSession, "line-spread")
    lines = scratch.table(
        docs.select(
            "doc_id", F.col(site).cast("string").alias("site"), F.explode(F.transform(_lines(F.col("text")), _digest)).alias("digest")
        ).where(F.col("digest").isNotNull())
    )
    boilerplate = scratch.table(boilerplate_lines(lines, min_sites))
    removals = (
        lines.join(boilerplate, "digest")
        .where(F.col("doc_id") != F.col("first_id"))
        .groupBy(F.col("doc_id").alias("_removal_id"))
        .agg(F.collect_set("digest").alias("_removal_lines"))
    )
    marked = docs.join(removals, docs["doc_id"] == removals["_removal_id"], "left")
    removed = F.col("_removal_lines")
    stays = lambda line: ~F.coalesce(F.array_contains(removed, _digest(line)), F.lit(False))
    rest = F.filter(_lines(docs["text"]), stays)
    text = F.when(removed.isNull(), docs["text"]).otherwise(F.array_join(rest, "\n"))
    gone = F.when(removed.isNull(), 0).otherwise(F.size(_lines(docs["text"])) - F.size(rest))
    return marked.select(
        *[text.alias(c) if c == "text" else docs[c] for c in docs.columns], gone.cast("bigint").alias("lines_removed")
    )


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """``docs`` without its boilerplate lines, in the columns of ``docs``; ``n_chars`` follows the new text."""
    cleaned = remove_boilerplate(docs, min_sites, site)
    length = F.when(F.col("lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None
    if length is not None:
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
