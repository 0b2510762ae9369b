"""Parties known only by name, matched with the parties they probably are.

Names are compared in folded form and may differ by one slip: a character too many, missing or replaced,
or two neighbours swapped.  Comparing every name with every other would never end, so
each name is written down once whole and once without each of its characters.  Two names within one
slip share such a writing, and where the missing characters stood tells which slip it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import party_id
from transfergraph.functions.names import folded_name
from transfergraph.session import Scratch


def _writings(names: DataFrame) -> DataFrame:
    """``(writing, name, place, letter)``: every name whole (place and letter null) and without each character."""
    shorter = lambda i: F.struct(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("writing"),
        i.alias("place"),
        F.substring("name", i, F.lit(1)).alias("letter"),
    )
    whole = F.struct(F.col("name").alias("writing"), F.lit(None).cast("int").alias("place"), F.lit(None).cast("string").alias("letter"))
    return names.select("name", F.inline(F.concat(F.array(whole), F.transform(F.sequence(F.lit(1), F.length("name")), shorter))))


def similar_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """``(name, other, slips)`` for names equal to another one (0 slips) or within one slip of it (1).

    Both inputs have distinct, non-empty values in column ``name``.
    """
    # writings take many times the room of the names that Spark judges them by, so neither side may be broadcast
    found = _writings(names).join(
        _writings(others)
        .select("writing", F.col("name").alias("other"), F.col("place").alias("at"), F.col("letter").alias("lost"))
        .hint("merge"),
        "writing",
    )
    replaced = F.col("place") == F.col("at")
    swapped = (F.abs(F.col("place") - F.col("at")) == 1) & (F.col("letter") == F.col("lost"))
    longer = F.col("place").isNull() | F.col("at").isNull()
    slips = F.when(F.col("name") == F.col("other"), 0).when(longer | replaced | swapped, 1)
    return found.select("name", "other", slips.alias("slips")).where(F.col("slips").isNotNull()).distinct()


def match_name_only_parties(vertices: DataFrame) -> DataFrame:
    """``(nameid, vertexid, slips)``: every party known only by name with the other parties of the same or nearly the same name.

    ``vertices`` is the vertex table.  A party is known only by name if its id is that of one of its
    names.  ``slips`` is the smallest number between any two of their names; names without any letter or sign match nothing.
    """
    scratch = Scratch(vertices.sparkSession, "name-matches")
    rows = vertices.where(F.col("vertexname").isNotNull()).select("vertexid", "vertexname").distinct()
    named = scratch.table(
        rows.select("vertexid", party_id("vertexname").alias("nameid"), folded_name("vertexname").alias("name")).where(F.col("name") != "")
    )
    only = named.where(F.col("vertexid") == F.col("nameid")).select("vertexid").distinct()
    searched = scratch.table(named.join(only, "vertexid", "left_semi").select("vertexid", "name").distinct())
    known = scratch.table(named.select("vertexid", "name").distinct())
    # written before they are joined, so that Spark can split a name that very many parties share
    matches = scratch.table(similar_names(searched.select("name").distinct(), known.select("name").distinct()))
    return (
        searched.withColumnRenamed("vertexid", "nameid")
        .join(matches, "name")
        .select("nameid", F.col("other").alias("name"), "slips")
        .join(known, "name")
        .where(F.col("nameid") != F.col("vertexid"))
        .groupBy("nameid", "vertexid")
        .agg(F.min("slips").alias("slips"))
    )
