"""Parties that appear under an account number in some rows and under a tax number in others.

A party id comes from the first usable identifier of a row, so one party can
have several ids.  Rows that carry both numbers of a side tie its ids together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import party_id
from transfergraph.functions.parsing import int_as_long, parse_long
from transfergraph.operators.components import star_forest
from transfergraph.operators.transfers import union_all
from transfergraph.session import Scratch


def identifier_pairs(feed: DataFrame, sides: list[tuple[str, str]]) -> DataFrame:
    """Distinct ``(account, number)`` pairs of all sides that have both; text columns are read as whole numbers."""
    kinds = dict(feed.dtypes)
    number = lambda name: parse_long(name) if kinds[name] == "string" else int_as_long(name)
    pair = lambda side: F.struct(number(side[0]).alias("account"), number(side[1]).alias("number"))
    pairs = feed.select(F.inline(F.array(*[pair(side) for side in sides])))
    return pairs.where((F.col("account") != 0) & (F.col("number") != 0)).distinct()


def link_split_parties(vertices: DataFrame, pairs: list[DataFrame]) -> DataFrame:
    """``(vertexid, partyid)``: the smallest of the given vertices that a chain of pairs ties to each of them.

    Chains may pass through ids that are not among the vertices.
    """
    scratch = Scratch(vertices.sparkSession, "split-parties")
    text = lambda name: F.col(name).cast("string")
    ids = union_all(pairs).distinct().select(party_id(text("account")).alias("a"), party_id(text("number")).alias("b"))
    links = ids.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"))
    labelled = scratch.table(
        vertices.join(star_forest(links.distinct()), F.col("vertexid") == F.col("x"), "left").select(
            "vertexid", F.coalesce("y", "vertexid").alias("centre")
        )
    )
    smallest = scratch.table(labelled.groupBy("centre").agg(F.min("vertexid").alias("partyid")))
    return labelled.join(smallest, "centre").select("vertexid", "partyid")
