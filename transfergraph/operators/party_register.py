"""Register of the whole bank's parties, one record for all numbers of a party.

Any row of any feed that carries several account and tax numbers for one side
shows that they belong together, and this chains across rows and channels.
Phones are shared by relatives and names are not unique, so neither joins records.

Feed rows that say the same about a side are counted together before anything is
joined, so a house party with a third of all rows costs a few rows per name it is written with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import party_id
from transfergraph.operators.components import star_forest
from transfergraph.operators.identity import PartyRule, number_tiers
from transfergraph.operators.other_channels import RESOLVED_OTHER_CHANNELS
from transfergraph.operators.transfers import Projection, union_all
from transfergraph.session import Scratch
from transfergraph.sources.channels import INTRABANK, KASOUTGOING

# The numbers that are a side's own: without the phones and the debited account that also resolve a transfer.
REGISTER_RULES = (
    Projection(
        INTRABANK,
        PartyRule("senderaccountnumber", ("sendertaxnumber",), "sendername"),
        PartyRule("receiveraccountnumber", ("receivertaxnumber",), "receivername"),
    ),
    Projection(
        KASOUTGOING,
        PartyRule(None, ("senderaccountnumber", "senderidentitynumber"), "sendername"),
        PartyRule(None, ("receiveraccountnumber", "receiveridentitynumber"), "receivername"),
    ),
    *RESOLVED_OTHER_CHANNELS,
)


def numbered_sides(feed: DataFrame, rule: Projection) -> DataFrame:
    """``(numbers, name, channel, sent, received)``: what a feed says about a side, and in how many rows.

    Sides without a number are left out.
    """

    def side(party: PartyRule, is_source: bool):
        numbers = F.array_sort(F.array_distinct(F.filter(F.array(*number_tiers(party)), lambda n: n != 0)))
        return F.struct(numbers.alias("numbers"), F.expr(party.name).alias("name"), F.lit(is_source).alias("is_source"))

    sides = feed.select(F.inline(F.array(side(rule.source, True), side(rule.target, False))))
    return (
        sides.where(F.size("numbers") > 0)
        .groupBy("numbers", "name")
        .agg(F.count_if("is_source").alias("sent"), F.count_if(~F.col("is_source")).alias("received"))
        .select("numbers", "name", F.lit(rule.channel.tag).alias("channel"), "sent", "received")
    )


def party_register(feeds: list[tuple[DataFrame, Projection]]) -> DataFrame:
    """``(partyid, numbers, names, channels, sent, received)``, one row per party.

    ``partyid`` is the smallest id that any of the party's numbers gives; the sets are sorted.
    """
    scratch = Scratch(feeds[0][0].sparkSession, "party-register")
    sides = scratch.table(union_all([numbered_sides(feed, rule) for feed, rule in feeds]))
    together = sides.select("numbers").distinct()
    links = together.select(F.explode("numbers").alias("x"), F.col("numbers")[0].alias("y")).where("x > y").distinct()
    numbers = together.select(F.explode("numbers").alias("number")).distinct()
    members = scratch.table(
        numbers.join(star_forest(links), F.col("number") == F.col("x"), "left").select(
            "number", F.coalesce("y", "number").alias("centre")
        )
    )
    identities = (
        members.withColumn("id", party_id(F.col("number").cast("string")))
        .groupBy("centre")
        .agg(F.min("id").alias("partyid"), F.sort_array(F.collect_set("number")).alias("numbers"))
    )
    activity = (
        sides.withColumn("number", F.col("numbers")[0])
        .join(members, "number")
        .groupBy("centre")
        .agg(
            F.sort_array(F.collect_set("name")).alias("names"),
            F.sort_array(F.collect_set("channel")).alias("channels"),
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
        )
    )
    return identities.join(activity, "centre").drop("centre")
