"""Channel projections: feed rows to transfers, edges and vertex rows.

A transfer is one feed row seen as ``source party -> target party`` plus an
edge detail (amount, channel tag, row id).  Every projection is a single
``select`` over the feed, so Spark fuses it with the scan; the only non-JVM
step is the batched party-id hash.  Edges and vertex rows are flattened views
of the transfers, and the saved graph keeps only fully resolved rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transfergraph.functions.parsing import parse_double
from transfergraph.operators.identity import (
    INTRABANK_RECEIVER,
    INTRABANK_SENDER,
    KASOUTGOING_RECEIVER,
    KASOUTGOING_SENDER,
    PartyRule,
    payment_state_gate,
    resolve_party,
    transfer_type_gate,
)
from transfergraph.sources.channels import (
    CHEQUE,
    INCOMINGGOLD,
    INTRABANK,
    KASINCOMING,
    KASOUTGOING,
    MONEYGRAM,
    OUTGOINGGOLD,
    Channel,
)

PARTY_FIELDS = ("id", "hasaccount", "accountnumber", "name")
TRANSFER_COLUMNS = [
    "sourceid",
    "sourcehasaccount",
    "sourceaccountnumber",
    "sourcename",
    "targetid",
    "targethasaccount",
    "targetaccountnumber",
    "targetname",
    "weight",
    "resource",
    "resourceid",
]
EDGE_COLUMNS = ["sourceid", "targetid", "weight", "resource", "resourceid"]
VERTEX_COLUMNS = ["vertexid", "vertexhasaccount", "vertexaccountnumber", "vertexname"]


@dataclass(frozen=True)
class Projection:
    """How a channel's rows become transfers: a gate and a rule per side.

    A side without a rule stays unresolved, so the channel contributes edge
    details but no edge or vertex to the graph.
    """

    channel: Channel
    source: PartyRule | None
    target: PartyRule | None
    gate: Callable[[], Column] | None = None


INTRABANK_PROJECTION = Projection(INTRABANK, INTRABANK_SENDER, INTRABANK_RECEIVER, transfer_type_gate)
KASOUTGOING_PROJECTION = Projection(KASOUTGOING, KASOUTGOING_SENDER, KASOUTGOING_RECEIVER, payment_state_gate)
# The other five channels define no identity rules: their parties stay unresolved.
KASINCOMING_PROJECTION = Projection(KASINCOMING, None, None)
OUTGOINGGOLD_PROJECTION = Projection(OUTGOINGGOLD, None, None)
INCOMINGGOLD_PROJECTION = Projection(INCOMINGGOLD, None, None)
CHEQUE_PROJECTION = Projection(CHEQUE, None, None)
MONEYGRAM_PROJECTION = Projection(MONEYGRAM, None, None)

PROJECTIONS: dict[str, Projection] = {
    p.channel.tag: p
    for p in (
        INTRABANK_PROJECTION,
        KASOUTGOING_PROJECTION,
        KASINCOMING_PROJECTION,
        OUTGOINGGOLD_PROJECTION,
        INCOMINGGOLD_PROJECTION,
        CHEQUE_PROJECTION,
        MONEYGRAM_PROJECTION,
    )
}


def gate_column(projection: Projection) -> Column:
    """Whether each row passes the channel's gate (no gate means every row passes)."""
    return F.lit(True) if projection.gate is None else projection.gate()


def project_transfers(feed: DataFrame, projection: Projection, keep: tuple[str, ...] = ()) -> DataFrame:
    """One transfer row per feed row: both parties, amount, channel tag and row id.

    Columns named in ``keep`` are carried through unchanged after those.
    """
    gate = None if projection.gate is None else projection.gate()
    source = resolve_party(projection.source, gate)
    target = resolve_party(projection.target, gate)
    channel = projection.channel
    return feed.select(
        *[source[f].alias(f"source{f}") for f in PARTY_FIELDS],
        *[target[f].alias(f"target{f}") for f in PARTY_FIELDS],
        parse_double(channel.amount_column).alias("weight"),
        F.lit(channel.tag).alias("resource"),
        F.col(channel.id_column).cast("bigint").alias("resourceid"),
        *keep,
    )


def transfer_edges(transfers: DataFrame) -> DataFrame:
    """Flatten transfers to edge rows; unresolved ends stay as id 0."""
    return transfers.select(*EDGE_COLUMNS)


def transfer_vertices(transfers: DataFrame) -> DataFrame:
    """Both parties of every transfer as vertex rows (two rows per transfer)."""
    side = lambda p: F.struct(*[F.col(f"{p}{f}").alias(v) for f, v in zip(PARTY_FIELDS, VERTEX_COLUMNS)])
    return transfers.select(F.inline(F.array(side("source"), side("target"))))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Multiset union by column name; nothing is removed or merged."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def valid_edges(edges: DataFrame) -> DataFrame:
    """Edges whose two ends are both resolved; self-loops and repeats stay."""
    return edges.where((F.col("sourceid") != 0) & (F.col("targetid") != 0))


def valid_vertices(vertices: DataFrame) -> DataFrame:
    """Vertex rows of resolved parties, before de-duplication."""
    return vertices.where(F.col("vertexid") != 0)


def distinct_vertices(vertices: DataFrame) -> DataFrame:
    """One row per distinct (id, flag, account number, name); ids may repeat."""
    return vertices.select(*VERTEX_COLUMNS).distinct()


def edge_count(edges: DataFrame) -> DataFrame:
    """Single-row count of edge rows."""
    return edges.agg(F.count(F.lit(1)).cast("bigint").alias("edges"))
