"""Ready-to-run jobs over a folder of channel feeds.

Each function takes a Spark session and a folder holding the feeds as
``<table>.parquet`` files, runs one job of the library over the whole feeds,
and returns its result as a DataFrame.  They are what a scheduler or a
notebook calls; the operators they compose live in the sub-packages.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import fingerprint, party_id
from transfergraph.functions.parsing import int_as_long, parse_double, parse_long
from transfergraph.operators import circular_flows, communities
from transfergraph.operators import components as cc
from transfergraph.operators import cores, name_matches, passed_on, quality, reach, reports, triangles
from transfergraph.operators import round_trips as trips
from transfergraph.operators.graph import graph_edges as to_graph_edges
from transfergraph.operators.graph import graph_vertices as to_graph_vertices
from transfergraph.operators import deliveries, party_register, split_parties
from transfergraph.operators.identity import INTRABANK_RECEIVER, INTRABANK_SENDER, resolve_party
from transfergraph.operators.other_channels import RESOLVED_OTHER_CHANNELS
from transfergraph.operators.pagerank import pagerank_with_rounds
from transfergraph.operators.transfers import (
    CHEQUE_PROJECTION,
    INCOMINGGOLD_PROJECTION,
    INTRABANK_PROJECTION,
    KASINCOMING_PROJECTION,
    KASOUTGOING_PROJECTION,
    MONEYGRAM_PROJECTION,
    OUTGOINGGOLD_PROJECTION,
    PARTY_FIELDS,
    PROJECTIONS,
    Projection,
    distinct_vertices,
    edge_count,
    gate_column,
    project_transfers,
    transfer_edges,
    transfer_vertices,
    union_all,
)
from transfergraph.operators.transfers import valid_edges as keep_valid_edges
from transfergraph.operators.transfers import valid_vertices as keep_valid_vertices
from transfergraph.plans.analyze import analyze_graph
from transfergraph.plans.daily import run_daily as apply_deliveries
from transfergraph.plans.prepare import graph_transfers
from transfergraph.plans.prepare import prepare_graph as run_prepare
from transfergraph.plans.run import run_all as run_whole_job
from transfergraph.session import at_once, checkpoint_root, cut_lineage
from transfergraph.streaming import intrabank as streams
from transfergraph.streaming.late_edges import stream_late_edges
from transfergraph.sinks import tables
from transfergraph.sinks.keyvalue import export_lookup as upsert_lookup
from transfergraph.sinks.keyvalue import LookupFolder, store_from_conf
from transfergraph.sources.channels import (
    ALL_CHANNELS,
    CHEQUE,
    INCOMINGGOLD,
    INTRABANK,
    KASINCOMING,
    KASOUTGOING,
    MONEYGRAM,
    OUTGOINGGOLD,
    Channel,
    bind_schema,
    feed_path,
    fill_defaults,
    load_channel,
)


# ------------------------------------------------------------------ loaders


def load_intrabank(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_channel(spark, feed_dir, INTRABANK)


def load_kasoutgoing(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_channel(spark, feed_dir, KASOUTGOING)


def load_kasincoming(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_channel(spark, feed_dir, KASINCOMING)


def load_outgoinggold(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_channel(spark, feed_dir, OUTGOINGGOLD)


def load_incominggold(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_channel(spark, feed_dir, INCOMINGGOLD)


def load_cheque(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_channel(spark, feed_dir, CHEQUE)


def load_moneygram(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_channel(spark, feed_dir, MONEYGRAM)


def _raw(spark: SparkSession, feed_dir: str, channel: Channel) -> DataFrame:
    """A feed bound to its declared schema, without the loader's null fill."""
    return bind_schema(spark.read.parquet(feed_path(feed_dir, channel)), channel)


# -------------------------------------------------------- cleansing, identity


def fill_intrabank_defaults(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All five integer columns of the intrabank feed with nulls read as 0."""
    return fill_defaults(_raw(spark, feed_dir, INTRABANK), INTRABANK.int_columns)


def intrabank_identifiers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The intrabank feed's account, tax and phone identifiers as 64-bit numbers."""
    feed = load_intrabank(spark, feed_dir)
    return feed.select(
        "moneytransferid",
        int_as_long("senderaccountnumber").alias("senderaccount"),
        parse_long("sendertaxnumber").alias("sendertax"),
        parse_long("senderphone").alias("senderphone"),
        int_as_long("receiveraccountnumber").alias("receiveraccount"),
        parse_long("receivertaxnumber").alias("receivertax"),
        parse_long("receiverphone").alias("receiverphone"),
    )


def feed_amounts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw and parsed amounts of every row of all seven feeds."""
    return union_all(
        [
            load_channel(spark, feed_dir, ch).select(
                F.lit(ch.tag).alias("resource"),
                F.col(ch.id_column).alias("resourceid"),
                F.col(ch.amount_column).alias("amount"),
                parse_double(ch.amount_column).alias("weight"),
            )
            for ch in ALL_CHANNELS
        ]
    )


def name_fingerprints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fingerprint of every distinct sender or receiver name of the intrabank feed."""
    feed = load_intrabank(spark, feed_dir)
    names = (
        feed.select(F.explode(F.array("sendername", "receivername")).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    return names.select("key", fingerprint("key").alias("fingerprint"))


def account_party_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Party id of every distinct account number of the raw intrabank feed."""
    feed = _raw(spark, feed_dir, INTRABANK)
    accounts = (
        feed.select(F.explode(F.array("senderaccountnumber", "receiveraccountnumber")).alias("accountnumber"))
        .where(F.col("accountnumber").isNotNull())
        .select(F.col("accountnumber").cast("bigint").alias("accountnumber"))
        .distinct()
    )
    return accounts.select("accountnumber", party_id(F.col("accountnumber").cast("string")).alias("partyid"))


def intrabank_parties(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sender and receiver of every intrabank row by the tier rules, with no gate."""
    feed = load_intrabank(spark, feed_dir)
    source = resolve_party(INTRABANK_SENDER)
    target = resolve_party(INTRABANK_RECEIVER)
    return feed.select(
        "moneytransferid",
        *[source[f].alias(f"source{f}") for f in PARTY_FIELDS],
        *[target[f].alias(f"target{f}") for f in PARTY_FIELDS],
    )


def transfer_type_gate(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_intrabank(spark, feed_dir).select("moneytransferid", gate_column(INTRABANK_PROJECTION).alias("passes"))


def payment_state_gate(spark: SparkSession, feed_dir: str) -> DataFrame:
    return load_kasoutgoing(spark, feed_dir).select("outgoindid", gate_column(KASOUTGOING_PROJECTION).alias("passes"))


# ----------------------------------------------------------------- transfers


def _transfers(spark: SparkSession, feed_dir: str, projection: Projection) -> DataFrame:
    return project_transfers(load_channel(spark, feed_dir, projection.channel), projection)


def transfers_intrabank(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _transfers(spark, feed_dir, INTRABANK_PROJECTION)


def transfers_kasoutgoing(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _transfers(spark, feed_dir, KASOUTGOING_PROJECTION)


def transfers_kasincoming(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _transfers(spark, feed_dir, KASINCOMING_PROJECTION)


def transfers_outgoinggold(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _transfers(spark, feed_dir, OUTGOINGGOLD_PROJECTION)


def transfers_incominggold(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _transfers(spark, feed_dir, INCOMINGGOLD_PROJECTION)


def transfers_cheque(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _transfers(spark, feed_dir, CHEQUE_PROJECTION)


def transfers_moneygram(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _transfers(spark, feed_dir, MONEYGRAM_PROJECTION)


def all_channel_transfers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Transfer rows of all seven channels, unresolved ones included."""
    return union_all([_transfers(spark, feed_dir, PROJECTIONS[ch.tag]) for ch in ALL_CHANNELS])


def other_channel_transfers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Transfers of the five stub channels with their parties resolved by the extension rules."""
    return union_all([_transfers(spark, feed_dir, p) for p in RESOLVED_OTHER_CHANNELS])


def _both_transfers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return graph_transfers(load_intrabank(spark, feed_dir), load_kasoutgoing(spark, feed_dir))


def intrabank_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    return transfer_edges(transfers_intrabank(spark, feed_dir))


def intrabank_vertices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return transfer_vertices(transfers_intrabank(spark, feed_dir))


def union_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    return transfer_edges(_both_transfers(spark, feed_dir))


def union_vertices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return transfer_vertices(_both_transfers(spark, feed_dir))


def valid_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    return keep_valid_edges(union_edges(spark, feed_dir))


def valid_vertices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return keep_valid_vertices(union_vertices(spark, feed_dir))


def vertex_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    return distinct_vertices(valid_vertices(spark, feed_dir))


def saved_edge_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    return edge_count(valid_edges(spark, feed_dir))


# --------------------------------------------------------------------- graph


def graph_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    return to_graph_edges(valid_edges(spark, feed_dir))


def _graph(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The graph's edges, materialised once for the iterative jobs."""
    return cut_lineage(graph_edges(spark, feed_dir))


def graph_vertices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return to_graph_vertices(graph_edges(spark, feed_dir))


def connected_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cc.connected_components(_graph(spark, feed_dir))


def pagerank(spark: SparkSession, feed_dir: str) -> DataFrame:
    return pagerank_with_rounds(_graph(spark, feed_dir))[0]


def triangle_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    return triangles.triangle_count(_graph(spark, feed_dir))


def circular_flow_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parties among which money can travel in a circle, by the smallest party of each group."""
    return circular_flows.circular_flow_groups(_graph(spark, feed_dir))


def party_communities(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every party's community: at most 100 parties that mostly trade with each other."""
    return communities.party_communities(_graph(spark, feed_dir))


def dense_cores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The densest core that each party belongs to, and its group there."""
    return cores.dense_cores(_graph(spark, feed_dir))


def party_reach(spark: SparkSession, feed_dir: str) -> DataFrame:
    """About how many parties money from each party can reach within four transfers."""
    return reach.party_reach(_graph(spark, feed_dir))


def match_name_only_parties(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parties known only by name with the parties they probably are."""
    return name_matches.match_name_only_parties(vertex_table(spark, feed_dir))


def unusual_amounts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Transfers of more than ten times what their sender usually sends."""
    return passed_on.unusual_amounts(cut_lineage(valid_edges(spark, feed_dir)))


def hubs(spark: SparkSession, feed_dir: str) -> DataFrame:
    return triangles.hubs(triangle_count(spark, feed_dir))


def component_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.component_lookup(connected_components(spark, feed_dir))


def component_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.component_members(connected_components(spark, feed_dir))


def intrabank_component_sizes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sizes of the components of the graph of intrabank transfers alone."""
    edges = cut_lineage(to_graph_edges(keep_valid_edges(intrabank_edges(spark, feed_dir))))
    return reports.component_size_counts(cc.connected_components(edges))


def intrabank_to_graph_component_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parties whose group changes when cash-desk payments join the intrabank graph.

    Compares the components of the intrabank-only graph with those of the
    saved graph of both channels: parties reached only through cash-desk
    payments are ``new``, parties whose intrabank group is merged with others
    are ``regrouped``.
    """
    intrabank = cut_lineage(to_graph_edges(keep_valid_edges(intrabank_edges(spark, feed_dir))))
    return reports.component_changes(
        cc.connected_components(intrabank), cc.connected_components(_graph(spark, feed_dir))
    )


def approx_triangle_total(spark: SparkSession, feed_dir: str) -> DataFrame:
    return triangles.triangle_total(_graph(spark, feed_dir))


def approx_party_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_party_counts(valid_edges(spark, feed_dir))


def component_sizes(spark: SparkSession, feed_dir: str) -> DataFrame:
    edges = _graph(spark, feed_dir)
    return reports.component_sizes(cc.connected_components(edges), edges)


def party_degrees(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.party_degrees(graph_edges(spark, feed_dir))


def pair_flows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.pair_flows(graph_edges(spark, feed_dir))


def top_ranked_parties(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.top_ranked(pagerank(spark, feed_dir), 100)


def component_leaders(spark: SparkSession, feed_dir: str) -> DataFrame:
    edges = _graph(spark, feed_dir)
    components, (ranks, _) = at_once(lambda: cc.connected_components(edges), lambda: pagerank_with_rounds(edges))
    return reports.component_leaders(components, ranks)


def _profiles(spark: SparkSession, feed_dir: str, edges: DataFrame) -> DataFrame:
    return reports.vertex_profiles(vertex_table(spark, feed_dir), to_graph_vertices(edges))


def vertex_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _profiles(spark, feed_dir, _graph(spark, feed_dir))


def hub_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    edges = _graph(spark, feed_dir)
    return reports.hub_profiles(triangles.hubs(triangles.triangle_count(edges)), _profiles(spark, feed_dir, edges))


def cross_channel_parties(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.cross_channel_parties(valid_edges(spark, feed_dir))


def self_loop_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.self_loop_summary(valid_edges(spark, feed_dir))


def graph_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row of counts describing a run of the graph jobs."""
    edges_full = cut_lineage(valid_edges(spark, feed_dir))
    edges = to_graph_edges(edges_full)
    vertices = cut_lineage(vertex_table(spark, feed_dir))
    components, (_, rounds), tri = at_once(
        lambda: cut_lineage(cc.connected_components(edges)),
        lambda: pagerank_with_rounds(edges),
        lambda: triangles.triangle_count(edges),
    )
    edge_counts = edges_full.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("sourceid") == F.col("targetid"), 1)).alias("selfloops"),
    )
    vertex_counts = vertices.agg(
        F.count(F.lit(1)).alias("vertexrows"), F.count_distinct("vertexid").alias("vertexids")
    )
    component_counts = (
        components.groupBy("componentid")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("graphvertices"),
            F.count(F.lit(1)).alias("components"),
            F.coalesce(F.max("n"), F.lit(0)).alias("largestcomponent"),
        )
    )
    triangle_counts = tri.agg(
        (F.coalesce(F.sum("triangles"), F.lit(0)) / 3).cast("bigint").alias("triangles"),
        F.count(F.when(F.col("triangles") > 0, 1)).alias("hubs"),
    )
    row = {
        **edge_counts.first().asDict(),
        **vertex_counts.first().asDict(),
        **component_counts.first().asDict(),
        **triangle_counts.first().asDict(),
        "pagerankrounds": rounds,
    }
    schema = (
        "edges bigint, selfloops bigint, vertexrows bigint, vertexids bigint, graphvertices bigint, "
        "components bigint, largestcomponent bigint, triangles bigint, hubs bigint, pagerankrounds int"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    return spark.createDataFrame([tuple(int(row[n]) for n in names)], schema)


# --------------------------------------------------------------- validation


def duplicate_feed_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return union_all([quality.duplicate_rows(_raw(spark, feed_dir, ch), ch.id_column, ch.tag) for ch in ALL_CHANNELS])


def unresolved_transfers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return union_all(
        [
            quality.unresolved_transfers(load_intrabank(spark, feed_dir), INTRABANK_PROJECTION),
            quality.unresolved_transfers(load_kasoutgoing(spark, feed_dir), KASOUTGOING_PROJECTION),
        ]
    )


def feed_quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return union_all(
        [quality.feed_quality(_raw(spark, feed_dir, ch), PROJECTIONS[ch.tag]) for ch in ALL_CHANNELS]
    )


# ------------------------------------------------------------ sinks and plans


def save_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    return tables.save_edges(valid_edges(spark, feed_dir))


def save_vertices(spark: SparkSession, feed_dir: str) -> DataFrame:
    return tables.save_vertices(vertex_table(spark, feed_dir))


def save_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    return tables.save_components(connected_components(spark, feed_dir))


def save_ranks(spark: SparkSession, feed_dir: str) -> DataFrame:
    return tables.save_ranks(pagerank(spark, feed_dir))


def save_hubs(spark: SparkSession, feed_dir: str) -> DataFrame:
    return tables.save_hubs(hubs(spark, feed_dir))


def export_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert the component lookup into the configured store and read it back."""
    lookup = cut_lineage(component_lookup(spark, feed_dir))
    return upsert_lookup(lookup, store_from_conf(spark)).select("key", "value")


def prepare_graph(spark: SparkSession, feed_dir: str) -> DataFrame:
    return run_prepare(
        spark, feed_path(feed_dir, INTRABANK), feed_path(feed_dir, KASOUTGOING)
    ).edges


def prepare_all_channels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One graph of all seven channels, saved as tables ``bankedge`` and ``bankvertex``."""
    others = [(feed_path(feed_dir, rule.channel), rule) for rule in RESOLVED_OTHER_CHANNELS]
    return run_prepare(
        spark, feed_path(feed_dir, INTRABANK), feed_path(feed_dir, KASOUTGOING), "bankedge", "bankvertex", others
    ).edges


def export_lookup_to_nodes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the component lookup for a store of three nodes, each key to its node, and read it back."""
    lookup = cut_lineage(component_lookup(spark, feed_dir))
    return upsert_lookup(lookup, LookupFolder(f"{checkpoint_root(spark)}/lookupbynode", nodes=3))


# ---------------------------------------------------------- daily deliveries


CLEARING_ACCOUNT = 1000001


def _daily_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Edges of the latest versions, after merging all deliveries into table ``dailytransfer``."""
    delivered = deliveries.delivered_versions(load_channel(spark, feed_dir, deliveries.INTRABANK_DAILY))
    # the feed holds every delivery, so the saved table is built anew and a rerun replaces partial output
    merged = deliveries.merge_versions(delivered)
    return keep_valid_edges(tables.save_daily_transfers(merged))


def merge_daily_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The edge table after all daily deliveries, each transfer in its latest version."""
    return _daily_edges(spark, feed_dir).drop("transfertime")


def trace_clearing_funds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every party that funds of the clearing account could have reached, with the earliest time."""
    return deliveries.trace_funds(_daily_edges(spark, feed_dir), CLEARING_ACCOUNT)


def pass_through_transfers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Transfers in and out of one party within 72 hours and of nearly the same amount."""
    return passed_on.pass_through_transfers(_daily_edges(spark, feed_dir))


def round_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Money that returns to its sender within 30 days over up to five transfers."""
    return trips.round_trips(_daily_edges(spark, feed_dir))


def link_split_parties(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Graph vertices that are one party under its account number and its tax or identity number."""
    intrabank = [("senderaccountnumber", "sendertaxnumber"), ("receiveraccountnumber", "receivertaxnumber")]
    cash_desk = [("senderaccountnumber", "senderidentitynumber"), ("receiveraccountnumber", "receiveridentitynumber")]
    pairs = [
        split_parties.identifier_pairs(load_intrabank(spark, feed_dir), intrabank),
        split_parties.identifier_pairs(load_kasoutgoing(spark, feed_dir), cash_desk),
    ]
    return split_parties.link_split_parties(graph_vertices(spark, feed_dir), pairs)


def bank_party_register(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One record per party of the whole bank, with all its numbers and names; saved as table ``partyregister``."""
    feeds = [(load_channel(spark, feed_dir, rule.channel), rule) for rule in party_register.REGISTER_RULES]
    return tables.save_party_register(party_register.party_register(feeds))


def analyze_saved_graph(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Analysis of the saved edge table, preparing it first from the feeds."""
    prepared = run_prepare(spark, feed_path(feed_dir, INTRABANK), feed_path(feed_dir, KASOUTGOING))
    return analyze_graph(spark, saved_edges=prepared.edges)


def run_all(spark: SparkSession, feed_dir: str) -> DataFrame:
    return run_whole_job(spark, feed_path(feed_dir, INTRABANK), feed_path(feed_dir, KASOUTGOING))


def run_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bring the graph of the daily deliveries up to date; every feed folder has tables of its own."""
    source = feed_path(feed_dir, deliveries.INTRABANK_DAILY)
    lookup = LookupFolder(f"{checkpoint_root(spark)}/dailylookup-{_source_key(source)}")
    return apply_deliveries(spark, source, f"daily_{_source_key(source)}_", lookup)


# ----------------------------------------------------------------- streaming


def _source_key(source: str) -> str:
    """Short name of a source, for what a job keeps about it between runs."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]


def _stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Sink and checkpoint folder of a streaming job, one per source, under the checkpoint dir."""
    return f"{checkpoint_root(spark)}/streams/{job}-{_source_key(source)}"


def _stream_source(feed_dir: str, channel: Channel = INTRABANK) -> str:
    """Glob of a feed's arriving files: for instance ``intrabank.parquet`` and later ones such as ``intrabank-2.parquet``.

    Feeds whose names merely begin alike do not fit.
    """
    return f"{feed_dir.rstrip('/')}/{channel.table}[.-]*parquet"


def stream_intrabank_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    source = _stream_source(feed_dir)
    home = _stream_home(spark, "edges", source)
    return streams.stream_edges(spark, source, f"{home}/edges", f"{home}/checkpoint")


def stream_vertex_merge(spark: SparkSession, feed_dir: str) -> DataFrame:
    source = _stream_source(feed_dir)
    home = _stream_home(spark, "vertices", source)
    return streams.stream_vertex_merge(spark, source, f"{home}/vertices", f"{home}/checkpoint")


def stream_component_updates(spark: SparkSession, feed_dir: str) -> DataFrame:
    source = _stream_source(feed_dir)
    home = _stream_home(spark, "labels", source)
    return streams.stream_component_labels(spark, source, f"{home}/labels", f"{home}/checkpoint")


def stream_intrabank_edges_late(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Edges of daily deliveries that were booked more than seven days behind the newest transfer before them."""
    source = _stream_source(feed_dir, deliveries.INTRABANK_DAILY)
    return stream_late_edges(spark, source, _stream_home(spark, "late", source))
