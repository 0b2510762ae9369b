"""The whole job: preparation, then analysis of the edge table it saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfergraph.plans.analyze import analyze_graph
from transfergraph.plans.prepare import prepare_graph
from transfergraph.sinks.keyvalue import LookupStore


def run_all(
    spark: SparkSession,
    intrabank_source: str | DataFrame,
    kasoutgoing_source: str | DataFrame,
    store: LookupStore | None = None,
) -> DataFrame:
    """Run preparation, then analysis of the very version of the edge table that it saved.

    Both stages replace their tables whole and the export is an upsert, so
    running again from the start after a stop gives the same final state.
    """
    prepared = prepare_graph(spark, intrabank_source, kasoutgoing_source)
    return analyze_graph(spark, store=store, saved_edges=prepared.edges)
