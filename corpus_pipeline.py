"""From raw documents to packed training sequences.

Toxic documents go, boilerplate lines go, one document of each group of near
copies stays, the sources are mixed to their weights, and the result is packed
into sequences.  Every stage takes ``(spark, docs, data_dir)`` and returns a
DataFrame; its rows are written and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfergraph.llm import line_spread, packing, queries, simhash, source_mix, toxicity
from transfergraph.session import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, queries.read_table(spark, data_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cross-site lines go; ``n_chars``, where the table has it, follows the text."""
    return line_spread.without_boilerplate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mix.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, queries.tokenizer_json())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    scratch = Scratch(spark, "corpus")
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        following = scratch.table(stage(spark, docs, data_dir))
        scratch.drop(docs)
        docs = following
    return docs
