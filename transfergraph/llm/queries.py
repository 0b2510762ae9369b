"""The operators of this package applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name, and returns one row per judged item.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transfergraph.llm import (
    exact_dedup,
    line_quality,
    line_spread,
    packing,
    repeated_spans,
    simhash,
    source_mix,
    text_divergence,
    toxicity,
    url_rules,
    vector_codes,
    vector_links,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the word-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near copies and group of every vector."""
    return vector_links.link_vectors(read_table(spark, data_dir, "embeddings"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the standard rules allow or block every page's URL."""
    return url_rules.judge_urls(
        read_table(spark, data_dir, "pages"), url_rules.rules_frame(spark, url_rules.DEFAULT_RULES)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"), with_text=False).drop("removed", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    return line_quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_json())


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return source_mix.mix_plan(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites carry."""
    return line_spread.remove_boilerplate(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def usual_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are long enough, do not repeat themselves and read like their language."""
    judged = text_divergence.judge_documents(read_table(spark, data_dir, "documents"))
    return judged.drop("class_distance", "word_distance")


def short_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every vector, and what the codes lose."""
    return vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings"))
