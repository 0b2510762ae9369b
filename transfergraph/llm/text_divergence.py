"""Quality rules: how far a document's characters and common words are from those of its language.

Every language has two reference histograms, taken over all its documents: the median share of
each character class, and the mean share of each of its most frequent words.  Every document
counts alike, so a very long one does not shift what is usual.  A document is compared with both by
the Jensen-Shannon distance, which is 0 for equal and 1 for disjoint histograms.  A histogram of
few items is far from any reference by chance alone, so each distance counts only from a
minimum length on.  Plain rules on length and repetition come first.

All of it is DataFrame expressions.  Texts are never shuffled: only word counts are, and every
document meets the few rows of references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transfergraph.session import Scratch

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Character classes, each counted in what the ones before it leave; the rest is the last class.
CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "letters": r"\p{L}+", "digits": r"\p{N}+", "marks": r"[.,;:!?'\"()-]+"}
COMMON_WORDS = 24
MEDIAN_ACCURACY = 10_000
# What all words of a document weigh together when words are counted.
DOCUMENT_WEIGHT = 10**9
MIN_WORDS = 50
# A document fails when more than this percentage of its words lies in repeated windows of three.
MAX_REPEATED_PERCENT = 50
# Lengths from which the distances count, and the largest ones that pass.
MIN_CHARACTERS = 200
MAX_CLASS_DISTANCE = 0.27
MIN_COMMON_LENGTH = 100
MAX_WORD_DISTANCE = 0.31


def _strip(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_measures(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, words, classes)`` and the plain counts of every row of ``docs``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    packed = _strip(F.col("body"), " \t\n\x0b\f\r")
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    read = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("body")).select(
        "doc_id",
        "lang",
        F.array_remove(F.split("body", WHITE_SPACE), "").alias("words"),
        packed.alias("packed"),
        lines.alias("lines"),
    )
    counted = read.select(
        "doc_id",
        "lang",
        "words",
        "packed",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length("packed").cast("bigint").alias("word_chars"),
        (F.char_length("packed") - F.char_length(_strip(F.col("packed"), SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    return _with_classes(_with_repeats(counted))


def _with_repeats(counted: DataFrame) -> DataFrame:
    """Words inside windows that occur more than once: equal windows are neighbours once sorted.

    Windows are told apart by 64-bit hashes.  Two different windows of one text share a hash
    once in 10**13 texts of a thousand words.
    """
    starts = F.sequence(F.lit(0), F.size("words") - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    repeated = F.size(F.array_distinct("hashes")) < F.size("hashes")
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twin = lambda x, k: (F.get("placed", k - 1)["h"] == x["h"]) | (F.get("placed", k + 1)["h"] == x["h"])
    steps = lambda i, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), i - F.get("places", k - 1)))
    return (
        counted.withColumn("hashes", F.when(F.size("words") > 3, hashes))
        .withColumn("placed", F.when(repeated, placed))
        .drop("hashes")
        .withColumn(
            "places",
            F.sort_array(F.transform(F.filter("placed", lambda x, k: F.coalesce(twin(x, k), F.lit(False))), lambda x: x["i"])),
        )
        .drop("placed")
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(F.transform("places", steps), F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint"),
        )
        .drop("places")
    )


def _with_classes(counted: DataFrame) -> DataFrame:
    """Characters of every class; each pattern is searched only in what the ones before it left."""
    left = "packed"
    for name, pattern in CLASSES.items():
        counted = counted.withColumn(f"left_{name}", F.regexp_replace(left, pattern, ""))
        left = f"left_{name}"
    lengths = [F.char_length(c) for c in ("packed", *[f"left_{name}" for name in CLASSES])]
    sizes = [before - after for before, after in zip(lengths, lengths[1:], strict=False)] + [lengths[-1]]
    return counted.withColumn("classes", F.array(*sizes)).drop("packed", *[f"left_{name}" for name in CLASSES])


def language_references(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """``(ref_lang, ref_classes, common, ref_words)``: one row per language, null being one of its own.

    ``ref_words`` holds the shares of the ``common`` words and last that of all others.
    """
    measured = text_measures(docs).select("lang", "words", "classes")
    characters = F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    share = lambda i: F.when(characters > 0, F.get("classes", F.lit(i)) / characters)
    median = lambda i: F.coalesce(F.percentile_approx(share(i), 0.5, MEDIAN_ACCURACY), F.lit(0.0))
    # whole numbers, so that sums do not depend on their order
    weight = F.floor(F.lit(DOCUMENT_WEIGHT) / F.greatest(F.size("words"), F.lit(1)))
    classes = measured.groupBy("lang").agg(
        F.array(*[median(i) for i in range(len(CLASSES) + 1)]).alias("classes"),
        # the words of a document weigh this together, but for rounding; counting them again would cost another split
        (F.count_if(characters > 0) * DOCUMENT_WEIGHT).alias("all_words"),
    )
    counts = (
        measured.select("lang", weight.alias("weight"), F.explode("words").alias("word"))
        .groupBy("lang", F.lower("word").alias("word"))
        .agg(F.sum("weight").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "word"))
    common = (
        counts.withColumn("place", place)
        .where(F.col("place") <= common_words)
        .groupBy(F.col("lang").alias("common_lang"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("common"))
    )
    total = F.aggregate("classes", F.lit(0.0), lambda a, b: a + b)
    shares = F.transform("common", lambda w: w["n"] / F.col("all_words"))
    return classes.join(common, F.col("lang").eqNullSafe(F.col("common_lang"))).select(
        F.col("lang").alias("ref_lang"),
        F.transform("classes", lambda n: n / total).alias("ref_classes"),
        F.transform("common", lambda w: w["word"]).alias("common"),
        F.concat(shares, F.array(1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))).alias("ref_words"),
    )


def jensen_shannon(first: Column, second: Column) -> Column:
    """Distance from 0 to 1 between two arrays of shares."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(first, second, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every row of ``docs``.

    ``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance, word_distance)``.  ``base_failed`` is true below 50 words, or when more than
    half of the words lie in windows of three words that the text repeats.  A distance is null where the text is too
    short for it, and then it cannot fail.  A null text counts as empty; documents without a language are
    compared with each other.  Rows with null or repeated ids are judged one by one.
    """
    references = Scratch(docs.sparkSession, "language-references").table(language_references(docs))
    judged = text_measures(docs).join(references, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    # the few common words are picked out first, so that each of them is counted in a short list
    lowered = judged.withColumn(
        "words", F.transform(F.filter("words", lambda w: F.array_contains("common", F.lower(w))), F.lower)
    )
    found = F.transform("common", lambda w: F.size("words") - F.size(F.array_remove("words", w)))
    counted = lowered.withColumn("found", found)
    others = F.col("n_words") - F.aggregate("found", F.lit(0), lambda a, b: a + b)
    word_shares = F.transform(F.concat("found", F.array(others)), lambda n: n / F.col("n_words"))
    class_shares = F.transform("classes", lambda n: n / F.col("word_chars"))
    measured = counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
        F.when(F.col("word_chars") >= MIN_CHARACTERS, jensen_shannon(class_shares, F.col("ref_classes"))).alias("class_distance"),
        F.when(F.col("n_words") >= MIN_COMMON_LENGTH, jensen_shannon(word_shares, F.col("ref_words"))).alias("word_distance"),
    )
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE
    )
    return measured.select(*measured.columns[:7], (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance")
