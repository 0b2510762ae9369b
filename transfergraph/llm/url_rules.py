"""Allow and block rules for URLs, by a blocked Bloom filter and an exact join.

A rule names a host, which includes its subdomains, and the beginning of a
path.  Every URL has a few possible rules: each of its host's endings with
each path beginning of a length that the rules use.  These keys are looked up
in a Bloom filter of the listed rules.  The filter is blocked: a key sets and tests its
bits in one 64-bit word, so one lookup decides.  Possible hits go
to a hash join with the rules themselves, which removes the false ones.

All of it is DataFrame expressions.  The filter takes about 2 bytes a rule; it
and the rules are broadcast only up to a checked number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# host, path beginning, verdict
DEFAULT_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
# Rules up to this number are broadcast: below 100 bytes each.
MAX_BROADCAST_RULES = 500_000


def rules_frame(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(host, path, verdict)`` rows of a short rule list."""
    entry = lambda h, p, v: F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
    return spark.range(1).select(F.inline(F.array(*[entry(*r) for r in rules])))


def _lower_ascii(text: Column) -> Column:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, letters, letters.lower())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _lower_ascii(part(1)), part(2)


def _word_of(key: list[Column], words: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(words))


def _bits_of(key: list[Column]) -> Column:
    """A 64-bit mask with up to ``BITS_PER_KEY`` bits set, taken from a second hash."""
    drawn = F.xxhash64(*key, F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per row of ``pages``.

    The longest fitting rule decides; of equally long ones the one with the
    longer host, then block before allow.  ``rule`` is its host and path, null
    where none fits; then the verdict is ``default``: the list says nothing
    against the URL.  Rules with a null or empty host are ignored.
    """
    listed = rules.where(F.col("host") != "").select(
        _lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    ).groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("rule_verdict"))
    facts = listed.agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(F.length("rule_path")).alias("lengths")
    ).first()
    small = facts["n"] <= MAX_BROADCAST_RULES
    sized = F.broadcast if small else (lambda frame: frame)
    words = max(1, -(-facts["n"] // KEYS_PER_WORD))
    rule_key = [F.col("rule_host"), F.col("rule_path")]
    bloom = (
        listed.select(_word_of(rule_key, words).alias("word"), _bits_of(rule_key).alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("filter"))
    )

    host, path = url_parts(F.col("url"))
    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.array(*[F.lit(n) for n in sorted(facts["lengths"])]).cast("array<int>")
    beginnings = F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    keys = F.flatten(
        F.transform(endings, lambda h: F.transform(beginnings, lambda p: F.struct(h.alias("host"), p.alias("path"))))
    )
    # one more key without a host keeps the URLs that no rule can fit
    none = F.array(F.struct(F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path")))
    asked = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("key", F.explode(F.concat(keys, none)))
    )
    key = [F.col("key.host"), F.col("key.path")]
    possible = (
        asked.withColumn("word", _word_of(key, words))
        .join(sized(bloom), "word", "left")
        .where(F.col("key.host").isNull() | (F.col("filter").bitwiseAND(_bits_of(key)) == _bits_of(key)))
    )
    fitting = possible.join(
        sized(listed), (F.col("key.host") == F.col("rule_host")) & (F.col("key.path") == F.col("rule_path")), "left"
    )
    best = F.max(
        F.when(
            F.col("rule_host").isNotNull(),
            F.struct(
                (F.length("rule_host") + F.length("rule_path")).alias("size"),
                F.length("rule_host").alias("host_size"),
                F.col("rule_verdict").alias("verdict"),
                F.concat("rule_host", "rule_path").alias("rule"),
            ),
        )
    )
    return (
        fitting.groupBy("row")
        .agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
