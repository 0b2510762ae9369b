"""Number parsing and party fingerprints against known values."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transfergraph.functions.fingerprint import fingerprint, fingerprint_array, party_id
from transfergraph.functions.parsing import parse_double, parse_long

# (text, whole-number value, floating-point value) as the JVM parsers read them
PARSE_CASES = [
    ("42", 42, 42.0),
    ("+42", 42, 42.0),
    ("-7", -7, -7.0),
    ("007", 7, 7.0),
    (" 42", 0, 42.0),
    ("42 ", 0, 42.0),
    ("42\n", 0, 42.0),
    ("\x00\t-4.5e1 \x1f", 0, -45.0),
    ("000", 0, 0.0),
    ("12.5", 0, 12.5),
    ("1e3", 0, 1000.0),
    ("1_000", 0, 0.0),
    ("0x10", 0, 0.0),
    ("0x1p3", 0, 8.0),
    ("10d", 0, 10.0),
    ("10f", 0, 10.0),
    ("NaN", 0, float("nan")),
    ("Infinity", 0, float("inf")),
    ("nan", 0, 0.0),
    ("inf", 0, 0.0),
    ("9223372036854775808", 0, 9.223372036854776e18),
    ("٤٢", 0, 0.0),
    ("1,5", 0, 0.0),
    ("1234.56 TL", 0, 0.0),
    ("TR12", 0, 0.0),
    ("", 0, 0.0),
    (None, 0, 0.0),
    ("0555 123 45 67", 0, 0.0),
    ("-7.50", 0, -7.5),
    ("1234e0", 0, 1234.0),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PARSE_CASES], "t string")
    rows = df.select("t", parse_long("t").alias("l"), parse_double("t").alias("d")).collect()
    for (text, want_long, want_double), row in zip(PARSE_CASES, rows):
        assert row["t"] == text
        assert row["l"] == want_long, text
        if math.isnan(want_double):
            assert math.isnan(row["d"]), text
        else:
            assert row["d"] == want_double, text


# Party ids in the shared namespace, computed with the JVM's MurmurHash3.stringHash.
GOLDEN_IDS = [
    ("1", -5838453236217109008),
    ("1001", -7477632427391525529),
    ("1002", 2063438129491809288),
    ("-7", 2137096992303980751),
    ("0", -6800736862486482600),
    ("Ada", 3465949242297348804),
    ("Çağrı Öz", 2464074925290191239),
]


def test_golden_party_ids(spark):
    df = spark.createDataFrame([(k,) for k, _ in GOLDEN_IDS] + [(None,), ("",)], "k string")
    got = [r[0] for r in df.select(party_id("k")).collect()]
    assert got == [v for _, v in GOLDEN_IDS] + [0, 0]
    other = spark.createDataFrame([("Cheque1001",)], "k string").select(fingerprint("k")).first()[0]
    assert other == 2805994776623713198


def _plain_murmur(units, seed=0xF7CA7FD2):
    m = 0xFFFFFFFF
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & m

    def scramble(k):
        return (rotl((k * 0xCC9E2D51) & m, 15) * 0x1B873593) & m

    h = seed
    i = 0
    while i + 1 < len(units):
        h = (rotl(h ^ scramble((units[i] << 16) + units[i + 1]), 13) * 5 + 0xE6546B64) & m
        i += 2
    if i < len(units):
        h ^= scramble(units[i])
    h ^= len(units)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & m
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & m
    return h ^ (h >> 16)


def _plain_fingerprint(s):
    if not s:
        return 0
    b = s.encode("utf-16-be")
    units = [int.from_bytes(b[i : i + 2], "big") for i in range(0, len(b), 2)]
    v = (_plain_murmur(units) << 32) | _plain_murmur(units[::-1])
    return v - (1 << 64) if v >= 1 << 63 else v


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), max_size=30))
def test_fingerprint_kernel_matches_plain_python(values):
    assert list(fingerprint_array(values)) == [_plain_fingerprint(v) for v in values]


def test_fingerprint_long_and_astral_texts():
    rng = random.Random(7)
    # made-up texts for the test: long names, decomposed letters and emoji
    values = ["x" * 901, "Ş" * 450 + "\U0001F600", "İstanbul", "\U0001F600", "ab", "a"]
    values += ["".join(rng.choice("abcÇğİı́ \U0001F4B0") for _ in range(rng.randrange(60))) for _ in range(200)]
    assert list(fingerprint_array(values)) == [_plain_fingerprint(v) for v in values]
