"""Periodic runs, quality rules and vector codes against brute-force versions.  All rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from transfergraph.llm import periodic_runs, text_divergence, vector_codes


def plain_runs(words, shortest):
    n, found = len(words), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            smaller = any(all(words[i + k] == words[i + k + q] for k in range(length - q)) for q in range(1, p))
            if j > i and length >= max(shortest, 2 * p) and not smaller:
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths():
    def plain(s):
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        return [max(n for n in range(1, len(s) - i + 1) if lyndon(s[i : i + n])) for i in range(len(s))]

    rng = random.Random(1)
    for _ in range(400):
        letters = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 14))]
        letters = np.unique(letters, return_inverse=True)[1].tolist()
        assert periodic_runs.lyndon_lengths(letters).tolist() == plain(letters)


def test_all_runs():
    rng = random.Random(2)
    for _ in range(400):
        s = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 40))]
        s = (s + s[:4] * rng.randint(0, 6) + [9] + s)[:70]
        assert [tuple(r) for r in periodic_runs.all_runs(np.array(s)).tolist()] == plain_runs(s, 2)


def test_runs_of_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "a b\tc\n" * 4, "x a b c d e f a b c d e f y", "é\xa0é " * 7, "ab cd " * 20_000]
    for _ in range(60):
        words = [rng.choice("abcd") * rng.randint(1, 2) for _ in range(rng.randint(5, 40))]
        texts.append(" ".join(words + words[-rng.randint(1, 9) :] * rng.randint(0, 5) + words))
    docs = spark.createDataFrame([*enumerate(texts), (3, "a " * 12), (None, "a " * 12)], "doc_id bigint, text string")
    found = periodic_runs.find_runs(docs.withColumns({c: F.lit("other") for c in ("runs", "words", "start")}).repartition(3))
    short = {i for i, t in enumerate(texts) if len(t or "") < 50_000}
    digests = {r["doc_id"]: r for r in periodic_runs.summarise_runs(found).collect()}
    seen = Counter()
    for row in found.collect():
        seen[row["doc_id"]] += 1
        if row["doc_id"] not in short - {3}:
            continue
        words = re.findall("[^\x20\x09-\x0d]+", texts[row["doc_id"]] or "")
        runs = plain_runs(words, 12)
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        summary, best = digests[row["doc_id"]], min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        milli = 1000 * best[1] // best[2] if runs else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(summary)[1:] == (
            len(runs), *best, milli, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(row["collapsed"].encode()).hexdigest()
        )
    assert seen[3] == 2 and seen[None] == 1
    long = digests[9]
    assert (long["n_runs"], long["start"], long["length"], long["period"]) == (1, 0, 40_000, 2)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_document_counts_and_verdicts(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", *("".join(rng.choices("abcdefgh", k=6)) for _ in range(4000))]
    weights = [400, 300, 200, *[1] * 4000]
    usual = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([60, 400]))).capitalize() + "." for _ in range(60)]
    odd = [None, "", "\n \n", "a", "a b c a b c", "a a a a", "x\ny\nx\n\nx \n", "é\xa0b \U0001f600 #*$%&|<>", "ab cd ef " * 30_000]
    junk = ["#$% &&| " * 40 + usual[0], re.sub("the|of|and", "zz", " ".join(usual[:3])).upper()]
    texts = usual + odd + junk
    rows = [(i, t, "xy" if i % 7 else None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, None), (0, texts[0], "xy")], "doc_id bigint, text string, lang string")
    judged = text_divergence.judge_documents(docs.withColumns({c: F.lit("other") for c in ("words", "common", "classes")}))
    assert "Python" not in judged._jdf.queryExecution().toString()
    got = judged.collect()
    assert len(got) == len(texts) + 2
    for row in got:
        if row["doc_id"] is not None:
            assert tuple(row)[1:7] == plain_counts(texts[row["doc_id"]])
        assert not (row["base_failed"] and row["kept"])
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert kept == set(range(60))
    assert text_divergence.judge_documents(docs.limit(0)).count() == 0


def test_jensen_shannon(spark):
    pairs = [([1.0, 0.0], [1.0, 0.0], 0.0), ([1.0, 0.0], [0.0, 1.0], 1.0), ([0.5, 0.5], [1.0, 0.0], 0.5579230452841438)]
    frame = spark.createDataFrame(pairs, "p array<double>, q array<double>, want double")
    for row in frame.select("want", text_divergence.jensen_shannon(F.col("p"), F.col("q")).alias("got")).collect():
        assert row["got"] == pytest.approx(row["want"])


def test_nearest_entry_is_exact():
    rng = np.random.default_rng(1)
    for width in (1, 3, 4, 7):
        for largest in (2, 300, vector_codes.largest_component(width)):
            parts, entries = (rng.integers(-largest, largest + 1, (n, width)) for n in (90, 33))
            codes, distances = vector_codes.nearest(parts, entries)
            plain = ((parts[:, None].astype(object) - entries[None].astype(object)) ** 2).sum(axis=2)
            assert (codes == plain.argmin(axis=1)).all() and (distances == plain.min(axis=1)).all()
    matrix = vector_codes.walsh_matrix(16)
    assert (matrix @ matrix.T == 16 * np.eye(16)).all()
    assert ((np.diff(matrix, axis=1) != 0).sum(axis=1) == np.arange(16)).all()


def plain_codes(vectors, parts, entries, rounds):
    """``vectors`` maps ids to lists of integers."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda v, p: min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e))
    for _ in range(rounds):
        held = [[[] for _ in book] for book in books]
        for v in cut.values():
            for p in range(parts):
                held[p][assign(v, p)].append(v[p])
        books = [
            [[sum(c) // len(h) for c in zip(*h, strict=True)] if h else old for old, h in zip(b, held[p], strict=True)]
            for p, b in enumerate(books)
        ]
    codes = {i: [assign(v, p) for p in range(parts)] for i, v in cut.items()}
    errors = {i: sum(distance(cut[i][p], books[p][e]) for p, e in enumerate(c)) for i, c in codes.items()}
    return codes, errors, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_vector_codes(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), (rng.normal(size=8) * 0.2).round(2).tolist(), None if i % 4 == 0 else int(i % 3)) for i in rng.permutation(120)]
    odd = [(500, None, 1), (501, [0.1] * 7 + [None], 1), (502, [0.1] * 7 + [float("nan")], 1), (503, [float("-inf")] * 8, None)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int").withColumn("code", F.lit("other"))
    got = {r["vec_id"]: r for r in vector_codes.encode_vectors(frame.repartition(3), parts=4, entries=7).collect()}
    codes, errors, digest = plain_codes({i: [int(np.floor(x * 256)) for x in v] for i, v, _ in rows}, 4, 7, 2)
    totals = Counter()
    for i, _, label in rows:
        totals[label] += errors[i]
    assert got.keys() == codes.keys()
    for i, _, label in rows:
        assert tuple(got[i])[1:] == ("".join(f"{c:02x}" for c in codes[i]), errors[i], totals[label], digest)
    assert vector_codes.encode_vectors(frame.where("vec_id >= 500")).count() == 0
    assert vector_codes.encode_vectors(frame.where("vec_id is null")).columns == list(got[0].asDict())
    # repeated and null ids, vectors of several lengths, and a component beyond every limit
    mixed = spark.createDataFrame([(1, [1.0], 1), (1, [1.0], 1), (None, [], 1), (None, [1e300, 2.0], None)], "vec_id bigint, embedding array<double>, label int")
    assert vector_codes.encode_vectors(mixed, parts=2, entries=4).count() == 4
