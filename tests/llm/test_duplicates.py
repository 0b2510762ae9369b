"""Duplicate operators against brute-force versions, odd rows included.  All rows are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from transfergraph.llm import exact_dedup, line_spread, repeated_spans, simhash, vector_links

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_docs(spark, texts, extra=True):
    rows = [(i, t, None if i % 3 else "en", f"site{i % 4}" if i % 5 else None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    # columns whose names the operators use themselves
    return docs.withColumns({c: F.lit("other") for c in ("size", "node", "digest", "score", "key")}) if extra else docs


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 40, 200]))) for _ in range(30)]
    near = [b.replace(" ", "  ", 2) for b in base[:5]] + [b + " tail" for b in base[5:12]]
    return [*base, *near, *base[:4], None, "", " \n\t", "é" * 130, "é" * 130 + "!", "one", "ONE", "ab" * 5000]


def test_exact_groups(spark, texts):
    plain = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts]
    rows = {r["doc_id"]: r for r in exact_dedup.exact_groups(made_up_docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(rows[i]) == (i, keep, len(same), keep == i, digest)


def test_exact_groups_with_null_and_repeated_ids(spark):
    rows = [(None, "a b"), (None, "ab"), (7, "ab"), (7, "ab"), (None, "alone")]
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == [
        ("7", "None", 4), ("7", "None", 4), ("None", "None", 1), ("None", "None", 4), ("None", "None", 4)
    ]


def test_fingerprint_definition():
    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    for text in ["", " ", "One", "one two", "A b c d É", "x y z " * 50, "a\x0bb\xa0c d\ne"]:
        assert simhash.fingerprint(text) == plain(text)


def test_anchors_meet_for_close_halves():
    random_halves = np.random.default_rng(1).integers(0, 1 << 31, 200)
    for bit in (None, 0, 17, 30):
        other = random_halves if bit is None else random_halves ^ (1 << bit)
        first, second = (set(zip(*map(list, simhash.anchors_within_two(h)), strict=True)) for h in (random_halves, other))
        assert {row for row, _ in first & second} == set(range(200))


def test_simhash_groups(spark, texts):
    docs = made_up_docs(spark, texts)
    rows = simhash.simhash_groups(docs).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(prints, links)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(components(prints, links).values()))


def test_large_anchor_groups_link_like_small_ones(spark):
    from transfergraph.llm.groups import Forest

    prints = np.array([0b111 << i for i in range(0, 60)] + [1 << 62], dtype=np.int64)
    forest = Forest()
    simhash._link_group(prints, 3, forest)
    nodes, roots = forest.edges()
    links = [(a, b) for a in prints for b in prints if a < b and int(a ^ b).bit_count() <= 3]
    want = components(prints.tolist(), links)
    assert dict(zip(nodes.tolist(), roots.tolist(), strict=True)) == {k: v for k, v in want.items() if k != v}


def brute_repeats(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        rest = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for j, g in enumerate(gone) if g and (j == 0 or not gone[j - 1]))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(rest).hexdigest())
    return out


def test_repeated_spans(spark, texts):
    docs = made_up_docs(spark, [*texts, "x" * 99, "head " + (texts[3] or "") * 3 + " end"]).repartition(3)
    want = brute_repeats([*texts, "x" * 99, "head " + (texts[3] or "") * 3 + " end"])
    rows = repeated_spans.remove_repeats(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in rows} == want
    assert all(hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in rows)
    assert all(sum(s["length"] for s in r["removed"]) == r["n_removed"] for r in rows)


def test_crowded_passages_are_sliced_without_loss(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SLICE_STRETCHES", 3)
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh ", k=180))
    # one passage in ever new surroundings, of which some agree on one side
    sides = ["".join(rng.choices("klmnop ", k=90)) for _ in range(12)]
    texts = [rng.choice(sides) + passage[rng.randint(0, 40) :] + rng.choice(sides) for _ in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = repeated_spans.remove_repeats(made_up_docs(spark, texts).repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["doc_id"]: tuple(r)[1:5] for r in rows} == brute_repeats(texts)


def test_vector_links(spark):
    random_state = np.random.default_rng(5)
    base = random_state.standard_normal((60, 16))
    near = np.repeat(base[:6], 4, axis=0) + 0.1 * random_state.standard_normal((24, 16))
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (3 * base[1]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    rows = {r["vec_id"]: r for r in vector_links.link_vectors(table.withColumn("label", F.lit(1))).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    label = components(range(len(vectors + odd)), np.argwhere(close).tolist())
    for i in range(len(vectors + odd)):
        links = int(close[i].sum()) if i < len(vectors) else 0
        assert tuple(rows[i]) == (i, links, label[i], label[i] == i)


@pytest.mark.parametrize(("n_vectors", "dimensions"), [(2_000, 64), (10**6, 3), (10**6, 64), (10**8, 16), (10**8, 64)])
def test_close_vectors_share_filters_in_tables_of_any_size(n_vectors, dimensions):
    rng = np.random.default_rng(7)
    a, b = rng.standard_normal((2, 300, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.9**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    codes = vector_links.product_codes(n_vectors, 0.9, dimensions)
    filters = zip(vector_links.vector_filters(codes, a), vector_links.vector_filters(codes, b), strict=True)
    common = np.array([len(np.intersect1d(x, y)) for x, y in filters])
    assert common.mean() > 0.9 * vector_links.COMMON_FILTERS
    assert (common > 0).mean() > 0.99


def test_large_filters_are_sliced_without_loss(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SLICE_ROWS", 16)
    vectors = 1 + 0.02 * np.random.default_rng(6).standard_normal((90, 8))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    rows = vector_links.link_vectors(table).collect()
    assert {(r["n_links"], r["component_id"]) for r in rows} == {(89, 0)}


def test_boilerplate_lines_stay_once(spark):
    rows = [(i, f"own {i}\n menu \n\nend {i}", f"s{i % 12}") for i in range(24)]
    rows += [(30, None, "s1"), (31, "", None), (None, "menu\nrest", "s2"), (33, "few", "s1"), (34, "few", "s2")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_spread.remove_boilerplate(docs).collect()}
    assert got[0] == ("own 0\n menu \n\nend 0", 0)
    assert all(got[i] == (f"own {i}\n\nend {i}", 1) for i in range(1, 24))
    assert got[30] == (None, 0) and got[31] == ("", 0) and got[None] == ("menu\nrest", 0) and got[34] == ("few", 0)
    near = line_spread.remove_boilerplate(docs, min_sites=12).where("lines_removed > 0").count()
    assert near == 23 and line_spread.remove_boilerplate(docs, min_sites=13).where("lines_removed > 0").count() == 0


@pytest.mark.parametrize(
    "operator",
    [exact_dedup.exact_groups, simhash.simhash_groups, simhash.drop_near_copies, repeated_spans.remove_repeats, line_spread.remove_boilerplate],
)
def test_empty_tables(spark, operator):
    assert operator(made_up_docs(spark, [])).count() == 0
