"""Mixing, packing, URL rules and the two classifiers.  All rows are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transfergraph.llm import line_quality, packing, queries, source_mix, toxicity, url_rules

TEXTS = ["", None, "  \n", "It's. IT'S! Á x́ <|endoftext|>. <|ENDOFTEXT|> ΑΣ. Σ", "İstanbul I'LL... don't!? ½. 3.14", "a b " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_json(os.environ.get("TOKENIZER_DIR"))


def test_packing_round_trip(spark, vocabulary):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choices(["red", "Blue,", "green.", "étoile"], k=rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("start", F.lit("x"))
    pieces = packing.pack(docs.repartition(3), vocabulary).toPandas()
    tokenizer = Tokenizer.from_str(vocabulary)
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for piece in pieces[pieces.doc_id == doc_id].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all()
        total = int(rows.length.sum())
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


def test_packing_keeps_large_ids_beside_null_ones(spark, vocabulary):
    rows = [((1 << 62) + 1, "red"), (None, "blue"), ((1 << 62) + 2, None)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), vocabulary)
    assert {r["doc_id"] for r in pieces.collect()} == {r[0] for r in rows}


def test_token_ids_of_every_letter_beside_marks(vocabulary):
    tokenizer, encoder = Tokenizer.from_str(vocabulary), packing.WordEncoder(vocabulary)
    letters = [c for c in map(chr, range(0x21, 0x10000)) if not "\ud800" <= c <= "\udfff"]
    forms = ["{}", "{}.", ".{}", "na{}", "na{}?!", "{}na,"]
    texts = ["BELEDİYESİ.", *(form.format(c) for c in letters for form in forms)]
    wrong = [t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True) if [*e.ids, 1] != encoder.encode(t).tolist()]
    assert not wrong


def test_source_targets_share_the_excess(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 1000), ("d", 900), (None, 0)]
    got = {r["source"]: r["target"] for r in source_mix.source_targets(spark.createDataFrame(sizes, "source string, size bigint")).collect()}
    # 4500 words by weights 5, 2, 1, 5, 2: a stops at 200, then d at 1800; b and c share 2500 by 2 and 1, so b stays under 2000
    assert got["a"] == 200 and got["d"] == 1800 and got[None] == 0
    assert got["b"] == pytest.approx(5000 / 3) and got["c"] == pytest.approx(2500 / 3)


def test_mix_takes_what_it_plans(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)) + "\n", rng.choice(["x", "y", "z", None])) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, "x"), (5, rows[5][1], rows[5][2])], "doc_id bigint, text string, source string")
    plan = source_mix.mix_plan(docs).toPandas()
    assert len(plan) == 402 and (plan.taken <= 2 * plan["size"]).all()
    by_source = plan.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(by_source.taken - by_source.target) <= 0.05 * by_source.target + 5).all()
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0] == plan.taken.sum()
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_mix_emits_whole_documents_near_the_target(spark):
    rng = random.Random(4)
    texts = [" ".join(f"{i}.{n}" for n in range(rng.choice([3, 40, 400]))) for i in range(240)]
    docs = spark.createDataFrame([(i, t, "xyz"[i % 3]) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    copies = Counter((r["doc_id"], r["text"]) for r in source_mix.mix_sources(docs).collect())
    assert copies.keys() <= set(enumerate(texts))
    plan = source_mix.mix_plan(docs).toPandas()
    for _, rows in plan.groupby(plan.doc_id % 3):
        rate = rows.target.iloc[0] / rows.source_size.iloc[0]
        taken = [copies[i, texts[i]] for i in rows.doc_id]
        assert set(taken) <= {int(rate), int(rate) + 1}
        assert (rows.taken == rows["size"] * taken).all()
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 400


def test_extra_copies_do_not_depend_on_document_size(spark):
    # 400 sources with one large document each, which is most of its source
    rows = [(3 * s + i, " ".join(["w"] * n), f"s{s:03}") for s in range(400) for i, n in enumerate((90, 5, 5))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    plan = source_mix.mix_plan(docs, weights=(1,), total_share=0.4).toPandas()
    drawn = plan.taken > 0
    assert abs(drawn[plan["size"] == 90].mean() - 0.4) < 0.1 and abs(drawn[plan["size"] == 5].mean() - 0.4) < 0.1


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://Example.ORG/es/1", "https://a.example.org/en/12?x#y", "http://notexample.org/es/",
            "x://b.com/fr/", "x://b.com/de/1#/fr/", "x://com/fr/", "x://org", "x://org?/", "x://a.net/fr/", "x://a.org://b/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("other"))
    rules = url_rules.rules_frame(spark, url_rules.DEFAULT_RULES)

    def judged(url):
        _, mark, rest = (url or "").partition("://")
        host = re.match("[^/?#]*", rest)[0] if mark else ""
        path = re.match("[^?#]*", rest[len(host) :])[0] if mark else ""
        host = host.lower()
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in url_rules.DEFAULT_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")

    got = url_rules.judge_urls(pages, rules)
    assert {r["page_id"]: tuple(r)[1:] for r in got.collect()} == {i: judged(u) for i, u in enumerate(urls)}
    assert "Python" not in got._jdf.queryExecution().toString()


def test_fuzzy_lexicon_matches_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    stems = [toxicity.Stem("grimble$", 1, 0.9), toxicity.Stem("worf", 0, 0.9)]
    lexicon = toxicity.FuzzyLexicon(stems)
    words = ["grimble", "grimbl", "gr1mble", "grrimble", "grimbles", "rgimble", "grim", "worfen", "worf", "wor", "xworf", ""]
    for word in words:
        assert (lexicon.match(word) >= 0) == (distance(word, "grimble") <= 1 or word.startswith("worf")), word


def test_quotation_is_not_abuse():
    lexicon = toxicity.FuzzyLexicon([toxicity.Stem("grimble$", 1, 0.95)])
    assert toxicity.score_text("you are a grimble", lexicon) >= 0.5 > toxicity.score_text('they used "grimble" twice: "grimble"', lexicon) > 0
    assert toxicity.score_text(None, lexicon) == toxicity.score_text("", lexicon) == 0


def labelled_docs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=40)
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        if toxic:
            text[rng.randrange(40)] = rng.choice(["grimble", "worfling", "worfset", "worfan"])
        lines = [" ".join(text[:20]), " ".join(text[20:])]
        rows.append((i, "\n".join(lines if good else [x.upper().replace(" ", "!! ") for x in lines])))
        labels.append((i, good, toxic))
    return spark.createDataFrame([*rows, (900, None), (None, "")], "doc_id bigint, text string"), spark.createDataFrame(
        [*labels, (None, 1, 1), (901, None, None)], "doc_id bigint, quality int, toxic int"
    )


@pytest.mark.parametrize(("module", "label"), [(toxicity, "toxic"), (line_quality, "quality")])
def test_held_out_accuracy(spark, module, label):
    docs, labels = labelled_docs(spark)
    scored = module.score_documents(docs, labels)
    assert scored.count() == 602
    unseen = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in unseen.doc_id)
    assert (unseen.predicted == unseen[label]).mean() > 0.95
    assert module.score_documents(docs, labels.limit(0)).where("score between 0 and 1").count() == 602
    assert module.score_documents(docs.limit(0), labels).count() == 0


def test_rare_and_long_toxic_terms_are_learned(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    long_term = "m" + "no" * 20 + "z"
    rows = []
    for i in range(3000):
        toxic = i % 2
        # most toxic texts hold common terms, 0.5 % only a rare one, and 0.5 % only a very long one that begins like a harmless word
        term = {1: "quorple", 3: long_term}.get(i % 400, rng.choice(["grimble", "worfling"])) if toxic else "m" + "no" * 20 + "ne"
        rows.append((i, " ".join([*rng.choices(words, k=30), term]), toxic))
    copies = [(5001 + i, "xanthic copied text", 1) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows + copies], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows + copies], "doc_id bigint, toxic int")
    lexicon = toxicity.FuzzyLexicon(toxicity.learn_lexicon(docs, labels))
    for text in ("a quorple here", "a quorpl here", f"so {long_term}", "worfling"):
        assert toxicity.score_text(text, lexicon) >= 0.5, text
    scored = toxicity.score_documents(docs, labels).where("held_out and doc_id < 5000").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.toxic).mean() > 0.99


def test_line_marginals_match_enumeration():
    odds, agreement, n = np.array([0.3, -1.2, 0.8, 2.0]), 0.7, 4
    total, good, agree = 0.0, np.zeros(n), np.zeros(n)
    for states in np.ndindex(*[2] * n):
        state = np.array(states)
        same = state[1:] == state[:-1]
        weight = np.exp(odds @ state + agreement * same.sum())
        total, good = total + weight, good + weight * state
        agree[1:] += weight * same
    got = line_quality.marginals(np.append(odds, 5.0), np.array([4, 1]), agreement)
    assert np.allclose(got[0][:4], good / total) and np.allclose(got[1][:4], agree / total)


def test_pipeline_on_whole_tables(spark, data_dir):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = str(Path(data_dir) / "sf0.001")
    docs = queries.read_table(spark, folder, "documents")
    for _, stage in pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns and docs.count() > 0
    assert pipeline.run(spark, folder).count() > 0
