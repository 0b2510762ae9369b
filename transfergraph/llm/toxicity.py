"""Toxic documents by a learned lexicon, matched through misspellings and weighed by context.

**Lexicon.**  From labelled documents come the word stems that occur in toxic
texts and practically never in others.  A stem is extended letter by letter as
long as nearly all its documents agree on the next one; ``$`` stands for the
end of a word, so ``trash$`` is a whole word and ``lowei`` any word so begun.
A few distinct toxic texts are enough for a rare term, provided that no other stem
explains them; copies of a text count once.

**Matching.**  The stems form a trie.  A Levenshtein automaton runs over it:
its states are sets of (trie node, edits so far), built when first met, so a
word is read once, letter by letter, against all stems at once, and most words
fail within a few letters.  How many edits a stem allows is decided on the same
labelled texts: as many as leave other texts unmatched.

**Context.**  Each match is judged by the words around it.  Between quotation
marks, or after a word of reporting, it is a quotation.  Quotations alone
never make a document toxic, however many there are; a plain match does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transfergraph.llm.labels import held_out, training_sample
from transfergraph.session import Scratch

THRESHOLD = 0.5
SAMPLE_PER_CLASS = 4000
END = "$"
MIN_STEM = 4
# A stem needs this many distinct toxic texts, and this share of all its (class-weighted) texts to be toxic.
MIN_DOCUMENTS = 4
MIN_PRECISION = 0.98
# A text with this many chosen stems needs no more.  Stems in less than this share of the toxic texts are rare:
# chance alone gives some of them, so only texts without any other stem speak for them.
EXPLAINED = 3
RARE = 0.02
# Word beginnings of up to this many letters are counted, and every whole word of any length.
LONGEST_BEGINNING = 24
# A stem grows by a letter while this share of its documents goes along.
AGREEMENT = 0.9
# Words on each side of a match that tell quotation from abuse.
WINDOW = 6
QUOTED_WEIGHT = 0.3
# Words that report what others say, in the languages of the corpus.
REPORTING = frozenset(
    "said says say wrote writes called calls quote quoted quotes word term slur "
    "dit disait appelle mot terme citation sagte sagt schrieb nannte wort zitat dijo dice llama palabra cita".split()
)
_TOKEN = re.compile(r"\w+|[\"“”„«»]")
_WORD = re.compile(r"\w+")
_OPENING, _CLOSING = frozenset("\"“„«»"), frozenset("\"”“»«")
CACHE_WORDS = 200_000


@dataclass(frozen=True)
class Stem:
    text: str
    edits: int
    weight: float


class FuzzyLexicon:
    """A Levenshtein automaton over the trie of the stems, built state by state."""

    def __init__(self, stems: list[Stem]):
        self.stems = stems
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.most_edits = [0]
        for number, stem in enumerate(stems):
            node = 0
            self.most_edits[0] = max(self.most_edits[0], stem.edits)
            for letter in stem.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.most_edits.append(0)
                node = self.children[node][letter]
                self.most_edits[node] = max(self.most_edits[node], stem.edits)
            self.ends[node] = number
        self.letters = {letter for c in self.children for letter in c}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[int] = []
        self.start = self._state({(0, 0)})
        self.seen: dict[str, int] = {}

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """Number of the state for these positions and all that skipped stem letters lead to; -1 if none is left."""
        todo = [p for p in reached if p[1] <= self.most_edits[p[0]]]
        closed: dict[int, int] = {}
        while todo:
            node, edits = todo.pop()
            if closed.get(node, 99) <= edits:
                continue
            closed[node] = edits
            for letter, child in self.children[node].items():
                if letter != END and edits < self.most_edits[child]:
                    todo.append((child, edits + 1))
        if not closed:
            return -1
        key = frozenset(closed.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            found = [self.ends[n] for n, e in key if n in self.ends and e <= self.stems[self.ends[n]].edits]
            self.accepts.append(min(found, default=-1))
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if letter != END:
                reached.add((node, edits + 1))
            for expected, child in self.children[node].items():
                if expected == letter:
                    reached.add((child, edits))
                elif END not in (expected, letter):
                    reached.add((child, edits + 1))
        return self._state(reached)

    def match(self, word: str) -> int:
        """Number of a stem that the word matches, or -1."""
        state = self.start
        for letter in word + END:
            known = letter if letter in self.letters else ""
            following = self.moves[state].get(known)
            if following is None:
                following = self.moves[state][known] = self._move(state, known)
            if following < 0:
                return -1
            if self.accepts[following] >= 0:
                return self.accepts[following]
            state = following
        return -1

    def matches(self, words: set[str]) -> dict[str, int]:
        """The words that match, with their stems."""
        if not self.stems:
            return {}
        if len(self.seen) > CACHE_WORDS:
            self.seen.clear()
        found = {}
        for word in words:
            stem = self.seen.get(word)
            if stem is None:
                stem = self.seen[word] = self.match(word)
            if stem >= 0:
                found[word] = stem
        return found


def score_text(text: str | None, lexicon: FuzzyLexicon) -> float:
    """Toxicity of a whole text from 0 to 1; 0 where no stem matches."""
    lowered = (text or "").lower()
    hits = lexicon.matches(set(_WORD.findall(lowered)))
    if not hits:
        return 0.0
    tokens = _TOKEN.findall(lowered)
    clean, quoted = 1.0, 0.0
    for at, token in enumerate(tokens):
        if token not in hits:
            continue
        before, after = tokens[max(0, at - WINDOW) : at], tokens[at + 1 : at + 1 + WINDOW]
        in_marks = not _OPENING.isdisjoint(before) and not _CLOSING.isdisjoint(after)
        weight = lexicon.stems[hits[token]].weight
        if in_marks or not REPORTING.isdisjoint(before[-3:]):
            quoted = max(quoted, weight)
        else:
            clean *= 1 - weight
    return 1 - clean * (1 - QUOTED_WEIGHT * quoted)


def _beginnings(text: str) -> set[str]:
    """The whole words of a text and their beginnings, each once."""
    words = set(_WORD.findall(text.lower()))
    begun = {(w + END)[:n] for w in words for n in range(MIN_STEM, min(len(w), LONGEST_BEGINNING) + 1)}
    return begun | {w + END for w in words if len(w) + 1 >= MIN_STEM}


def _count_beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each class by the beginnings of their words."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"], strict=True):
            counts[label].update(_beginnings(text))
        stems = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"stem": stems, "toxic": [counts[1][s] for s in stems], "other": [counts[0][s] for s in stems]})


def _grow(counts: dict[str, int]) -> set[str]:
    """The beginnings at which the documents of a stem part ways."""
    longer: dict[str, list[str]] = {}
    for stem in counts:
        longer.setdefault(stem[:-1], []).append(stem)
    grown = set()
    for stem in counts.keys() - {s for s in counts if s[:-1] in counts}:
        while stem in longer:
            best = max(longer[stem], key=lambda s: (counts[s], s))
            if counts[best] < AGREEMENT * counts[stem]:
                break
            stem = best
        grown.add(stem)
    return grown


def _cover(documents: dict[str, set], rare: float) -> list[str]:
    """Stems that each help to explain several toxic texts which few stems before them do, or none if the stem is rare.

    Near copies of one toxic text share nearly all their words; only words that toxic
    texts of other content share as well come through.
    """
    chosen, covered = [], Counter()
    for stem in sorted(documents, key=lambda s: (-len(documents[s]), s)):
        enough = EXPLAINED if len(documents[stem]) >= rare else 1
        if sum(covered[d] < enough for d in documents[stem]) >= MIN_DOCUMENTS:
            chosen.append(stem)
            covered.update(documents[stem])
    return chosen


def _allowed_edits(stem: str) -> int:
    letters = len(stem.rstrip(END))
    return 0 if letters < 5 else 1 if letters < 9 else 2


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> list[Stem]:
    """Stems of toxic words, learned from at most ``sample_per_class`` labelled documents of each class.

    Without labelled toxic documents the list is empty and every text scores 0.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    drawn = training_sample(docs, labels, "toxic", sample_per_class)
    sample = scratch.table(drawn.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label")))
    size = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not size.get(1):
        return []
    weight = size[1] / max(size.get(0, 0), 1)
    share = F.col("toxic") / (F.col("toxic") + F.col("other") * weight)
    counted = (
        sample.mapInPandas(_count_beginnings, "stem string, toxic bigint, other bigint")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= MIN_DOCUMENTS) & (share >= MIN_PRECISION))
    )
    grown = _grow({r["stem"]: r["toxic"] for r in counted.collect()})

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for number, text in zip(batch["doc_id"], batch["text"], strict=True):
                found += [(stem, number) for stem in _beginnings(text) & grown]
            yield pd.DataFrame(found, columns=["stem", "doc_id"])

    documents: dict[str, set] = {}
    for row in sample.where("label = 1").mapInPandas(holders, "stem string, doc_id bigint").toLocalIterator():
        documents.setdefault(row["stem"], set()).add(row["doc_id"])
    stems = [Stem(s, e, 1.0) for s in _cover(documents, RARE * size[1]) for e in range(_allowed_edits(s) + 1)]

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together, each = FuzzyLexicon(stems), [FuzzyLexicon([s]) for s in stems]
        for batch in batches:
            counts = Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = together.matches(set(_WORD.findall(text.lower())))
                counts.update((i, label) for i, m in enumerate(each) if any(m.match(w) >= 0 for w in words))
            yield pd.DataFrame([(i, c, n) for (i, c), n in counts.items()], columns=["stem", "label", "n"])

    tally = Counter()
    counted = sample.mapInPandas(hits, "stem int, label int, n bigint").groupBy("stem", "label").agg(F.sum("n").alias("n"))
    for row in counted.collect():
        tally[row["stem"], row["label"]] = row["n"]
    scratch.drop(sample)
    best: dict[str, Stem] = {}
    for i, stem in enumerate(stems):
        toxic, other = tally[i, 1], tally[i, 0] * weight
        if toxic and toxic / (toxic + other) >= MIN_PRECISION:
            best[stem.text] = Stem(stem.text, stem.edits, min(0.95, (toxic + 0.5) / (toxic + other + 1)))
    return list(best.values())


def toxicity(text: Column, stems: list[Stem]) -> Column:
    """Column of toxicity scores from 0 to 1 of whole texts; null and empty texts score 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = FuzzyLexicon(stems)
        for texts in batches:
            yield pd.Series([score_text(t, lexicon) for t in texts], dtype="float64")

    return score(text.cast("string"))


def score_documents(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per row of ``docs``."""
    stems = learn_lexicon(docs, labels, sample_per_class)
    return docs.select(
        "doc_id", held_out(docs["doc_id"]).alias("held_out"), toxicity(docs["text"], stems).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``docs`` without the documents that score as toxic; all columns and other rows stay as they are."""
    return docs.where(toxicity(docs["text"], learn_lexicon(docs, labels, sample_per_class)) < THRESHOLD)
