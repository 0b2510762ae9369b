"""Document quality from a linear-chain conditional random field over its lines.

Every line is good or bad.  What a line looks like (its case, symbols, digits,
repeated words, ...), what its neighbours look like, and whether neighbours
agree decide together: forward and backward passes give each line's
probability of being good.  The probabilities, weighted by the lengths of the
lines, average to the quality of the document, which a logistic step sets on
the scale of the labels.

The field is fitted on a bounded sample of labelled documents, whose lines take the label of
their document.  Scoring reads every line of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transfergraph.llm.labels import held_out, training_sample

THRESHOLD = 0.3
SAMPLE_PER_CLASS = 1500
STEPS = 200
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".,;:'\"()-"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)
SPACES = b" \t\r\x0b\x0c"


def line_features(line: bytes) -> tuple[float, ...]:
    """Shares and counts that describe one line; the first is the weight of the line, its length."""
    size = max(len(line), 1)
    words = line.split()
    count = max(len(words), 1)
    share = lambda chars: (len(line) - len(line.translate(None, chars))) / size
    return (
        size,
        min(np.log1p(size) / 8, 1.5),
        share(UPPER),
        share(DIGITS),
        min(10 * share(SYMBOLS), 3.0),
        share(STOPS) * 5,
        share(SPACES) * 2,
        1 - len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        min(size / count / 10, 3.0),
        float(not words),
    )


def document_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of their neighbours, line weights, and the number of lines per text."""
    lines = [(t or "").encode().split(b"\n") for t in texts]
    counts = np.array([len(x) for x in lines])
    own = np.array([line_features(x) for part in lines for x in part])
    weight, own = own[:, 0], own[:, 1:]
    ends = np.cumsum(counts)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), weight, counts


@dataclass(frozen=True)
class LineField:
    """Weights of a line's features for being good, reward for agreeing neighbours, and the scale of the result."""

    features: np.ndarray
    agreement: float
    slope: float = 1.0
    shift: float = 0.0


def marginals(odds: np.ndarray, counts: np.ndarray, agreement: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it agrees with the line before it (0 for first lines).

    ``odds`` are the lines' own log odds.  A message is the log odds that the lines on one side lend
    to a line.  All documents take their n-th step together, longest first.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    passed = lambda x: np.logaddexp(x + agreement, 0) - np.logaddexp(x, agreement)
    ahead, back = np.zeros(len(odds)), np.zeros(len(odds))
    active = len(sizes)
    for step in range(1, int(sizes.max(initial=0))):
        while sizes[active - 1] <= step:
            active -= 1
        at = starts[:active] + step
        ahead[at] = passed(odds[at - 1] + ahead[at - 1])
        at = starts[:active] + sizes[:active] - 1 - step
        back[at] = passed(odds[at + 1] + back[at + 1])
    good = 1 / (1 + np.exp(-np.clip(odds + ahead + back, -50, 50)))
    left = np.concatenate([[0.0], (odds + ahead)[:-1]])
    right = odds + back
    same = np.logaddexp(left + right, 0) + agreement
    agree = np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))
    agree[starts] = 0
    return good, agree


def _document_means(good: np.ndarray, weight: np.ndarray, counts: np.ndarray) -> np.ndarray:
    first = np.cumsum(counts) - counts
    return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)


def _ascend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Maximise a concave function by Adam steps along its gradient."""
    at, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def fit(texts: list[str], labels: np.ndarray, steps: int = STEPS) -> LineField:
    """Fit the field by the gradient of its likelihood: observed less expected features and agreements."""
    features, weight, counts = document_features(texts)
    truth = np.repeat(labels.astype(float), counts)
    # both classes weigh the same, and a document the same whatever its number of lines
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    importance = np.repeat(balance / counts, counts) / len(labels)
    inner = np.ones(len(truth))
    inner[np.cumsum(counts) - counts] = 0

    def gradient(at: np.ndarray) -> np.ndarray:
        good, agree = marginals(features @ at[:-1], counts, at[-1])
        own = features.T @ ((truth - good) * importance)
        return np.append(own, ((inner - agree) * importance).sum()) - 1e-3 * at

    at = _ascend(gradient, features.shape[1] + 1, steps, 0.1)
    good, _ = marginals(features @ at[:-1], counts, at[-1])
    mean = _document_means(good, weight, counts) - 0.5

    def scale(x: np.ndarray) -> np.ndarray:
        miss = (labels - 1 / (1 + np.exp(-(x[0] * mean + x[1])))) * balance / len(labels)
        return np.array([(miss * mean).sum(), miss.sum()]) - 1e-4 * x

    slope, shift = _ascend(scale, 2, 400, 0.1)
    return LineField(at[:-1], float(at[-1]), float(slope), float(shift))


def score_texts(texts: list[str | None], field: LineField) -> np.ndarray:
    """Quality of whole texts from 0 to 1."""
    if not texts:
        return np.empty(0)
    features, weight, counts = document_features(texts)
    good, _ = marginals(features @ field.features, counts, field.agreement)
    return 1 / (1 + np.exp(-(field.slope * (_document_means(good, weight, counts) - 0.5) + field.shift)))


def learn_field(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> LineField | None:
    """The field fitted on at most ``sample_per_class`` labelled documents of each class; None without both classes."""
    sample = training_sample(docs, labels, "quality", sample_per_class).select("doc_id", "text", "label").toPandas()
    if sample["label"].nunique() < 2:
        return None
    sample = sample.sort_values(["doc_id", "text"])
    return fit(sample["text"].to_list(), sample["label"].to_numpy())


def quality(text: Column, field: LineField | None) -> Column:
    """Column of quality scores; 0.5 everywhere without a field.  Null texts score as empty ones."""
    if field is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [score_texts(texts.iloc[i : i + 500].to_list(), field) for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([np.empty(0), *parts]))

    return score(text.cast("string"))


def score_documents(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per row of ``docs``."""
    field = learn_field(docs, labels, sample_per_class)
    return docs.select(
        "doc_id", held_out(docs["doc_id"]).alias("held_out"), quality(docs["text"], field).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
