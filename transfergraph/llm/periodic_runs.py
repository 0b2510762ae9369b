"""Passages that repeat themselves word by word: all maximal periodic runs of every document.

A run is a stretch of consecutive words that has a period, is at least two periods
long, and cannot be extended without breaking it.  The runs of a
document are found in linear steps, without trying periods:

1. **Repeated words.**  A run holds a block of words twice, so only words in blocks that occur
   again are looked at.  The stretches of such words are joined with unique marks between them.
2. **Lyndon words.**  Phase one of Baier's suffix sorter groups the suffixes by the longest Lyndon
   word each begins with, so the group sizes are the Lyndon array.  It runs under the order of
   the words and under the reverse order; one of the two gives a root of every run (Bannai et al.,
   *The "Runs" Theorem*, 2017).
3. **Extension.**  Every root is extended to both sides by longest common extensions.  They are read from
   names of all blocks whose lengths are powers of two, so they are exact.

Documents are judged one by one inside the tasks that read them; nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shorter runs are ordinary text.
MIN_WORDS = 12
# Documents per Arrow batch that a task returns.
ROWS_OUT = 500
SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"


def lyndon_lengths(letters: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word beginning at every position; letters are 0 to n-1, each of them used.

    Groups of suffixes are taken from the highest down.  Every suffix of a group hands the group's
    word on to the nearest earlier suffix of a lower group.  That suffix moves to a
    new group just above its old one, once for all words that it got.
    """
    word = [1] * (max(letters, default=-1) + 1)  # length of the word that each group shares
    below = list(range(-1, len(word) - 1))
    above = list(range(1, len(word) + 1))
    members: list[list[int]] = [[] for _ in word]
    for place, letter in enumerate(letters):
        members[letter].append(place)
    group = list(letters)
    lower = list(range(-1, len(letters) - 1))  # nearest earlier place that may lie in a lower group
    taken = bytearray(len(letters))
    at = len(word) - 1
    while at >= 0:
        here = [i for i in members[at] if group[i] == at]
        for i in here:
            taken[i] = 1
        given: Counter = Counter()
        for i in here:
            j = lower[i]
            while j >= 0 and taken[j]:
                if lower[j] >= 0 and taken[lower[j]]:
                    lower[j] = lower[lower[j]]
                j = lower[j]
            lower[i] = j
            if j >= 0:
                given[j] += 1
        by_number: dict[int, list[int]] = {}
        for j, number in given.items():
            by_number.setdefault(number, []).append(j)
        for number in sorted(by_number, reverse=True):
            moved: dict[int, int] = {}
            for j in by_number[number]:
                old = group[j]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(word)
                    word.append(word[old] + number * word[at])
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    if above[old] < len(below):
                        below[above[old]] = new
                    above[old] = new
                group[j] = new
                members[new].append(j)
        at = below[at]
    return np.array([word[g] for g in group], dtype=np.int64)


class CommonExtensions:
    """How far two places of a sequence agree, forwards and backwards."""

    def __init__(self, letters: np.ndarray):
        # names[k][i] is equal for equal blocks of 2**k letters; longer ones are not needed once no two blocks are equal
        self.size = len(letters)
        self.names = [letters]
        while (step := 1 << (len(self.names) - 1)) * 2 <= self.size:
            last = self.names[-1]
            pairs = last[:-step] * (last.max() + 1) + last[step:]
            found, names = np.unique(pairs, return_inverse=True)
            if len(found) == len(pairs):
                break
            self.names.append(names)

    def after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Letters that agree from ``i`` and ``j`` on, for ``i < j``."""
        length = np.zeros(len(i), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, fits = self.names[k], j + length + (1 << k) <= self.size
            first, second = np.where(fits, i + length, 0), np.where(fits, j + length, 0)
            length += (fits & (names[first] == names[second])).astype(np.int64) << k
        return length

    def before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Letters that agree just before ``i`` and ``j``, for ``i < j``."""
        length = np.zeros(len(i), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, fits = self.names[k], i - length - (1 << k) >= 0
            first, second = np.where(fits, i - length - (1 << k), 0), np.where(fits, j - length - (1 << k), 0)
            length += (fits & (names[first] == names[second])).astype(np.int64) << k
        return length


def all_runs(letters: np.ndarray, shortest: int = 2) -> np.ndarray:
    """``(start, length, period)`` of every run of at least ``shortest`` letters, by start, then period."""
    letters = np.unique(letters, return_inverse=True)[1].astype(np.int64)
    n = len(letters)
    if n < 2:
        return np.empty((0, 3), np.int64)
    extensions, found = CommonExtensions(letters), []
    for order in (letters, letters.max() - letters):
        start = np.arange(n)
        period = lyndon_lengths(order.tolist())
        inside = start + period < n
        start, period = start[inside], period[inside]
        back = extensions.before(start, start + period)
        length = back + period + extensions.after(start, start + period)
        runs = length >= np.maximum(shortest, 2 * period)
        found.append(np.column_stack([start - back, length, period])[runs])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _in_repeated_blocks(words: np.ndarray, width: int) -> np.ndarray:
    """True for the words in blocks of ``width`` words that occur more than once (and for few others)."""
    blocks = len(words) - width + 1
    digest = np.zeros(blocks, np.uint64)
    for k in range(width):
        digest = digest * np.uint64(0x9E3779B97F4A7C15) + words[k : k + blocks].astype(np.uint64)
    order = np.argsort(digest)
    same = digest[order[1:]] == digest[order[:-1]]
    twice = np.zeros(blocks, np.int64)
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1
    change = np.zeros(len(words) + 1, np.int64)
    change[:blocks] += twice
    change[width:] -= twice
    return np.cumsum(change[:-1]) > 0


def word_runs(words: list[bytes], shortest: int = MIN_WORDS) -> np.ndarray:
    """The runs of a document's words, as :func:`all_runs` gives them."""
    none = np.empty((0, 3), np.int64)
    if len(words) < shortest:
        return none
    numbers: dict[bytes, int] = {}
    letters = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(numbers) == len(words):
        return none
    # a run of n words with period q has a block of n - q words twice, which is at least half of the shortest run
    places = np.flatnonzero(_in_repeated_blocks(letters, (shortest + 1) // 2))
    if not len(places):
        return none
    # every stretch keeps its words, followed by a mark that occurs nowhere else
    last = np.flatnonzero(np.diff(places, append=-1) != 1) + 1
    joined = np.insert(letters[places], last, len(numbers) + np.arange(len(last)))
    places = np.insert(places, last, -1)
    runs = all_runs(joined, shortest)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def _search(shortest: int):
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(kind)), ("collapsed", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_OUT):
                batch = whole.slice(first, ROWS_OUT)
                found, kept, sizes = [], [], []
                for text in batch.column("text"):
                    words = (text.as_py() or b"").split()
                    runs = word_runs(words, shortest)
                    sizes.append(len(words))
                    if len(runs):
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    found.append(runs)
                    kept.append(b" ".join(words))
                columns = np.concatenate(found).T
                ends = np.cumsum([0, *map(len, found)])
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), lists, pa.array(kept, pa.binary())], schema=schema
                )

    return run


def find_runs(docs: DataFrame, shortest: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``, one row per row of ``docs``.

    Words are what stands between ASCII white space and are numbered from 0.  ``runs`` lists the start, length and
    smallest period of every run of at least ``shortest`` words, by start, then period.
    ``collapsed`` is the text with one space between words and only the first period of
    every run: a word goes if any run holds it after that run's first period.

    A null or empty text has no words, no runs and an empty ``collapsed``.  Rows with
    null or repeated ids are judged like any others; further columns are ignored.
    """
    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return read.mapInArrow(_search(shortest), SCHEMA).withColumn("collapsed", F.col("collapsed").cast("string"))


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row of figures per row of :func:`find_runs`: its longest run, and digests of its runs and its collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs the four
    columns of the longest one are null.  ``exponent_milli`` is its length in thousandths of its period.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(ranked)["run"]
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[longest[field].alias(field) for field in ("start", "length", "period")],
        F.floor(1000 * longest["length"] / longest["period"]).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
