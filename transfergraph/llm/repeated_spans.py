"""Remove passages that occur earlier in the corpus, found in suffix order.

A byte goes when a window of ``width`` bytes around it also starts earlier: in
a document with a smaller id, or earlier in the same one.  Suffixes sorted by their
first ``width`` bytes, and by place where those agree, have equal windows side by
side; all but the first of them go.  How long a match is beyond that is not computed.

No single task could sort all suffixes, so the windows are dealt out first.
Every window belongs to its minimizer: the 24-byte string in it with the
smallest hash.  Equal windows have equal minimizers, so each minimizer can be
judged alone.

1. Neighbouring windows with one minimizer form a stretch, about 39 windows long. A
   stretch is described by its minimizer and a 64-bit sum of its windows' hashes.
2. Whole copies of a stretch are combined, first within each task, then per
   minimizer: all but the first are repeats.
3. Stretches that share a minimizer but differ, as at the edges of a copied
   passage, are fetched as text.  Their suffixes are sorted and matched.  A
   minimizer with very many of them, as in a passage that a third of all documents
   quote, is cut into slices; what is new in its slice is then compared
   with the other slices by digest.
4. The repeated windows are gathered per document and cut out.

Documents are told apart by id and a hash of the text.  Rows that repeat both
count as one document; of rows that repeat an id only, the order is fixed by
that hash.  Null ids come last.  Null texts are empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transfergraph.llm.groups import complete_groups
from transfergraph.session import Scratch

WIDTH = 100
GRAM = 24
# Bytes hashed at once; longer texts are cut into overlapping blocks.
BLOCK = 1 << 18
# Differing stretches of one minimizer whose suffixes are sorted together.
SLICE_STRETCHES = 4096
_PLACE = np.uint64((1 << 20) - 1)
# A place is a 23-bit text tag and the start of the window in its text.
START_BITS = 40
LAST_ID = (1 << 63) - 1
_LETTERS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.random.default_rng(8).integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray, factor: np.uint64) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= factor
    h ^= h >> np.uint64(29)
    return h


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of the texts ``data[starts:ends]``: first window, number of windows, minimizer, sum of windows."""
    count = len(data) - WIDTH + 1
    if count <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    hashes = {1: _LETTERS[data]}
    for level, span in enumerate((1, 2, 4, 8, 16, 32)):
        h = hashes[span]
        hashes[2 * span] = h[:-span] * _ODD[level] + h[span:]
    grams = len(data) - GRAM + 1
    gram = _mixed(hashes[16][:grams] * _ODD[6] + hashes[8][16 : 16 + grams], _ODD[7])
    window = hashes[64][:count] * _ODD[8] + hashes[32][64 : 64 + count]
    window = _mixed(window * _ODD[9] + hashes[4][96 : 96 + count], _ODD[10])
    least = (gram & ~_PLACE) | np.arange(grams, dtype=np.uint64)
    for span in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-span], least[span:])
    rest = WIDTH - GRAM + 1 - 64
    least = np.minimum(least[:count], least[rest : rest + count])
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = ends - starts >= WIDTH
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - WIDTH + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:count], dtype=np.int8))
    if not len(at):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    place = (least[at] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    total = np.add.reduceat(window[at], first).view(np.int64)
    return at[first], np.diff(np.append(first, len(at))), gram[place[first]].view(np.int64), total


def _joined_runs(doc: np.ndarray, place: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs of windows that follow each other in one document."""
    order = np.lexsort((place, doc))
    doc, place, n = doc[order], place[order], n[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + n[:-1])])[: len(doc)]
    first = np.flatnonzero(new)
    return doc[first], place[first], np.add.reduceat(n, first) if len(first) else n


def _later_copies(key, total, doc, place) -> tuple[np.ndarray, np.ndarray]:
    """Order by minimizer, sum and position, and which rows in it have an earlier equal stretch."""
    order = np.lexsort((place, doc, total, key))
    k, t, d, p = key[order], total[order], doc[order], place[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (t[1:] != t[:-1])])[: len(k)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (d != d[first]) | (p != p[first])


_ROWS = ["key", "total", "doc", "place", "n"]
_ROWS_DDL = ", ".join(f"{c} bigint" for c in _ROWS)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each batch; those with an earlier copy in the batch become repeats, with negative ``n``."""
    for batch in batches:
        found, block, size = [], [], 0

        def flush():
            data = np.frombuffer(b"".join(b for _, _, b in block), dtype=np.uint8)
            ends = np.cumsum([len(b) for _, _, b in block])
            starts = ends - [len(b) for _, _, b in block]
            at, n, key, total = stretches(data, starts, ends)
            row = np.searchsorted(starts, at, side="right") - 1
            docs, places = (np.array([x[i] for x in block], dtype=np.int64) for i in (0, 1))
            found.append((key, total, docs[row], places[row] + at - starts[row], n))

        for doc, tag, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "tag", "text")), strict=True):
            for start in range(0, max(1, len(text) - WIDTH + 1), BLOCK):
                part = text[start : start + BLOCK + WIDTH - 1]
                if len(part) < WIDTH:
                    continue
                block.append((doc, (tag << START_BITS) + start, part))
                size += len(part)
                if size >= BLOCK:
                    flush()
                    block, size = [], 0
        if block:
            flush()
        if found:
            key, total, doc, place, n = (np.concatenate(c) for c in zip(*found, strict=True))
            order, later = _later_copies(key, total, doc, place)
            again = order[later]
            d, p, m = _joined_runs(doc[again], place[again], n[again])
            order = order[~later]
            columns = [
                np.concatenate(c)
                for c in ((key[order], d * 31 + p), (total[order], p), (doc[order], d), (place[order], p), (n[order], -m))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_ROWS)


def _compare_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats as they are, later copies as repeats (``n`` negative), and stretches whose minimizer has others.

    Rows come sorted by all columns, so one row is all that is kept between
    batches: the first copy of the latest stretch, and whether it is already out.
    """
    latest, out = np.empty((0, len(_ROWS)), np.int64), False
    for batch in batches:
        rows = batch[_ROWS].to_numpy(np.int64)
        known = rows[rows[:, 4] < 0] * [1, 1, 1, 1, -1]
        rows = np.concatenate([latest, rows[rows[:, 4] >= 0]])
        first = np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])[: len(rows)]
        doc, place, n = _joined_runs(*np.concatenate([known, rows[~first]])[:, 2:].T)
        stretch = rows[first]
        same = stretch[1:, 0] == stretch[:-1, 0]
        shared = (np.concatenate([same, [False]]) | np.concatenate([[False], same]))[: len(stretch)]
        if len(stretch):
            shared[0] |= out
            new = np.arange(len(stretch)) >= int(out)
            latest, out = stretch[-1:], bool(shared[-1])
            stretch = stretch[shared & new]
        yield pd.DataFrame(
            {
                "key": np.concatenate([stretch[:, 0], np.zeros(len(doc), np.int64)]),
                "doc": np.concatenate([stretch[:, 2], doc]),
                "place": np.concatenate([stretch[:, 3], place]),
                "n": np.concatenate([stretch[:, 4], -n]),
            }
        )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the asked stretches of each document."""
    for batch in batches:
        rows = []
        for doc, text, asked in zip(*(batch.column(c) for c in ("doc", "text", "asked")), strict=True):
            doc, text = doc.as_py(), text.as_py()
            for a in asked.as_py():
                start = a["place"] & ((1 << START_BITS) - 1)
                rows.append((a["task"], a["sliced"], doc, a["place"], text[start : start + a["n"] + WIDTH - 1]))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["task", "sliced", "doc", "place", "text"]
        )


def suffix_ranks(data: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Rank of every suffix among all, compared by its first ``width`` bytes, by prefix doubling."""
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(width, np.int64)])
    rank, span = padded, 1
    while span < width:
        step = min(span, width - span)
        following = np.concatenate([rank[step:], np.zeros(step, np.int64)])
        rank = np.unique(rank * (int(rank.max()) + 1) + following, return_inverse=True)[1]
        span += step
    return rank[: len(data)]


def earlier_matches(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows, given by ascending starts, occur earlier among them.

    Suffixes that agree on the whole width stand in text order, so a window
    occurs earlier exactly when its left neighbour has the same rank.
    """
    rank = suffix_ranks(data)[starts]
    order = np.argsort(rank, kind="stable")
    found = np.zeros(len(starts), dtype=bool)
    found[order[1:]] = rank[order[1:]] == rank[order[:-1]]
    return found


def _match_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated windows, and the digests of the others where further slices may hold their copies."""
    for rows in complete_groups(batches, "task"):
        rows = rows.sort_values(["doc", "place"])
        lengths = rows["text"].map(len).to_numpy()
        ends = np.cumsum(lengths)
        windows = lengths - WIDTH + 1
        row = np.repeat(np.arange(len(rows)), windows)
        within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        text = b"".join(rows["text"])
        at = (ends - lengths)[row] + within
        again = earlier_matches(np.frombuffer(text, dtype=np.uint8), at)
        doc, place = rows["doc"].to_numpy()[row], rows["place"].to_numpy()[row] + within
        d, p, m = _joined_runs(doc[again], place[again], np.ones(again.sum(), np.int64))
        yield pd.DataFrame({"doc": d, "place": p, "n": m, "window": None})
        left = ~again & rows["sliced"].to_numpy(bool)[row]
        digests = [hashlib.md5(text[i : i + WIDTH]).digest() for i in at[left].tolist()]
        yield pd.DataFrame({"doc": doc[left], "place": place[left], "n": 1, "window": digests})


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("n_removed", pa.int64()),
        ("n_spans", pa.int64()),
        ("kept_sha256", pa.string()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)
_RESULT_DDL = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
    "removed array<struct<start: bigint, length: bigint>>, kept binary"
)


def _cut(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in zip(*(batch.column(c) for c in ("doc_id", "text", "repeats")), strict=True):
                text, kept, spans = text.as_py(), [], []
                for start, n in sorted((r["start"], r["n"]) for r in repeats.as_py() or []):
                    end = start + n + WIDTH - 1
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                at = 0
                for start, end in spans:
                    kept.append(text[at:start])
                    at = end
                rest = b"".join([*kept, text[at:]])
                listed = [{"start": s, "length": e - s} for s, e in spans]
                digest = hashlib.sha256(rest).hexdigest()
                removed = len(text) - len(rest)
                rows.append(
                    (doc_id.as_py(), len(text), removed, len(spans), digest, listed, rest if with_text else None)
                )
            columns = list(zip(*rows, strict=True)) or [()] * len(_RESULT)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _RESULT.types, strict=True)], schema=_RESULT
            )

    return run


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per row of ``docs`` with its removed spans and, if asked, the bytes that are left.

    Columns: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed, kept``.
    Positions count bytes of the UTF-8 text; a cut may fall within a character, so ``kept`` is binary.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.cast("binary").alias("text")).select(
        "doc_id",
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"),
        F.xxhash64("text").bitwiseAND(F.lit((1 << 23) - 1)).alias("tag"),
        "text",
    )
    tag = F.shiftright("place", START_BITS)
    judged = scratch.table(
        read.select("doc", "tag", "text")
        .mapInArrow(_find_stretches, _ROWS_DDL)
        .repartition("key")
        .sortWithinPartitions("key", "total", "doc", "place")
        .mapInPandas(_compare_stretches, "key bigint, doc bigint, place bigint, n bigint")
    )
    differing = judged.where(F.col("n") > 0)
    crowded = scratch.table(
        differing.groupBy("key")
        .count()
        .where(F.col("count") > SLICE_STRETCHES)
        .select("key", F.ceil(F.col("count") / SLICE_STRETCHES).alias("slices"))
    )
    sliced = F.col("slices").isNotNull()
    task = F.when(sliced, F.xxhash64("key", F.pmod(F.xxhash64("doc", "place"), "slices"))).otherwise(F.col("key"))
    asked = (
        differing.join(crowded, "key", "left")
        .groupBy("doc", tag.alias("tag"))
        .agg(F.collect_set(F.struct(task.alias("task"), sliced.alias("sliced"), "place", "n")).alias("asked"))
    )
    matched = scratch.table(
        read.dropDuplicates(["doc", "tag"]).join(asked, ["doc", "tag"])
        .select("doc", "text", "asked")
        .mapInArrow(_fetch, "task bigint, sliced boolean, doc bigint, place bigint, text binary")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInPandas(_match_suffixes, "doc bigint, place bigint, n bigint, window binary")
    )
    # a window is left at most once per slice
    copy = F.row_number().over(Window.partitionBy("window").orderBy("doc", "place"))
    across = matched.where(F.col("window").isNotNull()).withColumn("copy", copy).where(F.col("copy") > 1)
    repeats = (
        judged.where(F.col("n") < 0)
        .select("doc", "place", (-F.col("n")).alias("n"))
        .unionByName(matched.where(F.col("window").isNull()).drop("window"))
        .unionByName(across.drop("window", "copy"))
        .groupBy("doc", tag.alias("tag"))
        .agg(
            F.collect_list(
                F.struct(F.col("place").bitwiseAND(F.lit((1 << START_BITS) - 1)).alias("start"), "n")
            ).alias("repeats")
        )
    )
    return (
        read.join(repeats, ["doc", "tag"], "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_cut(with_text), _RESULT_DDL)
    )
