"""Pack tokenised documents into fixed-length training sequences.

Packing runs online in bounded space.  Each partition keeps a fixed number of
open windows.  A document that exceeds a window fills whole windows first; what is
left goes into the open window where it fits best.  When it fits in none, the
fullest window is topped up with the head of it and emitted.  At the end of
the partition the open windows are merged into full ones, which leaves less
than one window; those remainders are merged over groups of partitions in the
same way.  The last tokens of a group are cut to sequences whose lengths are
powers of two, which need no padding.

Texts are encoded word by word: the tokenizer never joins across white space,
so the ids of a word are kept and used again.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transfergraph.session import Scratch

WINDOW = 2048
END_ID = 1
OPEN_WINDOWS = 32
# Partitions whose remainders are merged together: at most this many times one window of ids in a task.
MERGED_PARTITIONS = 64
# Words kept per generation; there are two, so that frequent words outlast rare ones.
CACHE_WORDS = 75_000
# Sequence ids: the upper bits name the partition or the group of partitions, the lower ones count.
SEQUENCE_BITS = 40
_MARKS = b".,;:!?"
# How the tokenizer splits a lower-case ASCII word without apostrophes: letters together, digits one by one, marks together.
_UNITS = re.compile(rb"[a-z]+|[0-9]|[^a-z0-9]+")

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, part int, ids binary"
)
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def _byte_letters() -> dict[int, str]:
    """Byte-level alphabet: printable bytes stand for themselves, the others for code points from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of texts, with the ids of known words kept.

    Most of the time of an encoding goes into splitting the text.  Words of
    plain ASCII are split here, and a word of Latin letters alone is one unit,
    so these go straight to the merges.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        """Little-endian ids of a word; a closing mark after a letter or digit is a unit of its own."""
        text = word.decode()
        lowered = text.lower()
        if word.isascii() and text.isprintable() and b"'" not in word and b"<|" not in word:
            units = _UNITS.findall(word.lower())
            if len(units) > 1:
                return b"".join([self._known(u) for u in units])
            ids = [u.id for u in self.merges.tokenize(lowered)]
            return struct.pack(f"<{len(ids)}I", *ids)
        stem = word.rstrip(_MARKS)
        # the tokenizer normalises first, which can turn the last letter into one with a combining mark behind it
        if len(stem) not in (0, len(word)) and unicodedata.normalize("NFC", stem.decode()).lower()[-1].isalnum():
            return self._known(stem) + self._known(word[len(stem) :])
        if lowered.isalpha() and max(lowered) < "\u0250":
            ids = [u.id for u in self.merges.tokenize("".join([self.letters[b] for b in lowered.encode()]))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _known(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.older.get(word)
            if ids is None:
                ids = self._word(word)
            self.known[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text, then the end id."""
        if len(self.known) > CACHE_WORDS:
            self.older, self.known = self.known, {}
        raw = (text or "").encode()
        # the tokenizer lower-cases all but its special tokens
        words = (raw if b"<|" in raw else raw.lower()).split()
        known = self.known
        for word in words:
            if word not in known:
                self._known(word)
        return np.frombuffer(b"".join([known[w] for w in words]) + np.array([END_ID], "<u4").tobytes(), dtype="<u4")


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which serves one task after the other."""
    return WordEncoder(tokenizer_json)


class Packer:
    """Open windows of one partition, and the rows of the finished ones."""

    def __init__(self, first_sequence: int, window: int, open_windows: int):
        self.next_sequence = first_sequence
        self.window = window
        self.limit = open_windows
        # each open window: free room, and its pieces (doc_id, start, ids, doc_tokens)
        self.open: list[tuple[int, list[tuple]]] = []
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            crc = zlib.crc32(ids.tobytes())
            self.rows.append((doc_id, start, len(ids), crc, doc_tokens, self.next_sequence, offset, None, None))
            offset += len(ids)
        self.next_sequence += 1

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.window:
            self.emit([(doc_id, start, ids[: self.window], doc_tokens)])
            start, ids = start + self.window, ids[self.window :]
        while len(ids):
            fitting = [i for i, (room, _) in enumerate(self.open) if room >= len(ids)]
            if fitting:
                at = min(fitting, key=lambda i: self.open[i][0])
            elif len(self.open) < self.limit:
                at = len(self.open)
                self.open.append((self.window, []))
            else:
                at = min(range(len(self.open)), key=lambda i: self.open[i][0])
            room, pieces = self.open[at]
            head = ids[:room]
            pieces.append((doc_id, start, head, doc_tokens))
            start, ids = start + len(head), ids[room:]
            if room == len(head):
                self.emit(pieces)
                del self.open[at]
            else:
                self.open[at] = (room - len(head), pieces)

    def merge_open(self) -> list[tuple]:
        """Close the open windows, fullest first, into full ones; return the pieces of the remainder."""
        windows = sorted(self.open, key=lambda w: w[0])
        self.open, self.limit = [], 1
        for piece in (p for _, pieces in windows for p in pieces):
            self.add(*piece)
        rest = self.open[0][1] if self.open else []
        self.open = []
        return rest

    def taken_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def _pack_partition(tokenizer_json, window: int, open_windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = word_encoder(tokenizer_json.value)
        packer = Packer(part << SEQUENCE_BITS, window, open_windows)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py())
                packer.add(doc_id.as_py(), 0, ids, len(ids))
            yield _to_batch(packer.taken_rows())
        rest = packer.merge_open()
        left = [(d, s, len(i), None, n, None, None, part, i.tobytes()) for d, s, i, n in rest]
        yield _to_batch(packer.taken_rows() + left)

    return run


_ARROW = pa.schema(
    [(c, pa.int64()) for c in COLUMNS] + [("part", pa.int32()), ("ids", pa.binary())]
)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ARROW.types, strict=True)], schema=_ARROW)


def _merge_remainders(window: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(-((int(key[0]) + 1) << SEQUENCE_BITS), window, 1)
        for row in rows.sort_values(["part", "doc_id", "start"]).itertuples():
            doc_id = None if pd.isna(row.doc_id) else int(row.doc_id)
            packer.add(doc_id, int(row.start), np.frombuffer(row.ids, dtype="<u4"), int(row.doc_tokens))
        rest = packer.merge_open()
        while rest:
            room = 1 << (sum(len(p[2]) for p in rest).bit_length() - 1)
            taken, later = [], []
            for doc_id, start, ids, doc_tokens in rest:
                if room:
                    taken.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    later.append((doc_id, start + room, ids[room:], doc_tokens))
                room = max(0, room - len(ids))
            packer.emit(taken)
            rest = later
        return pd.DataFrame([r[:7] for r in packer.taken_rows()], columns=COLUMNS, dtype=object).astype("Int64")

    return run


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in which sequence.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian 32-bit numbers, ``doc_tokens`` includes
    the end id, ``offset`` is the place in the sequence.  A null or empty text
    is its end id alone.  Rows with equal or null ids are packed like any others.
    ``tokenizer_json`` is the content of a tokenizer file of the ``tokenizers`` library.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    pieces = Scratch(spark, "packing").table(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            _pack_partition(shared, window, open_windows), SCHEMA
        )
    )
    merged = (
        # as text, since pandas turns whole numbers beside nulls into inexact ones
        pieces.where(F.col("part").isNotNull())
        .withColumn("doc_id", F.col("doc_id").cast("string"))
        .groupBy(F.floor(F.col("part") / MERGED_PARTITIONS))
        .applyInPandas(_merge_remainders(window), ", ".join(f"{c} bigint" for c in COLUMNS))
    )
    return pieces.where(F.col("part").isNull()).select(*COLUMNS).unionByName(merged)
