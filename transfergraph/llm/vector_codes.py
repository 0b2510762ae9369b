"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are read as integers, 256 to the unit, and all arithmetic is exact.
The nearest entry is found in the Walsh-Hadamard domain: parts and entries are padded with zeros to a power of
two and transformed, which multiplies squared distances by that power and changes nothing else.
Squared differences are added up coefficient by coefficient, in order of sequency (fewest sign
changes first).  An entry is out as soon as its sum exceeds the full distance of an entry already known.

The codebooks start as the parts of the first vectors and are refined by a few rounds of
k-means.  Every task adds up its own parts by entry, so a round shuffles one small table a task;
only the codebooks themselves, whose size is fixed by their parameters, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.session import Scratch

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Coefficients compared for all entries before the first of them are out.
DENSE_COEFFICIENTS = 3
# Vectors compared at once: their sums fit into a processor's cache.
ROWS_AT_ONCE = 1024


def walsh_matrix(size: int) -> np.ndarray:
    """Hadamard matrix of a power of two, its rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def largest_component(part_width: int) -> int:
    """The largest integer component for which all sums of squares fit into 64 bits."""
    padded = 1 << max(0, part_width - 1).bit_length()
    return 1 << ((61 - 3 * (padded.bit_length() - 1)) // 2 - 1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry to every part; the lower index wins ties."""
    padded = 1 << max(0, parts.shape[1] - 1).bit_length()
    walsh = walsh_matrix(padded)[:, : parts.shape[1]].T
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # narrow integers are faster; they are taken only where every sum fits
    kind = np.int32 if 4 * padded**3 * largest**2 < 1 << 31 else np.int64
    found, spectrum = (parts @ walsh).astype(kind), (entries @ walsh).astype(kind)
    sums = np.zeros((len(parts), len(entries)), kind)
    for k in range(min(DENSE_COEFFICIENTS, padded)):
        difference = np.subtract.outer(found[:, k], spectrum[:, k])
        sums += np.multiply(difference, difference, out=difference)
    # the entry that leads so far gives a distance that the nearest one cannot exceed
    leader = np.argmin(sums, axis=1)
    known = ((found - spectrum[leader]) ** 2).sum(axis=1, dtype=kind)
    left = np.flatnonzero(sums <= known[:, None])
    row, entry, total = left // len(entries), left % len(entries), sums.ravel()[left]
    for k in range(DENSE_COEFFICIENTS, padded):
        total = total + (found[row, k] - spectrum[entry, k]) ** 2
        stays = total <= known[row]
        row, entry, total = row[stays], entry[stays], total[stays]
    # rows are in order and keep at least their leader; within a row the entries are in order
    first = np.flatnonzero(np.diff(row, prepend=-1))
    best = np.minimum.reduceat(total, first)
    ties = np.flatnonzero(total == best[row])
    winner = ties[np.flatnonzero(np.diff(row[ties], prepend=-1))]
    return entry[winner], total[winner].astype(np.int64) // padded


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are integer vectors."""

    entries: np.ndarray

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as integers, one row per vector and part, filled up with zeros to the width of the codebooks."""
        parts, _, width = self.entries.shape
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        limit = largest_component(width)
        flat = np.clip(np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE), -limit, limit)
        filled = np.zeros((len(vectors), parts * width), np.int64)
        filled[np.arange(parts * width) < lengths[:, None]] = flat
        return filled.reshape(len(vectors), parts, width)

    def encode(self, vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Slices of the vectors with their integers, codes and squared distances by part."""
        whole = self.integers(vectors)
        for first in range(0, len(whole), ROWS_AT_ONCE):
            rows = whole[first : first + ROWS_AT_ONCE]
            found = [nearest(rows[:, p], self.entries[p]) for p in range(len(self.entries))]
            yield (
                slice(first, first + len(rows)),
                rows,
                np.column_stack([codes for codes, _ in found]),
                np.column_stack([distances for _, distances in found]),
            )

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``(vec_id, label, vector)`` of the rows whose vector has no null, NaN or infinite component."""
    known = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(column).cast("array<double>")
    return vectors.select("vec_id", "label", vector.alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", known)
    )


def first_codebooks(kept: DataFrame, parts: int, entries: int) -> Codebooks | None:
    """Codebooks made of the vectors with the smallest ids; ``None`` for an empty table."""
    width = kept.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return None
    width = max(1, -(-width // parts))
    # at most ``entries`` vectors
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    empty = Codebooks(np.zeros((parts, 0, width), np.int64))
    rows = empty.integers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())))
    return Codebooks(rows.transpose(1, 0, 2).copy())


def refine(kept: DataFrame, books: Codebooks) -> Codebooks:
    """One round of k-means: every entry moves to the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, rows, codes, _ in books.encode(batch.column("vector")):
                slots = (codes + np.arange(parts) * entries).ravel()
                np.add.at(sums, slots, rows.reshape(-1, width))
                counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        places = (used[:, None] * width + np.arange(width)).ravel()
        columns = [places, sums[used].ravel(), np.repeat(counts[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["place", "total", "n"])

    moved = (
        kept.select("vector")
        .mapInArrow(add_up, "place bigint, total bigint, n bigint")
        .groupBy("place")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    refined = books.entries.copy()
    # one row per component of a codebook at most
    for place, total, n in moved.collect():
        refined.flat[place] = total // n
    return Codebooks(refined)


def encode_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, column: str = "embedding"
) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` of every vector that is whole.

    ``code`` has two hexadecimal digits a part.  ``error`` is the squared distance between
    the integer vector and its entries, ``label_error`` its sum over all vectors with the same label,
    those without one together.  Vectors that are null or hold null, NaN or infinite
    components give no row; an empty table gives none either.  Rows with null or repeated ids are
    encoded one by one.  Vectors shorter than the longest are filled up with
    zeros, and components too large for exact sums (see :func:`largest_component`) are read as the largest one.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits, so a codebook has 256 entries at most")
    kept = whole_vectors(vectors, column)
    books = first_codebooks(kept, parts, entries)
    if books is None:
        kind = "code string, error bigint, label_error bigint, codebooks_sha256 string"
        empty = vectors.sparkSession.createDataFrame([], kind)
        return vectors.select("vec_id").limit(0).join(empty, F.lit(True))
    for _ in range(rounds):
        books = refine(kept, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, codes, distances in books.encode(batch.column("vector")):
                text = [c.tobytes().hex() for c in codes.astype(np.uint8)]
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("label"), pa.array(text, pa.string()), pa.array(distances.sum(axis=1))],
                    names=["vec_id", "label", "code", "error"],
                )

    kinds = dict(kept.dtypes)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"
    # both are written before they are joined, so that Spark can split the rows of a frequent label
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    coded = scratch.table(kept.mapInArrow(encode, schema))
    totals = scratch.table(
        coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    )
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
