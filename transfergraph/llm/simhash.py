"""Near-duplicate documents by SimHash and anchor-point covering.

Each text gets a 64-bit fingerprint: bit ``b`` is set when more than half of
the hashes of its word shingles have bit ``b`` set.  Two texts are linked when
their fingerprints differ in at most 3 bits.

Finding the close pairs uses a covering code.  Two 31-bit halves of the
fingerprint (two bits are in neither) cannot both differ in two or more bits
when the whole differs in three, so one half differs in at most one bit.  The anchors of a
half are the words of the perfect Hamming code of length 31: every half lies
within 1 bit of exactly one anchor.  A fingerprint is copied to every anchor
within 2 bits, the covering radius plus the threshold (15 or 16 anchors a half,
of 2^26), so every close pair meets at an anchor.  There the whole fingerprints
are compared.

Only distinct fingerprints are copied, so any number of equal texts costs one
fingerprint.  A task emits a forest over the fingerprints it linked, never all
pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.llm.groups import Forest, complete_groups, component_minimum
from transfergraph.session import Scratch

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
HALF_BITS = 31
# Shingle hashes whose bits are counted at once, and fingerprints compared pairwise at once.
CHUNK = 1 << 16
SMALL_GROUP = 64

_UPPER = bytes(range(65, 91))
_LOWERED = bytes.maketrans(_UPPER, _UPPER.lower())
_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over its word shingles, repeats included; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text
    of fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWERED).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    n = max(1, len(tokens) - words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[at : at + CHUNK], stops[at : at + CHUNK], strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(_BITS[2 * ones > n].sum())


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column("text")]
            signed = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], names=["doc_id", "print"])

    return run


def _hamming_table() -> np.ndarray:
    """Syndrome of every 16-bit block of a half: the XOR of the positions (from 1) of its set bits."""
    table = np.zeros((2, 1 << 16), dtype=np.uint32)
    for block in range(2):
        for bit in range(16):
            position = 16 * block + bit + 1
            if position <= HALF_BITS:
                table[block, (np.arange(1 << 16) >> bit) & 1 == 1] ^= np.uint32(position)
    return table


def anchors_within_two(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, anchor)`` for all code words within 2 bits of each 31-bit value.

    The syndrome is the position of the one bit that leads to the nearest code
    word.  Flipping bits i and j leads to one when i XOR j is the syndrome.
    """
    table = _hamming_table()
    syndrome = table[0, half & 0xFFFF] ^ table[1, half >> 16]
    rows = np.arange(len(half))
    flip = lambda position: np.where(position > 0, np.left_shift(1, np.maximum(position, 1) - 1), 0)
    found_rows, found = [rows], [half ^ flip(syndrome.astype(np.int64))]
    for i in range(1, HALF_BITS + 1):
        j = syndrome.astype(np.int64) ^ i
        ok = (j > i) & (syndrome > 0)
        found_rows.append(rows[ok])
        found.append(half[ok] ^ flip(np.int64(i)) ^ flip(j[ok]))
    return np.concatenate(found_rows), np.concatenate(found)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("node").to_numpy(zero_copy_only=False)
        for side in (0, 1):
            half = (prints.view(np.uint64) >> np.uint64(HALF_BITS * side)).astype(np.int64) & ((1 << HALF_BITS) - 1)
            rows, anchor = anchors_within_two(half)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor * 2 + side), pa.array(prints[rows])], names=["anchor", "node"]
            )


def _close(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= bits


def _link_group(prints: np.ndarray, bits: int, forest: Forest) -> None:
    """Links of one large anchor group: grow each component from its unvisited neighbours."""
    rest = prints
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            pivot = frontier.pop()
            near = _close(rest, pivot, bits)
            found, rest = rest[near], rest[~near]
            forest.add(np.full(len(found), pivot), found)
            frontier.extend(found)


def _compare(bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = Forest()
        for rows in complete_groups(batches, "anchor"):
            anchor, node = rows["anchor"].to_numpy(), rows["node"].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            size = np.diff(np.append(first, len(anchor)))
            for at, n in zip(first[size > SMALL_GROUP], size[size > SMALL_GROUP], strict=True):
                _link_group(node[at : at + n], bits, forest)
            small = np.repeat(size <= SMALL_GROUP, size)
            anchor, node = anchor[small], node[small]
            left = np.arange(len(anchor))
            for step in range(1, SMALL_GROUP):
                left = left[left + step < len(anchor)]
                left = left[anchor[left] == anchor[left + step]]
                if not len(left):
                    break
                near = left[_close(node[left], node[left + step], bits)]
                forest.add(node[near], node[near + step])
        node, root = forest.edges()
        yield pd.DataFrame({"x": node, "y": root})

    return run


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Texts that are null or have no word share
    fingerprint 0 and so link with each other.  Rows with a null doc_id take part;
    a component of such rows alone has a null id.  Other columns of ``docs`` are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors guarantee all pairs up to {MAX_BITS} bits, not {max_bits}")
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.table(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            _fingerprints(words), "doc_id bigint, print bigint"
        )
    )
    nodes = scratch.table(prints.groupBy(F.col("print").alias("node")).agg(F.min("doc_id").alias("id")))
    links = (
        nodes.select("node")
        .mapInArrow(_to_anchors, "anchor bigint, node bigint")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_compare(max_bits), "x bigint, y bigint")
        .distinct()
    )
    groups = scratch.table(component_minimum(nodes, links))
    return prints.join(groups, F.col("print") == F.col("node")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    All columns stay as they are.  Rows repeated with the same id and text
    keep one row.  Rows without a doc_id all stay: no other row can refer to them.
    """
    kept = simhash_groups(docs, words, max_bits).select(F.col("component_id").alias("_kept_id")).distinct()
    named = docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where(docs["doc_id"].isNull()))
