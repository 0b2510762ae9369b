"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it catches the vectors whose inner product with it
exceeds a threshold, a cap of the sphere.  Close vectors fall into common
caps.  The directions form random product codes: after a random rotation a
vector has two halves, each half has ``b`` random code words, and every pair of
code words is one of ``b * b`` directions.  Sorting the inner products of the
halves lists all directions that a vector exceeds without looking at the
others.  Directions of one code share their words, so a pair can be unlucky
with a whole code; several codes with rotations of their own even that out, more
of them for more vectors, as narrower caps leave more to luck.

Vectors are joined on their filters, and every pair within a filter is verified by its
cosine in double precision.  A pair with several common filters counts at the
smallest one.  The code grows with the number of vectors, so filters stay
small; a filter that is large all the same, as for a large group of near copies, is
sliced, and its pairs of slices are compared in separate tasks.  Tasks emit
counts and forests, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log10, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.llm.groups import Forest, complete_groups, component_minimum
from transfergraph.session import Scratch

MIN_COSINE = 0.9
# Expected number of common filters of a pair at the least cosine, over all codes.
COMMON_FILTERS = 10.0
LEAST_CODES = 8
CODES_PER_DIGIT = 4
VECTORS_PER_FILTER = 24
# Chance that a filter of one vector catches the other one of a pair at the least cosine; caps are no narrower.
LEAST_CHANCE = 0.15
ANGLES = 20_000
SLICE_ROWS = 4096
SEED = 11
BLOCK = 512


def cap_code(n_vectors: int, min_cosine: float, dimensions: int) -> tuple[int, int, float]:
    """Number of codes, code words per half, and the least inner product with a direction.

    The caps leave each filter about ``VECTORS_PER_FILTER`` of ``n_vectors`` spread
    vectors, and the number of filters gives a pair at ``min_cosine`` enough common
    ones.  Both follow from the exact areas of caps on the sphere.  In few dimensions
    caps that small would be narrower than the angle of a pair; there they are wider.
    """
    dimensions = max(dimensions, 3)
    angle = (np.arange(ANGLES) + 0.5) * np.pi / ANGLES
    ring = np.sin(angle) ** (dimensions - 2)
    ring /= ring.sum()
    cap = np.cumsum(ring)
    # the same around the first vector, where the rest of the second one lies
    rest = np.cumsum(np.sin(angle) ** (dimensions - 3))
    rest /= rest[-1]
    spread = sqrt(max(1 - min_cosine**2, 1e-12))

    def common(edge: int) -> float:
        """Share of directions within this angle of both vectors of a pair."""
        near = angle[: edge + 1]
        needed = (np.cos(angle[edge]) - min_cosine * np.cos(near)) / (spread * np.sin(near))
        return float(ring[: edge + 1] @ np.interp(np.arccos(np.clip(needed, -1, 1)), angle, rest, left=0.0))

    edge = int(np.searchsorted(cap, min(0.05, VECTORS_PER_FILTER / max(n_vectors, 1))))
    while common(edge) < LEAST_CHANCE * cap[edge]:
        edge += 1 + edge // 100
    codes = max(LEAST_CODES, ceil(CODES_PER_DIGIT * log10(max(n_vectors, 1))))
    return codes, max(4, ceil(sqrt(COMMON_FILTERS / codes / common(edge)))), float(np.cos(angle[edge]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ProductCode:
    """The directions of one code for one vector length."""

    def __init__(self, number: int, dimensions: int, words: int, least: float):
        random = np.random.default_rng([SEED, number, dimensions])
        self.rotation = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
        self.half = max(1, dimensions // 2)
        self.halves = []
        for size in (self.half, dimensions - self.half):
            code = random.standard_normal((words, size))
            # each half of a direction has its share of the unit length
            scale = sqrt(size / dimensions) / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12)
            self.halves.append(code * scale)
        self.least = least
        self.words = words
        self.first = number * words * words

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, filter)`` for all filters that each unit vector exceeds; the best one if it exceeds none."""
        turned = units @ self.rotation
        left, right = turned[:, : self.half] @ self.halves[0].T, turned[:, self.half :] @ self.halves[1].T
        # words that reach the threshold with the best word of the other half, then all their pairs
        row, a = np.nonzero(left >= self.least - right.max(axis=1, keepdims=True))
        other, b = np.nonzero(right >= self.least - left.max(axis=1, keepdims=True))
        partners = np.bincount(other, minlength=len(units))
        counts = partners[row]
        start = (np.cumsum(partners) - partners)[row] - (np.cumsum(counts) - counts)
        b = b[np.repeat(start, counts) + np.arange(counts.sum())]
        row, a = np.repeat(row, counts), np.repeat(a, counts)
        exceeds = left[row, a] + right[row, b] >= self.least
        row, a, b = row[exceeds], a[exceeds], b[exceeds]
        none = np.flatnonzero(np.bincount(row, minlength=len(units)) == 0)
        a = np.concatenate([a, left[none].argmax(axis=1)])
        b = np.concatenate([b, right[none].argmax(axis=1)])
        return np.concatenate([row, none]), self.first + a * self.words + b


def vector_filters(codes: list[ProductCode], units: np.ndarray) -> list[np.ndarray]:
    """The filters of each unit vector over all codes."""
    row, found = (np.concatenate(x) for x in zip(*(c.decode(units) for c in codes), strict=True))
    ends = np.cumsum(np.bincount(row, minlength=len(units)))
    return np.split(found[np.argsort(row, kind="stable")], ends[:-1])


def product_codes(n_vectors: int, min_cosine: float, dimensions: int) -> list[ProductCode]:
    codes, words, least = cap_code(n_vectors, min_cosine, dimensions)
    return [ProductCode(i, dimensions, words, least) for i in range(codes)]


def _to_filters(n_vectors: int, min_cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, list[ProductCode]] = {}
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch[start : start + BLOCK]
                sizes = part["vector"].map(len).to_numpy()
                for size in np.unique(sizes):
                    rows = part[sizes == size]
                    if size not in codes:
                        codes[size] = product_codes(n_vectors, min_cosine, int(size))
                    found = vector_filters(codes[size], _unit(np.stack(rows["vector"].to_list())))
                    # filters of other vector lengths are other filters
                    yield rows.assign(filters=[f * 65_536 + size % 65_536 for f in found])

    return run


def _smallest_common(a: list[np.ndarray], b: list[np.ndarray], number: int) -> np.ndarray:
    """Whether ``number`` is the smallest filter that both vectors of each pair have."""
    before = sorted({f for x in (*a, *b) for f in x[x < number]})
    if not before:
        return np.ones((len(a), len(b)), dtype=bool)
    columns = np.array(before)
    held = [np.zeros((len(side), len(columns)), dtype=np.float32) for side in (a, b)]
    for table, side in zip(held, (a, b), strict=True):
        for row, filters in enumerate(side):
            table[row, np.searchsorted(columns, filters[filters < number])] = 1
    return held[0] @ held[1].T == 0


def _verify(min_cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = Forest()
        for rows in complete_groups(batches, "task"):
            task = rows["task"].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
            nodes, counts = [], []
            for start, end in zip(first, [*first[1:], len(rows)], strict=True):
                if end - start < 2:
                    continue
                group = rows[start:end]
                node, weight, slices = (group[c].to_numpy() for c in ("node", "weight", "slice"))
                number = int(group["filter"].iloc[0])
                filters, unit = group["filters"].to_list(), _unit(np.stack(group["vector"].to_list()))
                across = bool(group["across"].iloc[0])
                links = np.zeros(len(node), dtype=np.int64)
                for i in range(0, len(node), BLOCK):
                    for j in range(i, len(node), BLOCK):
                        close = unit[i : i + BLOCK] @ unit[j : j + BLOCK].T >= min_cosine
                        if i == j:
                            close = np.triu(close, 1)
                        if across:
                            close &= slices[i : i + BLOCK, None] != slices[None, j : j + BLOCK]
                        a, b = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
                        if not len(a):
                            continue
                        mine = close[np.ix_(a, b)] & _smallest_common(
                            [filters[i + x] for x in a], [filters[j + y] for y in b], number
                        )
                        a, b = a + i, b + j
                        links[a] += mine @ weight[b]
                        links[b] += mine.T @ weight[a]
                        x, y = np.nonzero(mine)
                        forest.add(node[a[x]], node[b[y]])
                nodes.append(node[links > 0])
                counts.append(links[links > 0])
            if nodes:
                yield pd.DataFrame({"x": np.concatenate(nodes), "n": np.concatenate(counts)}).assign(y=-1)[["x", "y", "n"]]
        node, root = forest.edges()
        yield pd.DataFrame({"x": node, "y": root, "n": np.zeros(len(node), np.int64)})

    return run


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``,
    equal vectors and repeated rows included.  Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing.  Only
    vectors of equal length are compared.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    read = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    nodes, seen = scratch.save(
        read.where(usable)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
        .withColumn("node", F.monotonically_increasing_id()),
        n=F.count(F.lit(1)),
    )
    element = vectors.schema["embedding"].dataType.elementType.simpleString()
    # written once, a row per vector: counting the filters and dealing them out both read it
    decoded = scratch.table(
        nodes.select("node", "weight", "vector").mapInPandas(
            _to_filters(seen["n"], min_cosine),
            f"node bigint, weight bigint, vector array<{element}>, filters array<bigint>",
        )
    )
    caught = decoded.withColumn("filter", F.explode("filters"))
    large = scratch.table(
        caught.groupBy("filter")
        .count()
        .where(F.col("count") > SLICE_ROWS)
        .select("filter", F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("slices"))
    )
    # a row of slice s meets every slice u in the task of the pair (min, max)
    slices = F.coalesce("slices", F.lit(1))
    other, own = F.col("other"), F.col("slice")
    dealt = (
        caught.join(large, "filter", "left")
        .withColumn("slice", F.pmod(F.xxhash64("node"), slices).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
        .withColumn("across", own != other)
        .withColumn("task", F.xxhash64("filter", F.least(own, other), F.greatest(own, other)))
        .drop("slices", "other")
    )
    found = scratch.table(
        dealt.repartition("task")
        .sortWithinPartitions("task", "filter")
        .mapInPandas(_verify(min_cosine), "x bigint, y bigint, n bigint")
    )
    links = found.where(F.col("y") >= 0).select("x", "y").distinct()
    components = component_minimum(nodes.select("node", "id"), links)
    counts = found.where(F.col("y") < 0).groupBy(F.col("x").alias("node")).agg(F.sum("n").alias("n"))
    judged = scratch.table(
        nodes.join(components, "node")
        .join(counts, "node", "left")
        .select("vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    )
    return (
        read.join(judged, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
