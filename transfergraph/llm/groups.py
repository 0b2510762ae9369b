"""Linking helpers shared by the near-duplicate operators.

Links between similar items are reduced to forests as early as possible: a
task that finds all pairs of a large group emits one row per member, not one
per pair.  The forests of all tasks are then joined into components by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transfergraph.operators.components import star_forest


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(node, root)`` for the linked nodes except the roots; the root is the smallest node reachable."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends = ends.reshape(2, -1)
    parent = np.arange(len(nodes))
    while True:
        x, y = parent[ends[0]], parent[ends[1]]
        apart = x != y
        if not apart.any():
            break
        ends = ends[:, apart]
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    child = parent != np.arange(len(nodes))
    return nodes[child], nodes[parent[child]]


def complete_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in frames that never end within a group."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        if held and held[-1][key].iloc[-1] != values[0]:
            yield pd.concat(held)
            held = []
        last = int(np.searchsorted(values, values[-1]))
        if last:
            yield pd.concat([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pd.concat(held)


class Forest:
    """Collects links and keeps only a spanning forest of them, in memory bounded by the number of nodes."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self.parts.append((a, b))
            self.size += len(a)
            if self.size > self.limit:
                self.parts = [self.edges()]
                self.size = len(self.parts[0][0])
                self.limit = max(self.limit, 2 * self.size)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return local_forest(*(np.concatenate(p) for p in zip(*self.parts, strict=True)))


def component_minimum(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component_id)``: the smallest ``id`` of the nodes reachable over the links.

    ``nodes`` has one row per ``node`` (bigint) with the smallest ``id`` it
    stands for; ``links`` has bigint columns ``x > y`` naming nodes.
    """
    labelled = nodes.join(star_forest(links), F.col("node") == F.col("x"), "left").select(
        "node", "id", F.coalesce("y", "node").alias("centre")
    )
    smallest = labelled.groupBy("centre").agg(F.min("id").alias("component_id"))
    return labelled.select("node", "centre").join(smallest, "centre").select("node", "component_id")
