"""Export of the party-to-component lookup for key-value stores.

Online systems look a party up by its id, so every ``(key, value)`` pair is
upserted as plain strings: no prefix, no expiry, no deletion of keys that the
run does not write.  Values are deterministic, so a retried task or a rerun
leaves the same store.

There are two targets with the same two methods, ``upsert`` and ``read``:

* :class:`LookupFolder` writes the pairs as Parquet, parted by the store node that
  owns each key, ready for bulk loading.
* :class:`LookupServer` sends the pairs from the executors to a Redis server or
  cluster, through the client of the ``redis`` package.
"""

from __future__ import annotations

import binascii
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from transfergraph.session import warehouse_dir

DEFAULT_BATCH = 1000
STORE_CONF = "transfergraph.lookup.store"
CLUSTER_SLOTS = 16384


@F.pandas_udf(IntegerType())
def key_slot(keys: pd.Series) -> pd.Series:
    """Cluster slot of a key without braces: its CRC-16, modulo the number of slots."""
    return keys.map(lambda key: binascii.crc_hqx(key.encode("utf-8"), 0) % CLUSTER_SLOTS).astype("int32")


def node_of_slot(slot: Column, nodes: int) -> Column:
    """Which of several nodes, from 1, owns a slot when they share the slots evenly."""
    starts = [round(n * CLUSTER_SLOTS / nodes) for n in range(1, nodes)]
    return reduce(lambda node, start: node + (slot >= start).cast("int"), starts, F.lit(1))


class LookupFolder:
    """Pairs as Parquet files in a shared folder, with a subfolder for each node.

    An upsert appends the pairs with its time; the latest value of a key holds.
    """

    def __init__(self, path: str, nodes: int = 1):
        self.path, self.nodes = path, nodes

    def upsert(self, pairs: DataFrame) -> None:
        placed = pairs.select("key", "value", key_slot("key").alias("slot"), F.lit(time.time_ns()).alias("written"))
        placed = placed.withColumn("node", node_of_slot(F.col("slot"), self.nodes))
        placed.write.mode("append").partitionBy("node").parquet(self.path)

    def read(self, keys: DataFrame) -> DataFrame:
        """``(key, value, slot, node)`` as stored, for the given ``key`` rows."""
        stored = keys.sparkSession.read.schema("key string, value string, slot int, written bigint, node int")
        wanted = stored.parquet(self.path).join(keys.select("key"), "key", "left_semi")
        latest = wanted.groupBy("key").agg(F.max_by(F.struct("value", "slot", "node"), "written").alias("held"))
        return latest.select("key", "held.*")


def redis_client(url: str):
    """Client of one server (``redis://host:port/db``) or of a cluster (``rediscluster://host:port``)."""
    import redis

    if url.startswith("rediscluster://"):
        return redis.RedisCluster.from_url(url.replace("rediscluster", "redis", 1), decode_responses=True)
    return redis.Redis.from_url(url, decode_responses=True)


class LookupServer:
    """A running store; every task opens its own client and sends bounded batches.

    ``connect`` makes the client from the url on the executors.
    """

    def __init__(self, url: str, connect: Callable = redis_client, batch_size: int = DEFAULT_BATCH):
        self.url, self.connect, self.batch_size = url, connect, batch_size

    def _by_batch(self, rows: DataFrame, queue: Callable, schema: str) -> DataFrame:
        """``queue`` puts one command per row into a pipeline; its replies become column ``value``."""
        url, connect, size = self.url, self.connect, self.batch_size

        def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with closing(connect(url)) as client:
                for frame in frames:
                    for start in range(0, len(frame), size):
                        batch = frame.iloc[start : start + size]
                        pipeline = client.pipeline(transaction=False)
                        for row in batch.itertuples(index=False):
                            queue(pipeline, *row)
                        yield pd.DataFrame({"key": batch["key"].to_numpy(), "value": pipeline.execute()})

        return rows.mapInPandas(send, schema)

    def upsert(self, pairs: DataFrame) -> None:
        put = lambda pipeline, key, value: pipeline.set(key, value)
        sent = self._by_batch(pairs.select("key", "value"), put, "key string, value boolean")
        sent.write.format("noop").mode("overwrite").save()

    def read(self, keys: DataFrame) -> DataFrame:
        """``(key, value)`` as stored, for the given ``key`` rows."""
        get = lambda pipeline, key: pipeline.get(key)
        return self._by_batch(keys.select("key"), get, "key string, value string").where(F.col("value").isNotNull())


LookupStore = LookupFolder | LookupServer


def store_from_conf(spark: SparkSession) -> LookupStore:
    """Store named by ``transfergraph.lookup.store``: the url of a server or cluster, or a folder.

    Without the setting, a folder in the session's warehouse is used, where the result tables
    are saved too.
    """
    target = spark.conf.get(STORE_CONF, None)
    if target and target.startswith(("redis://", "rediscluster://")):
        return LookupServer(target)
    return LookupFolder(target or f"{warehouse_dir(spark)}/componentpairs")


def export_lookup(lookup: DataFrame, store: LookupStore) -> DataFrame:
    """Upsert the lookup pairs and return them as read back from the store."""
    store.upsert(lookup)
    return store.read(lookup)
