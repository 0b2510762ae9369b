"""Session-level helpers: where jobs keep intermediate tables.

Iterative jobs write each round to a shared folder and read it back, so a lost
executor costs a recomputation of one round instead of the whole loop.  The
folder is the cluster's ``spark.checkpoint.dir``.  Only when that is unset does
the library use a folder beside the session's warehouse, and it refuses to do
so when the executors run on other machines and the warehouse is a local path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.storagelevel import StorageLevel


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def require_shared(spark: SparkSession, folder: str, setting: str) -> str:
    """``folder``, or an error if executors on other machines could not see it."""
    local_master = spark.sparkContext.master.startswith("local")
    scheme = folder.split(":", 1)[0] if ":" in folder else "file"
    if scheme == "file" and not local_master:
        raise ValueError(
            f"{folder} is a machine-local folder and this session runs on a cluster: set {setting} to shared storage"
        )
    return folder


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, stable across applications.

    Spark's own checkpoints go to a per-application subfolder of it; jobs that
    must resume in a later application (streams) keep their state here.
    """
    configured = configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    return require_shared(spark, f"{warehouse_dir(spark)}/_checkpoints", "spark.checkpoint.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder; return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured_checkpoint_dir(spark) or f"{checkpoint_root(spark)}/{uuid.uuid4().hex}")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` (computed once through a persisted copy)."""
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def at_once(*jobs: Callable) -> list:
    """Results of independent jobs, submitted from separate threads so that their rounds overlap on the executors."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]


class Scratch:
    """Intermediate tables of one job, as Parquet folders under the shared checkpoint folder.

    Every folder is new and belongs to this object.  :meth:`drop` deletes a
    table once nothing reads it any more; what is left goes when the
    application ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self.root = f"{checkpoint_root(spark)}/tables/{job}-{uuid.uuid4().hex}"
        self.saved: list[tuple[DataFrame, str]] = []
        path, files = self._hadoop(self.root)
        files.deleteOnExit(path)

    def _hadoop(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def save(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Write ``df`` and read it back; named aggregates are observed during the write."""
        folder = f"{self.root}/{len(self.saved)}"
        observation = Observation(f"{self.job}-{uuid.uuid4().hex}") if metrics else None
        rows = df.observe(observation, *[c.alias(k) for k, c in metrics.items()]) if observation else df
        rows.write.parquet(folder)
        frame = self.spark.read.schema(df.schema).parquet(folder)
        self.saved.append((frame, folder))
        return frame, (observation.get if observation else {})

    def table(self, df: DataFrame) -> DataFrame:
        return self.save(df)[0]

    def drop(self, *frames: DataFrame) -> None:
        """Delete the folders behind frames this object saved; other frames are ignored."""
        for frame, folder in self.saved:
            if any(frame is f for f in frames):
                path, files = self._hadoop(folder)
                files.delete(path, True)
