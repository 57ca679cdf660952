"""Versioned Parquet tables with atomic replacement.

``write`` stores each new version of a table in its own folder and then adds
one row to the table's commit log, also in a folder of its own, so writers of
one table never touch each other's files. A version becomes visible all at once, and a reader that resolves the
latest committed version never sees a half-written table. A stopped writer
leaves at most an uncommitted folder that no reader looks at. Old versions
stay readable (the log keeps them) until an operator prunes them.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("committed_at", T.LongType(), False),
])


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one under the warehouse only when none is set."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    fallback = posixpath.join(warehouse_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


class TableStore:
    """Tables under one root folder, each with versions and a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def default(cls, spark: SparkSession) -> "TableStore":
        return cls(spark, posixpath.join(warehouse_dir(spark), "adpulse"))

    def _log_path(self, name: str) -> str:
        return posixpath.join(self.root, name, "_commits")

    def version_path(self, name: str, version: str) -> str:
        return posixpath.join(self.root, name, f"version={version}")

    def commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True).parquet(self._log_path(name))
        except Exception as exc:  # the log does not exist yet
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def latest(self, name: str, tag: str | None = None) -> str | None:
        log = self.commits(name)
        if log is None:
            return None
        if tag is not None:
            log = log.filter(F.col("tag") == tag)
        row = log.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def tag(self, name: str, version: str) -> str | None:
        """The tag that a version was written with."""
        return self.commits(name).filter(F.col("version") == version).first()["tag"]

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def write(self, df: DataFrame, name: str, tag: str | None = None, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``name``; returns the version id."""
        version = new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        entry = self.spark.createDataFrame([(version, tag, time.time_ns())], _LOG_SCHEMA)
        entry.coalesce(1).write.parquet(posixpath.join(self._log_path(name), f"commit-{version}"))
        return version

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(self.version_path(name, version))
