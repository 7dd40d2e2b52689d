"""Shared pieces of the streaming jobs.

``BatchOutput`` writes each micro-batch's rows to a fresh attempt folder
under ``batch_id=<n>``; readers take one complete attempt per batch id, so a
batch replayed after a restart counts once, and nothing is deleted.
``VersionedState`` keeps a small state table per batch id in the same way; a
batch reads the version of the batch before it, which makes a replay compute
the same result again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "boolean": T.BooleanType(), "date": T.DateType(), "array<bigint>": T.ArrayType(T.LongType())}


def schema_of(columns: str) -> T.StructType:
    """The schema of ``name type, name type, ...``; needs no running session."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state of transformWithState lives in RocksDB, spilling to disk."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write ``df`` to a new attempt folder inside ``folder``; returns its path."""
    path = os.path.join(folder, f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """One complete attempt in ``folder`` (the first by name), or None."""
    done = sorted(d for d in list_dirs(spark, folder)
                  if d.startswith("attempt=") and exists(spark, os.path.join(folder, d, "_SUCCESS")))
    return os.path.join(folder, done[0]) if done else None


def batch_paths(spark: SparkSession, folder: str) -> dict[int, str]:
    """batch id -> path of its complete attempt, for ``folder/batch_id=<n>/``."""
    out = {}
    for d in list_dirs(spark, folder):
        if d.startswith("batch_id="):
            path = committed_attempt(spark, os.path.join(folder, d))
            if path:
                out[int(d.split("=", 1)[1])] = path
    return out


def read_batches(spark: SparkSession, folder: str, schema: T.StructType,
                 with_batch_id: bool = False, before: int | None = None) -> DataFrame:
    """One complete attempt per batch id (optionally only ids < before), read in one go."""
    paths = [path for bid, path in sorted(batch_paths(spark, folder).items()) if before is None or bid < before]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    if not with_batch_id:
        return rows
    if not paths:
        return rows.withColumn("batch_id", F.lit(None).cast("long"))
    return rows.withColumn("batch_id", F.regexp_extract("_metadata.file_path", r"/batch_id=(\d+)/", 1).cast("long"))


class BatchOutput:
    """An output table written once per micro-batch, idempotently."""

    def __init__(self, root: str, name: str):
        self.path = os.path.join(root, name)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_attempt(df, os.path.join(self.path, f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        return read_batches(spark, self.path, schema, before=before).select([f.name for f in schema.fields])

    def read_newest(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Only the greatest batch id: for outputs that supersede each other."""
        paths = batch_paths(spark, self.path)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(paths[max(paths)])


class VersionedState:
    """A state table with one immutable version per micro-batch."""

    def __init__(self, root: str, name: str, schema: T.StructType):
        self.path = os.path.join(root, "state", name)
        self.schema = schema
        self._written: list[tuple[int, str]] = []

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        out = {}
        for d in list_dirs(spark, self.path):
            if d.startswith("v="):
                path = committed_attempt(spark, os.path.join(self.path, d))
                if path:
                    out[int(d[2:])] = path
        return out

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The newest complete version older than ``batch_id`` (empty at first)."""
        versions = self._versions(spark)
        older = [v for v in versions if v < batch_id]
        if not older:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(versions[max(older)])

    def read_latest(self, spark: SparkSession) -> DataFrame:
        return self.read_before(spark, 1 << 62)

    def latest_version(self, spark: SparkSession) -> int:
        """Batch id of the newest complete version, -1 when none."""
        return max(self._versions(spark), default=-1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = write_attempt(df.select([f.name for f in self.schema.fields]),
                             os.path.join(self.path, f"v={batch_id}"))
        self._written.append((batch_id, path))
        self._drop_old(df.sparkSession, batch_id - 1)

    def _drop_old(self, spark: SparkSession, oldest: int) -> None:
        # A replay of the newest batch reads the version before it, so that one stays.
        # Only attempts written by this process in this run are removed.
        for _, old in (w for w in self._written if w[0] < oldest):
            fs, p = _fs(spark, old)
            fs.delete(p, True)
        self._written = [w for w in self._written if w[0] >= oldest]


def single_value(df: DataFrame, column: str):
    """The value of ``column`` in a one-row (or empty) DataFrame."""
    row = df.select(column).first()
    return None if row is None else row[0]
