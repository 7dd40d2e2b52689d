"""A keyed table on shared storage of which a batch rewrites only what it touches.

Rows are dealt to a fixed number of parts by a hash of their key. A batch reads the
parts its keys fall into, merges and writes these anew, and a small list of the current
path of each part makes the new version visible at once. So the bytes written follow
the batch, and readers open one folder for each part however many batches there were.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.streaming.common import _fs, list_dirs

PARTS = 64


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new file that appears whole or not at all."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(draft, target):
        fs.delete(draft, False)


class PartedTable:
    def __init__(self, root: str, name: str, schema: T.StructType, keys: Sequence[str], parts: int = PARTS):
        self.path = os.path.join(root, "state", name)
        self.schema = schema
        self.keys = list(keys)
        self.parts = parts
        self._written: set[str] = set()

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k).cast(self.schema[k].dataType) for k in self.keys]), F.lit(self.parts)).cast("int")

    def _list_path(self, version: int) -> str:
        return os.path.join(self.path, "versions", f"v={version}", "parts.json")

    def has(self, spark: SparkSession, version: int) -> bool:
        fs, p = _fs(spark, self._list_path(version))
        return bool(fs.exists(p))

    def _current(self, spark: SparkSession, before: int) -> dict[int, str]:
        """The path of each part in the newest version older than ``before``."""
        versions = sorted((int(d[2:]) for d in list_dirs(spark, os.path.join(self.path, "versions"))
                           if d.startswith("v=") and int(d[2:]) < before), reverse=True)
        for version in versions:
            if self.has(spark, version):
                return {int(k): v for k, v in json.loads(_read_text(spark, self._list_path(version))).items()}
        return {}

    def _read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, before: int = 1 << 62) -> DataFrame:
        """The whole table in its newest version older than ``before``."""
        return self._read(spark, sorted(self._current(spark, before).values()))

    def version(self, spark: SparkSession) -> int:
        """The newest version, -1 when there is none."""
        versions = [int(d[2:]) for d in list_dirs(spark, os.path.join(self.path, "versions")) if d.startswith("v=")]
        return max((v for v in versions if self.has(spark, v)), default=-1)

    def merge(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> None:
        """Writes ``merge(current rows, changes)`` for the parts that the keys of ``changes`` fall into.

        A version that exists stays as it is, so a batch that runs again changes nothing."""
        spark = changes.sparkSession
        if self.has(spark, version):
            return
        current = self._current(spark, version)
        touched = sorted(r[0] for r in changes.select(self._part()).distinct().collect())
        new = dict(current)
        if touched:
            known = self._read(spark, [current[p] for p in touched if p in current])
            data = os.path.join(self.path, "data", uuid.uuid4().hex)
            (merge(known, changes).select(*self.schema.names).withColumn("part", self._part())
             .repartition("part").write.partitionBy("part").parquet(data))
            there = {int(d[5:]) for d in list_dirs(spark, data) if d.startswith("part=")}
            for part in touched:
                new.pop(part, None)
                if part in there:
                    new[part] = os.path.join(data, f"part={part}")
                    self._written.add(new[part])
        _write_text(spark, self._list_path(version), json.dumps(new))
        # The version before is kept for a batch that runs again; only what this run wrote is removed.
        for old in self._written - set(new.values()) - set(current.values()):
            fs, p = _fs(spark, old)
            fs.delete(p, True)
            self._written.discard(old)
