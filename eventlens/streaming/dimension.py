"""A changing dimension table, cached for streams that enrich facts from it.

The cache is a copy of the store on shared storage. Batches use it until it is older than its time to live;
the next one makes a new copy. A copy does not change while a batch runs, whatever happens to
the store or to executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path


class CachedDimension:
    def __init__(self, spark: SparkSession, load: Callable[[], DataFrame], ttl_s: float,
                 now: Callable[[], float] = time.monotonic):
        self.spark = spark
        self.load = load
        self.ttl_s = ttl_s
        self.now = now
        self._path = ""
        self._loaded = 0.0

    def rows(self) -> DataFrame:
        if not self._path or self.now() - self._loaded > self.ttl_s:
            path = scratch_path(self.spark, "dimension")
            self.load().write.parquet(path)
            self._path, self._loaded = path, self.now()
        return self.spark.read.parquet(self._path)

    def enrich(self, facts: DataFrame, key: str, value: str, default) -> DataFrame:
        """Adds ``value`` of the row with the fact's ``key``, ``default`` when there is none. Keys must be unique."""
        known = self.rows().select(key, value)
        return facts.join(known, key, "left").withColumn(value, F.coalesce(value, F.lit(default)))
