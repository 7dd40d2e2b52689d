"""Key-value store sinks: SET per key and HSET into one named hash.

Rows are first reduced to the last write per key (greatest ``order``), so
the store ends in the same state whatever the partitioning, and replaying a
batch writes the same values again. Each task opens one client from the
factory and sends its keys in chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_package


class KeyValueClient(Protocol):
    def set_many(self, pairs: list[tuple[str, str]]) -> None: ...
    def hset_many(self, name: str, pairs: list[tuple[str, str]]) -> None: ...
    def close(self) -> None: ...


class RedisClient:
    """Client for a Redis-protocol store; needs the ``redis`` package on executors."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None):
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("the redis package is not installed on this executor") from exc
        self._r = redis.Redis(host=host, port=port, db=db, password=password)

    def set_many(self, pairs):
        pipe = self._r.pipeline(transaction=False)
        for k, v in pairs:
            pipe.set(k, v)
        pipe.execute()

    def hset_many(self, name, pairs):
        if pairs:
            self._r.hset(name, mapping=dict(pairs))

    def close(self):
        self._r.close()


def redis_factory(host: str, port: int = 6379, db: int = 0,
                  password: str | None = None) -> Callable[[], RedisClient]:
    return lambda: RedisClient(host, port, db, password)


def last_write_per_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One row per key: the value with the greatest ``order`` (hash aggregate)."""
    return (df.groupBy(key).agg(F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("o")), order).alias("_w"))
            .select(key, F.col("_w.v").alias(value), F.col("_w.o").alias(order)))


def _chunks(rows: Iterable, size: int):
    chunk = []
    for r in rows:
        chunk.append(r)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def write_strings(df: DataFrame, key: str, value: str, client_factory: Callable[[], KeyValueClient],
                  chunk_rows: int = 1000) -> None:
    """SET key value for every row (rows must hold one row per key)."""
    ship_package(df.sparkSession)

    def send(rows):
        client = client_factory()
        try:
            for chunk in _chunks(((r[key], r[value]) for r in rows), chunk_rows):
                client.set_many(chunk)
        finally:
            client.close()

    df.select(key, value).foreachPartition(send)


def write_hash(df: DataFrame, name: str, field: str, value: str,
               client_factory: Callable[[], KeyValueClient], chunk_rows: int = 1000) -> None:
    """HSET name field value for every row (rows must hold one row per field)."""
    ship_package(df.sparkSession)

    def send(rows):
        client = client_factory()
        try:
            for chunk in _chunks(((r[field], r[value]) for r in rows), chunk_rows):
                client.hset_many(name, chunk)
        finally:
            client.close()

    df.select(field, value).foreachPartition(send)
