"""The event-time as-of join of two streams: facts and dimension versions.

Each fact is joined to the newest version of its key with a time at or before
the fact's time, once the watermark (the smaller of the two inputs' greatest
times, minus ``delay_ms``) has reached the fact's time; by then every version
that can apply has arrived, so each fact is emitted once and never revised.
Facts with a NULL key never match and are dropped.

Per micro-batch: new versions are appended to a version log (one folder per
batch id), waiting facts are kept in a small versioned state table, and the
ready facts are joined with the batch operator ``asof_join`` against the
log. A replayed batch writes a new attempt; readers take one per batch id. End of input joins the facts
still waiting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.joins import asof_join
from eventlens.streaming.common import BatchOutput, VersionedState

CLOCK_SCHEMA = T.StructType([T.StructField("fact_max", T.LongType()),
                             T.StructField("version_max", T.LongType())])


class AsofJoinStream:
    def __init__(self, spark: SparkSession, root: str, fact_schema: T.StructType,
                 version_schema: T.StructType, key: str, fact_time: str, version_time: str,
                 version_tiebreak: str, payload: Sequence[str], delay_ms: int = 7_200_000):
        self.spark = spark
        self.fact_schema, self.version_schema = fact_schema, version_schema
        self.key, self.fact_time, self.version_time = key, fact_time, version_time
        self.tiebreak, self.payload, self.delay_ms = version_tiebreak, list(payload), delay_ms
        self.clock = VersionedState(root, "clock", CLOCK_SCHEMA)
        self.waiting = VersionedState(root, "waiting_facts", fact_schema)
        self.versions = BatchOutput(root, "version_log")
        self.joined = BatchOutput(root, "joined")
        self.joined_at_end = BatchOutput(root, "joined_at_end")
        self.out_schema = T.StructType(list(fact_schema.fields) + [version_schema[c] for c in self.payload])

    def tagged_union(self, facts: DataFrame, versions: DataFrame) -> DataFrame:
        """One stream of both inputs: a ``side`` tag and a struct per side."""
        f = facts.select(F.lit("fact").alias("side"), F.struct(*self.fact_schema.fieldNames()).alias("fact"),
                         F.lit(None).cast(self.version_schema).alias("version"))
        v = versions.select(F.lit("version").alias("side"), F.lit(None).cast(self.fact_schema).alias("fact"),
                            F.struct(*self.version_schema.fieldNames()).alias("version"))
        return f.unionByName(v)

    def _versions_before(self, batch_id: int) -> DataFrame:
        return self.versions.read(self.spark, self.version_schema, before=batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.persist()
        new_facts = batch.where(F.col("side") == "fact").select("fact.*")
        new_versions = batch.where(F.col("side") == "version").select("version.*")
        self.versions.write(new_versions, batch_id)
        versions = self._versions_before(batch_id).unionByName(new_versions)

        old = self.clock.read_before(spark, batch_id).first()
        maxima = batch.agg(F.max(F.col(f"fact.{self.fact_time}")).alias("f"),
                           F.max(F.col(f"version.{self.version_time}")).alias("v")).first()
        fact_max = max([x for x in (old and old["fact_max"], maxima["f"]) if x is not None], default=None)
        version_max = max([x for x in (old and old["version_max"], maxima["v"]) if x is not None], default=None)
        self.clock.write(spark.createDataFrame([(fact_max, version_max)], CLOCK_SCHEMA), batch_id)

        facts = self.waiting.read_before(spark, batch_id).unionByName(new_facts).where(F.col(self.key).isNotNull())
        if fact_max is None or version_max is None:
            ready = facts.where(F.lit(False))
            wait = facts
        else:
            watermark = min(fact_max, version_max) - self.delay_ms
            ready = facts.where(F.col(self.fact_time) <= F.lit(watermark))
            wait = facts.where(F.col(self.fact_time) > F.lit(watermark))
        self.joined.write(self._join(ready, versions), batch_id)
        self.waiting.write(wait, batch_id)
        batch.unpersist()

    def _join(self, facts: DataFrame, versions: DataFrame) -> DataFrame:
        out = asof_join(facts, versions, key=self.key, fact_time=self.fact_time,
                        version_time=self.version_time, version_tiebreak=self.tiebreak,
                        payload=self.payload, how="inner")
        return out.select(self.out_schema.fieldNames())

    def flush(self) -> None:
        """End of input: every waiting fact is joined with all versions."""
        waiting = self.waiting.read_latest(self.spark)
        last = self.waiting.latest_version(self.spark)
        self.joined_at_end.write(self._join(waiting, self._versions_before(1 << 62)), last)

    def results(self) -> DataFrame:
        return (self.joined.read(self.spark, self.out_schema)
                .unionByName(self.joined_at_end.read_newest(self.spark, self.out_schema)))

    def start(self, facts: DataFrame, versions: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = (self.tagged_union(facts, versions).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
