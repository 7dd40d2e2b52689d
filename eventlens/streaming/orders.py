"""The unpaid-order alert as a stream over order events in arrival order.

Event time must ascend: a row whose time is behind any earlier arrival is
late and dropped. On the remaining rows a create whose next row of the same
order is a pay within ``within_ms`` succeeds; a create times out when its
next row comes at or after the deadline, or when the clock (greatest time
seen) passes the deadline with no next row. Creates still open at the end of
the input time out when the job flushes.

Each micro-batch runs the batch operators on its own rows plus two small
state tables: the clock, and the creates still waiting for their next row.
Success and timeout rows are two outputs keyed by batch id, so a batch
replayed after a restart does not repeat alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.patterns import sequence_outcomes
from eventlens.operators.scan import Running, global_running
from eventlens.streaming.common import BatchOutput, VersionedState, single_value

EVENT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("event_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("max_ts_ms", T.LongType())])
OUTCOME_SCHEMA = T.StructType([
    T.StructField("create_seq", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("event_id", T.LongType()),
    T.StructField("create_ts_ms", T.LongType()),
])


class OrderAlertStream:
    """State, outputs and per-batch logic of the streaming order alert."""

    def __init__(self, spark: SparkSession, root: str, within_ms: int = 15_000):
        self.spark = spark
        self.within_ms = within_ms
        self.clock = VersionedState(root, "clock", CLOCK_SCHEMA)
        self.pending = VersionedState(root, "pending_creates", EVENT_SCHEMA)
        self.success = BatchOutput(root, "success")
        self.timeout = BatchOutput(root, "timeout")
        self.flushed = BatchOutput(root, "timeout_at_end")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        rows = batch.select([f.name for f in EVENT_SCHEMA.fields]).persist()
        carry = single_value(self.clock.read_before(spark, batch_id), "max_ts_ms")
        stats = rows.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.max("ts_ms").alias("m")).first()
        with_prev = global_running(rows, "seq", [Running("_prev", "max", "ts_ms")], include_current=False,
                                   span=(stats["lo"], stats["hi"]))
        prev = F.greatest(F.col("_prev"), F.lit(carry).cast("long"))
        kept = with_prev.where(prev.isNull() | (F.col("ts_ms") >= prev)).drop("_prev")
        batch_max = stats["m"]
        seen = [v for v in (carry, batch_max) if v is not None]
        clock = max(seen) if seen else None

        waiting = self.pending.read_before(spark, batch_id)
        merged = waiting.unionByName(kept)
        decided = sequence_outcomes(merged, key="order_id", time_ms="ts_ms", tiebreak="seq", kind="status",
                                    start="create", end="pay", within_ms=self.within_ms).persist()
        # A create without a next row is decided only once the clock passes its deadline.
        no_next = F.col("next_time_ms").isNull()
        if clock is None:
            settled = decided.where(~no_next)
        else:
            settled = decided.where(~no_next | (F.lit(clock) >= F.col("ts_ms") + self.within_ms))
        out = settled.select(F.col("seq").alias("create_seq"), "order_id", "outcome", "event_id",
                             F.col("ts_ms").alias("create_ts_ms")).persist()
        self.success.write(out.where(F.col("outcome") == "success"), batch_id)
        self.timeout.write(out.where(F.col("outcome") == "timeout"), batch_id)

        open_creates = decided.where(no_next)
        if clock is not None:
            open_creates = open_creates.where(F.lit(clock) < F.col("ts_ms") + self.within_ms)
        self.pending.write(open_creates.select([f.name for f in EVENT_SCHEMA.fields]), batch_id)
        self.clock.write(spark.createDataFrame([(clock,)], CLOCK_SCHEMA), batch_id)
        out.unpersist()
        decided.unpersist()
        rows.unpersist()

    def flush(self) -> None:
        """End of input: every create still waiting times out."""
        left = self.pending.read_latest(self.spark)
        last = self.pending.latest_version(self.spark)
        self.flushed.write(left.select(F.col("seq").alias("create_seq"), "order_id",
                                       F.lit("timeout").alias("outcome"), "event_id",
                                       F.col("ts_ms").alias("create_ts_ms")), last)

    def successes(self) -> DataFrame:
        return self.success.read(self.spark, OUTCOME_SCHEMA)

    def timeouts(self) -> DataFrame:
        return (self.timeout.read(self.spark, OUTCOME_SCHEMA)
                .unionByName(self.flushed.read_newest(self.spark, OUTCOME_SCHEMA)))

    def results(self) -> DataFrame:
        return self.successes().unionByName(self.timeouts())

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = (stream.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
