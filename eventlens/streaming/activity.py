"""The windowed activity report as a stream of feed files.

Per micro-batch: lines are parsed (bad lines to the quarantine output, times
not positive dropped), each accepted row gets the watermark of the rows
before it (the clock carried from earlier batches, then arrival order within
the batch), expired rows go to the late-data output, and the counts of open
windows are merged into a small state table. A window fires once when the
watermark passes its end and again for every late row, numbered on from
earlier batches. A window whose lateness has run out can take no more rows;
it is written to the report and leaves the state. End of input writes the
windows still open and fires those that have not fired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import format_ms, ms_to_timestamp, window_start_ms
from eventlens.operators.scan import Running, global_running, running_aggregates
from eventlens.operators.windows import EXPIRED, LATE, ON_TIME
from eventlens.sources.feeds import parse_activity
from eventlens.streaming.common import BatchOutput, VersionedState, single_value

FEED_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("line", T.StringType())])
CLOCK_SCHEMA = T.StructType([T.StructField("max_ts_ms", T.LongType())])
OPEN_SCHEMA = T.StructType([
    T.StructField("window_start_ms", T.LongType()), T.StructField("type", T.StringType()),
    T.StructField("area", T.StringType()), T.StructField("n_on", T.LongType()),
    T.StructField("max_on", T.LongType()), T.StructField("n_late", T.LongType()),
    T.StructField("late_max", T.LongType()), T.StructField("fired", T.BooleanType()),
])
FIRING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("type", T.StringType()),
    T.StructField("area", T.StringType()), T.StructField("firing", T.IntegerType()),
    T.StructField("row_count", T.LongType()), T.StructField("latest_time", T.StringType()),
])
WKEYS = ["window_start_ms", "type", "area"]
REPORT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("type", T.StringType()), T.StructField("area", T.StringType()),
    T.StructField("latest_time", T.StringType()), T.StructField("row_count", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("type", T.StringType()), T.StructField("area", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("watermark_ms", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def read_feed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed files: JSON lines with ``msg_offset`` and ``line``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)


class ActivityReportStream:
    def __init__(self, spark: SparkSession, root: str, size_ms: int = 30_000, delay_ms: int = 10_000,
                 lateness_ms: int = 30_000, emit_firings: bool = True):
        self.spark = spark
        self.emit_firings = emit_firings
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms
        self.clock = VersionedState(root, "clock", CLOCK_SCHEMA)
        self.open = VersionedState(root, "open_windows", OPEN_SCHEMA)
        self.report = BatchOutput(root, "report")
        self.report_at_end = BatchOutput(root, "report_at_end")
        self.firings = BatchOutput(root, "firings")
        self.firings_at_end = BatchOutput(root, "firings_at_end")
        self.late = BatchOutput(root, "late")
        self.quarantine = BatchOutput(root, "quarantine")

    def _final(self, windows: DataFrame) -> DataFrame:
        latest = F.greatest(F.col("max_on"), F.col("late_max"))
        return windows.select(ms_to_timestamp("window_start_ms").alias("window_start"),
                              ms_to_timestamp(F.col("window_start_ms") + self.size_ms).alias("window_end"),
                              "type", "area", format_ms(latest).alias("latest_time"),
                              (F.col("n_on") + F.col("n_late")).alias("row_count"))

    @staticmethod
    def _firing(df: DataFrame, firing, row_count, latest) -> DataFrame:
        return df.select(ms_to_timestamp("window_start_ms").alias("window_start"), "type", "area",
                         firing.cast("int").alias("firing"), row_count.cast("long").alias("row_count"),
                         format_ms(latest).alias("latest_time"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        parsed = parse_activity(batch.select("msg_offset", "line")).persist()
        self.quarantine.write(parsed.where(F.col("problem") == "unparseable").select(
            "msg_offset", "line", F.col("problem").alias("reason")), batch_id)
        accepted = parsed.where(F.col("problem").isNull()).select("msg_offset", "ts_ms", "type", "area")
        carry = single_value(self.clock.read_before(spark, batch_id), "max_ts_ms")
        stats = accepted.agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"),
                             F.max("ts_ms").alias("m")).first()
        d = global_running(accepted, "msg_offset", [Running("_prev", "max", "ts_ms")], include_current=False,
                           span=(stats["lo"], stats["hi"]))
        wm = F.greatest(F.col("_prev"), F.lit(carry).cast("long")) - F.lit(self.delay_ms)
        d = d.withColumn("watermark_ms", wm).withColumn("window_start_ms", window_start_ms("ts_ms", self.size_ms))
        last = F.col("window_start_ms") + F.lit(self.size_ms - 1)
        status = (F.when(F.col("watermark_ms").isNull() | (F.col("watermark_ms") < last), F.lit(ON_TIME))
                   .when(F.col("watermark_ms") < last + F.lit(self.lateness_ms), F.lit(LATE))
                   .otherwise(F.lit(EXPIRED)))
        d = d.withColumn("status", status).persist()
        self.late.write(d.where(F.col("status") == EXPIRED).select(
            "msg_offset", "ts_ms", "type", "area", ms_to_timestamp("window_start_ms").alias("window_start"),
            "watermark_ms"), batch_id)

        old = self.open.read_before(spark, batch_id).persist()
        on = (d.where(F.col("status") == ON_TIME).groupBy(*WKEYS)
              .agg(F.count(F.lit(1)).alias("n_on"), F.max("ts_ms").alias("max_on")))
        late = d.where(F.col("status") == LATE)
        late_totals = late.groupBy(*WKEYS).agg(F.count(F.lit(1)).alias("n_late"), F.max("ts_ms").alias("late_max"))
        zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
        merged = (old.unionByName(on.select(*WKEYS, "n_on", "max_on", zero.alias("n_late"), none.alias("late_max"),
                                            F.lit(False).alias("fired")))
                  .unionByName(late_totals.select(*WKEYS, zero.alias("n_on"), none.alias("max_on"), "n_late",
                                                  "late_max", F.lit(False).alias("fired")))
                  .groupBy(*WKEYS)
                  .agg(F.sum("n_on").alias("n_on"), F.max("max_on").alias("max_on"), F.sum("n_late").alias("n_late"),
                       F.max("late_max").alias("late_max"), F.max("fired").alias("fired")))

        batch_max = stats["m"]
        seen = [v for v in (carry, batch_max) if v is not None]
        clock = max(seen) if seen else None
        last = F.col("window_start_ms") + F.lit(self.size_ms - 1)
        if clock is None:
            passed, done = F.lit(False), F.lit(False)
        else:
            wm = F.lit(clock - self.delay_ms)
            passed, done = wm >= last, wm >= last + F.lit(self.lateness_ms)
        merged = merged.persist()
        if self.emit_firings:
            first = self._firing(merged.where(~F.col("fired") & passed & (F.col("n_on") > 0)), F.lit(1),
                                 F.col("n_on"), F.col("max_on"))
            self.firings.write(first.unionByName(self._refirings(late, old, merged)), batch_id)
        self.report.write(self._final(merged.where(done)), batch_id)
        self.open.write(merged.where(~done).withColumn("fired", F.col("fired") | passed), batch_id)
        self.clock.write(spark.createDataFrame([(clock,)], CLOCK_SCHEMA), batch_id)
        merged.unpersist()
        old.unpersist()
        d.unpersist()
        parsed.unpersist()

    def _refirings(self, late: DataFrame, old: DataFrame, merged: DataFrame) -> DataFrame:
        """One re-firing per late row, numbered on from the rows of earlier batches."""
        runs = running_aggregates(late, WKEYS, ["msg_offset"], F.floor(F.col("msg_offset") / F.lit(1 << 16)),
                                  [Running("_m", "count"), Running("_lm", "max", "ts_ms")])
        before = old.select(*WKEYS, F.col("n_late").alias("_n_late0"), F.col("late_max").alias("_late_max0"))
        runs = (runs.join(before, on=WKEYS, how="left")
                .join(merged.select(*WKEYS, "n_on", "max_on"), on=WKEYS, how="left"))
        m = F.coalesce(F.col("_n_late0"), F.lit(0)) + F.col("_m")
        n_on = F.coalesce(F.col("n_on"), F.lit(0))
        return self._firing(runs, F.when(n_on > 0, 1).otherwise(0) + m, n_on + m,
                            F.greatest(F.col("max_on"), F.col("_late_max0"), F.col("_lm")))

    def flush(self) -> None:
        """End of input: windows still open are final, and those that have
        not fired fire once."""
        last = self.open.latest_version(self.spark)
        left = self.open.read_latest(self.spark)
        self.report_at_end.write(self._final(left), last)
        if self.emit_firings:
            unfired = left.where(~F.col("fired") & (F.col("n_on") > 0))
            self.firings_at_end.write(self._firing(unfired, F.lit(1), F.col("n_on"), F.col("max_on")), last)

    def results(self) -> DataFrame:
        return (self.report.read(self.spark, REPORT_SCHEMA)
                .unionByName(self.report_at_end.read_newest(self.spark, REPORT_SCHEMA)))

    def all_firings(self) -> DataFrame:
        return (self.firings.read(self.spark, FIRING_SCHEMA)
                .unionByName(self.firings_at_end.read_newest(self.spark, FIRING_SCHEMA)))

    def late_rows(self) -> DataFrame:
        return self.late.read(self.spark, LATE_SCHEMA)

    def quarantined(self) -> DataFrame:
        return self.quarantine.read(self.spark, QUARANTINE_SCHEMA)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
