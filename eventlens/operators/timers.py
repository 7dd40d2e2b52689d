"""Keyed timers in batch form: inactivity and debounce counters.

A keyed process function that sets timers emits at timer time from the rows
seen so far. Over a finished table that is an ordered scan per key where
probe rows (the timers) are merged with the data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Running, running_aggregates, tasks_for

HOUR_MS = 3_600_000


def _time_bucket(col: str, bucket_ms: int):
    return F.floor(F.col(col) / F.lit(bucket_ms)).cast("long")


def inactivity_count(df: DataFrame, key: str, time_ms: str, gap_ms: int,
                     bucket_ms: int = HOUR_MS) -> DataFrame:
    """Emit (key, emit_ms, row_count) whenever a key stays silent for
    ``gap_ms`` after a row; a gap of exactly ``gap_ms`` does not emit. The
    last group of each key emits too, as when input ends and timers fire."""
    per_time = df.groupBy(key, time_ms).agg(F.count(F.lit(1)).alias("_c"))
    scanned = running_aggregates(per_time, [key], [time_ms], _time_bucket(time_ms, bucket_ms),
                                 [Running("row_count", "sum", "_c"),
                                  Running("_next_time", "next", F.struct(F.col(time_ms).alias("t")))])
    nxt = F.col("_next_time.t")
    quiet = nxt.isNull() | (nxt > F.col(time_ms) + F.lit(gap_ms))
    return scanned.where(quiet).select(key, (F.col(time_ms) + F.lit(gap_ms)).alias("emit_ms"),
                                   F.col("row_count").cast("long").alias("row_count"))


def debounced_count(df: DataFrame, key: str, time_ms: str, delay_ms: int, quiet_ms: int,
                    bucket_ms: int = HOUR_MS) -> DataFrame:
    """Every row sets a timer at time + ``delay_ms`` (one per distinct time).
    A timer at T emits the key's count of rows at or before T when the latest
    of those rows is at least ``quiet_ms`` before T. Columns: key, timer_ms,
    row_count.

    Times hardly repeat, so rows are dealt to enough tasks before they are counted."""
    tasks = tasks_for(df)
    per_time = df.repartition(tasks, key, time_ms).groupBy(key, time_ms).agg(F.count(F.lit(1)).alias("_c"))
    # Each distinct time yields its data row and its timer row in one pass.
    both = F.array(
        F.struct(F.col(time_ms).alias("_t"), F.lit(0).alias("_kind"), F.col("_c").alias("_c")),
        F.struct((F.col(time_ms) + F.lit(delay_ms)).alias("_t"), F.lit(1).alias("_kind"),
                 F.lit(0).cast("long").alias("_c")))
    merged = per_time.select(key, F.explode(both).alias("_r")).select(key, "_r._t", "_r._kind", "_r._c")
    scanned = running_aggregates(merged, [key], ["_t", "_kind"], _time_bucket("_t", bucket_ms), [
        Running("row_count", "sum", "_c"),
        Running("_last", "last", F.when(F.col("_kind") == 0, F.col("_t"))),
    ], tasks=2 * tasks)
    return (scanned.where((F.col("_kind") == 1) & (F.col("_t") >= F.col("_last") + F.lit(quiet_ms)))
            .select(key, F.col("_t").alias("timer_ms"), F.col("row_count").cast("long").alias("row_count")))
