"""Debounced notices from event-time timers in keyed state.

Each change of a key sets a timer at its time plus the quiet period. When the watermark
passes it, every change up to then is known: a change that the next one did not
follow within the quiet period is settled and gives a notice with the number of
changes since the one before. Changes wait by version, so replays and
disorder within the watermark's delay do no harm. All that a key holds is one value, read and
written once a call, as each access to the state costs more than a change. State and timers
are checkpointed with the query.

Timers need a watermark to move, so the last changes of a finished input settle only after a
closing row (`close_input`) with a time far ahead.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.session import ship_package
from eventlens.streaming.common import schema_of, use_rocksdb_state, write_attempt

CHANGE = "version bigint, time_s bigint, payload string"
NOTHING = (-1 << 63, 0, (1 << 63) - 1)  # no version decided, none counted, no timer
END_OF_TIME_S = 4_102_444_800  # the year 2100


def settled(waiting: dict[int, tuple[int, str]], counted: int, quiet_s: int,
            watermark_s: int) -> tuple[list[tuple[int, int, int, str]], list[int], int]:
    """Decides on the changes of a key that wait by version as (time, payload).

    Returns the notices (version, notice time, changes, payload), the versions decided and how many of these
    no notice has counted yet. All rows up to the watermark are known, so a change is decided once
    the watermark is past its quiet period."""
    notices, decided = [], []
    versions = sorted(waiting)
    for version, following in zip(versions, [*versions[1:], None]):
        time_s, payload = waiting[version]
        if time_s + quiet_s >= watermark_s:
            break
        decided.append(version)
        counted += 1
        if following is None or waiting[following][0] - time_s > quiet_s:
            notices.append((version, time_s + quiet_s, counted, payload))
            counted = 0
    return notices, decided, counted


class SettledChanges(StatefulProcessor):
    def __init__(self, key: str, quiet_s: int):
        self.key = key
        self.quiet_s = quiet_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("changes", (
            "last_version bigint, counted bigint, timer_ms bigint, "
            "versions array<bigint>, times array<bigint>, payloads array<string>"))

    def _read(self) -> tuple[int, int, int, dict[int, tuple[int, str]]]:
        state = self.state.get()
        if state is None:
            return (*NOTHING, {})
        last, counted, timer, versions, times, payloads = state
        return last, counted, timer, dict(zip(versions, zip(times, payloads)))

    def _write(self, last: int, counted: int, timer: int, waiting: dict[int, tuple[int, str]]) -> None:
        self.state.update((last, counted, timer, list(waiting), [t for t, _ in waiting.values()], [p for _, p in waiting.values()]))

    def _timer(self, time_s: int) -> int:
        return (time_s + self.quiet_s + 1) * 1000

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is not None:
            last, counted, timer, waiting = self._read()
            earliest, known = timer, len(waiting)
            for row in rows:
                # A version that is decided or waits already is a replay.
                if row.version > last and row.version not in waiting:
                    waiting[row.version] = (row.time_s, row.payload)
                    earliest = min(earliest, self._timer(row.time_s))
            if earliest < timer:  # a key needs one timer at a time
                self.handle.registerTimer(earliest)
            if len(waiting) > known:
                self._write(last, counted, earliest, waiting)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last, counted, _, waiting = self._read()
        watermark = timerValues.getCurrentWatermarkInMs()
        notices, decided, counted = settled(waiting, counted, self.quiet_s, watermark // 1000)
        for version in decided:
            last = version
            del waiting[version]
        timer = NOTHING[2]
        if waiting:
            # The first one left holds up those behind it.
            timer = max(self._timer(waiting[min(waiting)][0]), watermark + 1)
            self.handle.registerTimer(timer)
        self._write(last, counted, timer, waiting)
        notice = Row(self.key, "version", "notice_s", "changes", "payload")
        return iter([notice(key[0], *n) for n in notices])

    def close(self) -> None:
        pass


def settled_notices(changes: DataFrame, key: str, quiet_s: int, delay: str) -> DataFrame:
    """Notices (key, version, notice_s, changes, payload) of a stream of changes (key, version, time_s, payload).

    Rows more than ``delay`` behind the newest time are dropped, as their key may have been decided on."""
    use_rocksdb_state(changes.sparkSession)
    ship_package(changes.sparkSession)
    timed = changes.withColumn("event_time", F.timestamp_seconds("time_s")).withWatermark("event_time", delay)
    schema = T.StructType([changes.schema[key], *schema_of(
        "version bigint, notice_s bigint, changes bigint, payload string").fields])
    return timed.groupBy(key).transformWithState(
        statefulProcessor=SettledChanges(key, quiet_s), outputStructType=schema, outputMode="Append", timeMode="EventTime")


class ClosableInput:
    """Adds to a stream of changes a folder that stays empty until the input is declared finished."""

    def __init__(self, spark: SparkSession, folder: str, key: T.StructField):
        self.spark = spark
        self.folder = folder
        self.schema = T.StructType([key, *schema_of(CHANGE).fields])
        fs_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs_path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(fs_path)

    def with_closing(self, changes: DataFrame) -> DataFrame:
        closing = self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.folder)
        return changes.select(self.schema.names).unionByName(closing)

    def close_input(self) -> None:
        write_attempt(self.spark.createDataFrame([(None, 0, END_OF_TIME_S, None)], self.schema), self.folder)
