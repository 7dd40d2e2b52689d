"""Temperature sensor jobs over ``sensor_readings``: grouped means, top two,
their retract changelogs, windows, the debounce timer and the id functions.

Sensor ids are compared exactly. One sensor sends about a tenth of all rows,
so every per-sensor scan is split by hour of reading time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import scaled_hash_code_vectorized, split_fields, utf16_length
from eventlens.operators.accumulators import MiddleMean, Quartiles, accumulate
from eventlens.operators.aggregates import (mean_changelog, pad_top2, top2_changelog,
                                            top_n)
from eventlens.operators.scan import next_row, tasks_for
from eventlens.operators.timers import debounced_count
from eventlens.sources.tables import read_table
from eventlens.streaming.common import schema_of

HOUR_S = 3600
ORDER = ["ts_s", "temp"]


def _readings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sensor_readings")


def _time_bucket():
    """The hour of a reading: a task scans one hour of one sensor at a time."""
    return F.floor(F.col("ts_s") / F.lit(HOUR_S)).cast("long")


def sensor_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of non-NULL temperatures and their number, per sensor."""
    return (_readings(spark, tables).groupBy("sensor_id")
            .agg(F.avg("temp").alias("avg_temp"), F.count("temp").alias("readings")))


def sensor_mean_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Retractions and additions of the per-sensor mean, step by step."""
    r = _readings(spark, tables)
    return mean_changelog(r, ["sensor_id"], ORDER, "temp", _time_bucket(), out="avg_temp")


def sensor_top2(spark: SparkSession, tables: str) -> DataFrame:
    """Two highest temperatures per sensor; a one-reading sensor pads rank 2."""
    top = top_n(_readings(spark, tables), ["sensor_id"], "temp", 2)
    return pad_top2(top, ["sensor_id"], "temp").select("sensor_id", "temp", F.col("rank").cast("int"))


def sensor_top2_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Retract changelog of the per-sensor top two."""
    r = _readings(spark, tables)
    out = top2_changelog(r, ["sensor_id"], ORDER, "temp", _time_bucket())
    return out.select("sensor_id", "step", "is_add", F.col("rank").cast("int"), "temp")


def sensor_hash_code(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading with the scaled 32-bit string hash of its sensor id."""
    r = _readings(spark, tables)
    return r.select("sensor_id", "ts_s", "temp", scaled_hash_code_vectorized("sensor_id", 1.2).alias("hash_code"))


def sensor_id_split(spark: SparkSession, tables: str) -> DataFrame:
    """Lateral split of sensor ids at '_' into (word, length) rows."""
    r = _readings(spark, tables)
    return (r.select("sensor_id", "ts_s", F.explode(split_fields("sensor_id", "_")).alias("word"))
            .withColumn("word_length", utf16_length("word")))


def _window(size_s: int):
    start = F.col("ts_s") - F.pmod(F.col("ts_s"), F.lit(size_s))
    return start


def sensor_tumble_count(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per sensor and 10-second tumbling window.

    There are nearly as many windows as readings, so the readings are dealt to enough tasks first."""
    r = _readings(spark, tables)
    dealt = r.select("sensor_id", _window(10).alias("_ws")).repartition(tasks_for(r), "sensor_id", "_ws")
    return (dealt.groupBy("sensor_id", "_ws").agg(F.count(F.lit(1)).alias("row_count"))
            .select("sensor_id", F.timestamp_seconds("_ws").alias("window_start"),
                    F.timestamp_seconds(F.col("_ws") + 10).alias("window_end"), "row_count"))


def sensor_hourly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor and hour: rows, non-NULL readings, min, max and mean."""
    r = _readings(spark, tables)
    return (r.groupBy("sensor_id", _window(HOUR_S).alias("_ws"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count("temp").alias("readings"),
                 F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
                 F.avg("temp").alias("avg_temp"))
            .select("sensor_id", F.timestamp_seconds("_ws").alias("window_start"), "row_count",
                    "readings", "min_temp", "max_temp", "avg_temp"))


def sensor_min_by_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, the reading least by time, then temperature (NULL last)."""
    r = _readings(spark, tables)
    reading = F.struct("ts_s", "temp")
    rank = F.struct("ts_s", F.col("temp").isNull(), "temp")
    return (r.groupBy("sensor_id").agg(F.min_by(reading, rank).alias("_r"))
            .select("sensor_id", "_r.ts_s", "_r.temp"))


def sensor_debounced_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, a timer 10 s after each reading emits the running count
    when the sensor has been quiet for 5 s."""
    r = _readings(spark, tables).select("sensor_id", (F.col("ts_s") * 1000).alias("t_ms"))
    return debounced_count(r, "sensor_id", "t_ms", delay_ms=10_000, quiet_ms=5_000, bucket_ms=HOUR_S * 1000)


# DuckDB statements stating the same results, used by the tests.
MEAN_SQL = """
SELECT sensor_id, avg(temp) AS avg_temp, count(temp) AS readings
FROM sensor_readings GROUP BY sensor_id
"""

MEAN_CHANGELOG_SQL = """
WITH r AS (
  SELECT sensor_id, CAST(temp AS DECIMAL(38,10)) AS v,
         row_number() OVER w AS k, sum(CAST(temp AS DECIMAL(38,10))) OVER w AS s
  FROM sensor_readings WHERE temp IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_s, temp ROWS UNBOUNDED PRECEDING)),
c AS (SELECT * FROM r WHERE k = 1 OR s * (k - 1) <> (s - v) * k)
SELECT sensor_id, k AS step, true AS is_add, CAST(s AS DOUBLE) / k AS avg_temp FROM c
UNION ALL
SELECT sensor_id, k AS step, false AS is_add, CAST(s - v AS DOUBLE) / (k - 1) AS avg_temp FROM c WHERE k > 1
"""

TOP2_SQL = """
WITH r AS (
  SELECT sensor_id, temp, row_number() OVER (PARTITION BY sensor_id ORDER BY temp DESC) AS rank
  FROM sensor_readings WHERE temp IS NOT NULL)
SELECT sensor_id, temp, rank FROM r WHERE rank <= 2
UNION ALL
SELECT sensor_id, -9223372036854775808.0 AS temp, 2 AS rank FROM r GROUP BY sensor_id HAVING max(rank) = 1
"""

TOP2_CHANGELOG_SQL = """
WITH r AS (
  SELECT sensor_id, row_number() OVER w AS k, count(*) OVER (PARTITION BY sensor_id) AS n,
         max(temp, 2) OVER w AS top
  FROM sensor_readings WHERE temp IS NOT NULL
  WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_s, temp ROWS UNBOUNDED PRECEDING)),
p AS (SELECT sensor_id, k, n, top[1] AS t1, coalesce(top[2], -9223372036854775808.0) AS t2 FROM r)
SELECT sensor_id, k AS step, true AS is_add, 1 AS rank, t1 AS temp FROM p
UNION ALL SELECT sensor_id, k, true, 2, t2 FROM p
UNION ALL SELECT sensor_id, k + 1, false, 1, t1 FROM p WHERE k < n
UNION ALL SELECT sensor_id, k + 1, false, 2, t2 FROM p WHERE k < n
"""

TUMBLE_COUNT_SQL = """
SELECT sensor_id, to_timestamp(ts_s - ts_s % 10) AS window_start,
       to_timestamp(ts_s - ts_s % 10 + 10) AS window_end, count(*) AS row_count
FROM sensor_readings GROUP BY ALL
"""

HOURLY_STATS_SQL = """
SELECT sensor_id, to_timestamp(ts_s - ts_s % 3600) AS window_start, count(*) AS row_count,
       count(temp) AS readings, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM sensor_readings GROUP BY ALL
"""

MIN_BY_FIELDS_SQL = """
WITH m AS (
  SELECT sensor_id, arg_min({'t': ts_s, 'v': temp}, (ts_s, temp IS NULL, temp)) AS r
  FROM sensor_readings GROUP BY sensor_id)
SELECT sensor_id, r.t AS ts_s, r.v AS temp FROM m
"""

DEBOUNCED_COUNT_SQL = """
WITH t AS (SELECT sensor_id, ts_s * 1000 AS t, count(*) AS c FROM sensor_readings GROUP BY ALL),
p AS (SELECT sensor_id, t + 10000 AS timer_ms FROM t)
SELECT p.sensor_id, p.timer_ms, sum(t.c) AS row_count
FROM p JOIN t ON t.sensor_id = p.sensor_id AND t.t <= p.timer_ms
GROUP BY p.sensor_id, p.timer_ms
HAVING max(t.t) <= p.timer_ms - 5000
"""

ID_SPLIT_SQL = r"""
WITH s AS (
  SELECT sensor_id, ts_s,
         CASE WHEN sensor_id = '' THEN [''] WHEN rtrim(sensor_id, '_') = '' THEN []
              ELSE string_split(rtrim(sensor_id, '_'), '_') END AS parts
  FROM sensor_readings),
w AS (SELECT sensor_id, ts_s, unnest(parts) AS word FROM s)
SELECT sensor_id, ts_s, word,
       CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INT)
         AS word_length
FROM w
"""

HASH_CODE_SQL = r"""
WITH u AS (
  SELECT sensor_id, ts_s, temp,
         CASE WHEN sensor_id = '' THEN []::INTEGER[] ELSE
           flatten(list_transform(string_split(sensor_id, ''), lambda c:
             CASE WHEN unicode(c) > 65535
                  THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
                  ELSE [unicode(c)] END)) END AS units
  FROM sensor_readings),
h AS (
  SELECT *, list_reduce(units, lambda acc, x: (acc * 31 + x) % 4294967296, 0::BIGINT) AS uh FROM u)
SELECT sensor_id, ts_s, temp,
       CAST(trunc(greatest(least((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) * 1.2::DOUBLE,
                                 2147483647.0), -2147483648.0)) AS INTEGER) AS hash_code
FROM h
"""


def sensor_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """The quartiles of each sensor's temperatures, one row each."""
    return accumulate(_readings(spark, tables), ["sensor_id"], ["temp"], Quartiles(), schema_of("quartile int, temp double"))


def sensor_middle_mean(spark: SparkSession, tables: str) -> DataFrame:
    """The mean of the middle half of each sensor's temperatures, which faulty values do not move."""
    return accumulate(_readings(spark, tables), ["sensor_id"], ["temp"], MiddleMean(), schema_of("middle_mean double"))


LONGEST_HOLD_S = 86_400


def hourly_levels(readings: DataFrame) -> DataFrame:
    """Time-weighted mean per hour; a temperature holds until the next reading, a day at most.

    Of readings in one second the highest counts. Each reading gives at most 25 rows, one for each hour it touches."""
    highest = readings.where("temp IS NOT NULL").groupBy("sensor_id", "ts_s").agg(F.max("temp").alias("temp"))
    spans = next_row(highest, ["sensor_id"], ["ts_s"], _time_bucket(), ["ts_s"]).select(
        "sensor_id", "temp", "ts_s", F.when(F.col("next").isNotNull(), F.least("next.ts_s", F.col("ts_s") + LONGEST_HOLD_S)).alias("end_s"))
    hour = lambda c: F.floor(c / HOUR_S).cast("long")
    cut = (spans.where("end_s > ts_s")
           .withColumn("hour", F.explode(F.sequence(hour(F.col("ts_s")), hour(F.col("end_s") - 1))))
           .withColumn("held", F.least(F.col("end_s"), (F.col("hour") + 1) * HOUR_S)
                       - F.greatest(F.col("ts_s"), F.col("hour") * HOUR_S)))
    weighted = F.sum(F.col("temp").cast("decimal(18,6)") * F.col("held").cast("decimal(5,0)"))
    return cut.groupBy("sensor_id", F.timestamp_seconds(F.col("hour") * HOUR_S).alias("window_start")).agg(
        F.sum("held").alias("covered_s"), (weighted.cast("double") / F.sum("held")).alias("avg_temp"))


def sensor_hourly_levels(spark: SparkSession, tables: str) -> DataFrame:
    """An hourly temperature series of each sensor without gaps between its readings."""
    return hourly_levels(_readings(spark, tables))


QUARTILES_SQL = """
SELECT sensor_id, q AS quartile, quantile_disc(temp, [0.25, 0.5, 0.75])[q] AS temp
FROM sensor_readings, (SELECT unnest([1, 2, 3]) AS q) WHERE temp IS NOT NULL GROUP BY sensor_id, q
"""

MIDDLE_MEAN_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY temp) AS i, count(*) OVER (PARTITION BY sensor_id) AS n
           FROM sensor_readings WHERE temp IS NOT NULL)
SELECT sensor_id, avg(temp) AS middle_mean FROM r WHERE i > n // 4 AND i <= n - n // 4 GROUP BY sensor_id
"""

HOURLY_LEVELS_SQL = f"""
WITH r AS (SELECT sensor_id, ts_s, max(temp) AS temp FROM sensor_readings WHERE temp IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, least(lead(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s), ts_s + {LONGEST_HOLD_S}) AS end_s,
             lead(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s) IS NULL AS last FROM r),
h AS (SELECT *, unnest(range(ts_s // 3600, (end_s - 1) // 3600 + 1)) AS hour FROM s WHERE NOT last),
p AS (SELECT *, least(end_s, hour * 3600 + 3600) - greatest(ts_s, hour * 3600) AS held FROM h)
SELECT sensor_id, make_timestamp(hour * 3600000000) AS window_start, CAST(sum(held) AS BIGINT) AS covered_s,
       sum(temp * held) / sum(held) AS avg_temp
FROM p GROUP BY sensor_id, hour
"""
