"""City enrichment of ``user_visits``: the event-time as-of join to
``city_versions``, arrival-time joins, the static dimension join to
``cities``, store lookups and the hourly report.

Visits are strongly skewed to one city, so the as-of joins split each city by
hour. How the small city table is joined is left to Spark.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.joins import asof_join, dimension_join
from eventlens.operators.lookup import StoredTable, distinct_key_lookup, ordered_lookup
from eventlens.operators.windows import merged_sessions, partial_sessions
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table, stream_table, table_path
from eventlens.streaming.common import schema_of
from eventlens.streaming.merge import KeyedMergeStream

VISIT_COLUMNS = ["visit_id", "user_name", "city_id", "ts_ms", "city_name"]
CACHE_TTL_MS = 600_000
LOOKUPS_IN_FLIGHT = 4
LOOKUP_TIMEOUT_S = 40.0
HOUR_MS = 3_600_000  # the time range of one city that a task joins at once


def _visits(spark, tables):
    return read_table(spark, tables, "user_visits")


def _versions(spark, tables):
    return read_table(spark, tables, "city_versions")


def visit_city_asof_join(spark: SparkSession, tables: str) -> DataFrame:
    """Each visit with the city name valid at its event time (inner join)."""
    v = _visits(spark, tables).select("visit_id", "user_name", "city_id", "ts_ms")
    out = asof_join(v, _versions(spark, tables), key="city_id", fact_time="ts_ms",
                    version_time="ts_ms", version_tiebreak="seq", payload=["city_name"], how="inner",
                    bucket_size=HOUR_MS)
    return out.select(VISIT_COLUMNS)


def visit_city_latest_on_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Each visit with the newest city name that had arrived before it; '' on a miss."""
    v = _visits(spark, tables).select("visit_id", "user_name", "city_id", "ts_ms", "recv_ms")
    out = asof_join(v, _versions(spark, tables), key="city_id", fact_time="recv_ms",
                    version_time="recv_ms", version_tiebreak="seq", payload=["city_name"],
                    how="left", default=F.lit(""), bucket_size=HOUR_MS)
    return out.select(VISIT_COLUMNS)


def visit_city_proctime_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join of visits to the newest version known on arrival."""
    v = _visits(spark, tables).select("visit_id", "user_name", "city_id", "ts_ms", "recv_ms")
    out = asof_join(v, _versions(spark, tables), key="city_id", fact_time="recv_ms",
                    version_time="recv_ms", version_tiebreak="seq", payload=["city_name"], how="inner",
                    bucket_size=HOUR_MS)
    return out.select(VISIT_COLUMNS)


def visit_city_cached_lookup(spark: SparkSession, tables: str, ttl_ms: int = CACHE_TTL_MS) -> DataFrame:
    """Visits enriched through a cache of the changing city store that is
    reloaded every ``ttl_ms`` of arrival time: a visit sees the store as it
    was at the last reload, so answers are at most ``ttl_ms`` stale. Misses
    (unknown id, NULL id or NULL name) give ''."""
    v = _visits(spark, tables).select("visit_id", "user_name", "city_id", "ts_ms", "recv_ms")
    v = v.withColumn("_loaded_ms", F.col("recv_ms") - F.pmod(F.col("recv_ms"), F.lit(ttl_ms)))
    out = asof_join(v, _versions(spark, tables), key="city_id", fact_time="_loaded_ms",
                    version_time="recv_ms", version_tiebreak="seq", payload=["city_name"],
                    how="left", default=F.lit(""), bucket_size=HOUR_MS)
    return out.select(VISIT_COLUMNS)


def visit_city_static_join(spark: SparkSession, tables: str) -> DataFrame:
    """Left join of every visit to the static city dimension; '' on a miss."""
    v = _visits(spark, tables).select("visit_id", "user_name", "city_id", "ts_ms")
    out = dimension_join(v, read_table(spark, tables, "cities"), "city_id", ["city_name"],
                         default=F.lit(""))
    return out.select(VISIT_COLUMNS)


def visit_city_lookup_ordered(spark: SparkSession, tables: str,
                              observation: Observation | None = None) -> DataFrame:
    """Concurrent point lookups of the city store, output in visit_id order;
    a miss gives NULL, a timeout ''."""
    v = _visits(spark, tables).select("visit_id", "user_name", "city_id", "ts_ms")
    client = partial(StoredTable, table_path(tables, "cities"), "city_id", "city_name")
    out = ordered_lookup(v, "visit_id", "city_id", "city_name", client, capacity=LOOKUPS_IN_FLIGHT, timeout_s=LOOKUP_TIMEOUT_S,
                         on_timeout="", observation=observation)
    return out.select(VISIT_COLUMNS)


def visit_city_lookup_unordered(spark: SparkSession, tables: str,
                                observation: Observation | None = None) -> DataFrame:
    """Each distinct city id looked up once, in completion order, joined back."""
    v = _visits(spark, tables).select("visit_id", "user_name", "city_id", "ts_ms")
    client = partial(StoredTable, table_path(tables, "cities"), "city_id", "city_name")
    out = distinct_key_lookup(v, "city_id", "city_name", client, capacity=LOOKUPS_IN_FLIGHT, timeout_s=LOOKUP_TIMEOUT_S,
                              on_timeout="", observation=observation)
    return out.select(VISIT_COLUMNS)


def city_visits_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Visits and distinct users per hour and city name after the as-of join."""
    e = visit_city_asof_join(spark, tables)
    return (e.groupBy(F.window(F.timestamp_millis("ts_ms"), "1 hour").start.alias("window_start"),
                      "city_name")
            .agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("user_name").alias("users")))


# DuckDB statements stating the same results, used by the tests.
def _latest_sql(fact_time: str, miss: str, version_time: str = "recv_ms", join: str = "LEFT") -> str:
    return f"""
WITH m AS (
  SELECT v.visit_id, max({{'t': c.{version_time}, 's': c.seq}}) AS best
  FROM user_visits v JOIN city_versions c
    ON v.city_id = c.city_id AND c.{version_time} <= {fact_time}
  GROUP BY v.visit_id)
SELECT v.visit_id, v.user_name, v.city_id, v.ts_ms, {miss} AS city_name
FROM user_visits v {join} JOIN m USING (visit_id)
LEFT JOIN city_versions c ON c.seq = m.best.s
"""


ASOF_SQL = _latest_sql("v.ts_ms", "c.city_name", version_time="ts_ms", join="INNER")


LATEST_ON_ARRIVAL_SQL = _latest_sql("v.recv_ms", "coalesce(c.city_name, '')")
PROCTIME_INNER_SQL = f"SELECT * FROM ({_latest_sql('v.recv_ms', 'c.city_name')}) x " \
    "WHERE visit_id IN (SELECT v.visit_id FROM user_visits v JOIN city_versions c " \
    "ON v.city_id = c.city_id AND c.recv_ms <= v.recv_ms)"
CACHED_LOOKUP_SQL = _latest_sql("v.recv_ms - v.recv_ms % 600000", "coalesce(c.city_name, '')")

STATIC_JOIN_SQL = """
SELECT v.visit_id, v.user_name, v.city_id, v.ts_ms, coalesce(c.city_name, '') AS city_name
FROM user_visits v LEFT JOIN cities c ON v.city_id = c.city_id
"""

LOOKUP_SQL = """
SELECT v.visit_id, v.user_name, v.city_id, v.ts_ms, c.city_name
FROM user_visits v LEFT JOIN cities c ON v.city_id = c.city_id
"""

CITY_VISITS_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms(ts_ms)) AS window_start, city_name,
       count(*) AS visits, count(DISTINCT user_name) AS users
FROM ({ASOF_SQL}) GROUP BY ALL
"""


def visit_city_asof_join_stream(spark: SparkSession, tables: str, delay_ms: int = 8 * 86_400_000) -> DataFrame:
    """The event-time as-of join run as two streams; each visit is emitted
    once, when the watermark of both inputs has passed its time."""
    import os

    from eventlens.session import scratch_path
    from eventlens.sources.tables import stream_table
    from eventlens.streaming.asof import AsofJoinStream

    facts = stream_table(spark, tables, "user_visits").select("visit_id", "user_name", "city_id", "ts_ms")
    versions = stream_table(spark, tables, "city_versions").select("seq", "city_id", "city_name", "ts_ms")
    root = scratch_path(spark, "visit-asof")
    job = AsofJoinStream(spark, root, facts.schema, versions.schema, "city_id", "ts_ms", "ts_ms", "seq",
                         ["city_name"], delay_ms)
    job.start(facts, versions, os.path.join(root, "checkpoint")).awaitTermination()
    job.flush()
    return job.results().select(VISIT_COLUMNS)


SESSION_GAP_MS = 1_800_000
SESSION_SCHEMA = schema_of(
    "user_name string, start_ms bigint, end_ms bigint, row_count bigint, items array<bigint>")


def session_job(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> KeyedMergeStream:
    """Sessions by user. A late visit extends a stored session, joins two or starts one of its own."""
    return KeyedMergeStream(spark, root, SESSION_SCHEMA, ["user_name"],
                            lambda visits: partial_sessions(visits, "user_name", "ts_ms", gap_ms, "city_id"),
                            lambda known, new: merged_sessions(known.unionByName(new), "user_name", gap_ms))


def session_report(sessions: DataFrame) -> DataFrame:
    return sessions.select("user_name", "start_ms", "end_ms", F.col("row_count").alias("visits"),
                           F.size("items").cast("long").alias("cities"))


def user_visit_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's visits in sessions that end after 30 minutes without one."""
    root = scratch_path(spark, "sessions")
    return session_report(session_job(spark, root).run(stream_table(spark, tables, "user_visits"), f"{root}/checkpoint"))


SESSIONS_SQL = f"""
WITH g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= {SESSION_GAP_MS} THEN 0 ELSE 1 END AS begins
           FROM user_visits WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_name ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS n FROM g)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS visits, count(DISTINCT city_id) AS cities
FROM s GROUP BY user_name, n
"""
