"""Order lifecycle jobs: the unpaid-order alert, validation, de-duplication and
event-time disorder over ``order_events``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import ms_to_timestamp, window_start_ms
from eventlens.operators.patterns import sequence_outcomes, split_outcomes
from eventlens.operators.quality import classify, first_copy, split_valid
from eventlens.operators.scan import Running, global_running, offset_span
from eventlens.sources.tables import read_table

VALID_STATUSES = ("create", "pay", "cancel")
PAY_WITHIN_MS = 10_000
STREAM_PAY_WITHIN_MS = 15_000
HOUR_MS = 3_600_000

OUTCOME_COLUMNS = ["create_seq", "order_id", "outcome", "event_id", "create_ts_ms"]


def pay_outcomes(events: DataFrame, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """create-then-immediately-pay within ``within_ms``; keeps ``next_time_ms``."""
    out = sequence_outcomes(events, key="order_id", time_ms="ts_ms", tiebreak="seq",
                            kind="status", start="create", end="pay", within_ms=within_ms)
    return out.select(F.col("seq").alias("create_seq"), "order_id", "outcome", "event_id",
                      F.col("ts_ms").alias("create_ts_ms"), "next_time_ms")


def order_pay_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Success and timeout outcome per create event (10 s rule)."""
    return pay_outcomes(read_table(spark, tables, "order_events")).select(OUTCOME_COLUMNS)


def write_pay_outcomes(spark: SparkSession, tables: str, out_dir: str) -> None:
    """Deliver matches and timeout alerts as two separate Parquet outputs."""
    out = pay_outcomes(read_table(spark, tables, "order_events")).select(OUTCOME_COLUMNS)
    success, timeout = split_outcomes(out)
    success.write.mode("errorifexists").parquet(os.path.join(out_dir, "success"))
    timeout.write.mode("errorifexists").parquet(os.path.join(out_dir, "timeout"))


def order_outcomes_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Success and timeout counts per UTC hour of the create event."""
    out = pay_outcomes(read_table(spark, tables, "order_events"))
    return (out.groupBy(ms_to_timestamp(window_start_ms("create_ts_ms", HOUR_MS)).alias("window_start"))
            .agg(F.count(F.when(F.col("outcome") == "success", 1)).alias("successes"),
                 F.count(F.when(F.col("outcome") == "timeout", 1)).alias("timeouts")))


def order_pay_delay_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly count, mean and maximum create-to-pay delay of successful orders."""
    out = pay_outcomes(read_table(spark, tables, "order_events")).where(F.col("outcome") == "success")
    delay = F.col("next_time_ms") - F.col("create_ts_ms")
    return (out.groupBy(ms_to_timestamp(window_start_ms("create_ts_ms", HOUR_MS)).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("successes"),
                 F.avg(delay).alias("avg_delay_ms"),
                 F.max(delay).alias("max_delay_ms")))


def with_arrival_watermark(events: DataFrame) -> DataFrame:
    """Add ``prev_max_ms``: the greatest ``ts_ms`` of all rows with a smaller ``seq``."""
    return global_running(events, "seq", [Running("prev_max_ms", "max", "ts_ms")],
                          include_current=False)


def order_event_time_disorder(spark: SparkSession, tables: str) -> DataFrame:
    """Flag rows whose event time is behind an earlier arrival."""
    d = with_arrival_watermark(read_table(spark, tables, "order_events"))
    late = F.coalesce(F.col("ts_ms") < F.col("prev_max_ms"), F.lit(False))
    return d.select("seq", "order_id", "ts_ms", "prev_max_ms",
                    late.alias("out_of_order"),
                    F.when(late, F.col("prev_max_ms") - F.col("ts_ms"))
                     .otherwise(F.lit(0)).cast("long").alias("behind_ms"))


def drop_late_arrivals(events: DataFrame) -> DataFrame:
    """Keep rows whose time is not behind any earlier arrival (ascending time)."""
    d = with_arrival_watermark(events)
    return d.where(F.col("prev_max_ms").isNull() | (F.col("ts_ms") >= F.col("prev_max_ms"))) \
            .drop("prev_max_ms")


def order_pay_outcomes_ascending(spark: SparkSession, tables: str) -> DataFrame:
    """The 15 s alert after dropping rows that break ascending event time.

    The batch equivalent of the streaming job in ``eventlens.streaming.orders``.
    """
    kept = drop_late_arrivals(read_table(spark, tables, "order_events"))
    return pay_outcomes(kept, STREAM_PAY_WITHIN_MS).select(OUTCOME_COLUMNS)


def validate_order_events(events: DataFrame) -> DataFrame:
    """Add ``reason`` ('bad_status' or 'bad_time'), NULL for valid rows."""
    return classify(events, [
        ("bad_status", F.col("status").isin(*VALID_STATUSES)),
        ("bad_time", F.col("ts_ms") > 0),
    ])


def order_events_validation(spark: SparkSession, tables: str) -> DataFrame:
    """The rejected order events with their reason."""
    checked = validate_order_events(read_table(spark, tables, "order_events"))
    _, rejected = split_valid(checked)
    return rejected.select("seq", "order_id", "status", "ts_ms", "reason")


def write_validated_order_events(spark: SparkSession, tables: str, out_dir: str) -> None:
    """Write valid rows to ``clean`` and rejected rows with reason to ``quarantine``."""
    checked = validate_order_events(read_table(spark, tables, "order_events"))
    clean, rejected = split_valid(checked)
    clean.write.mode("errorifexists").parquet(os.path.join(out_dir, "clean"))
    rejected.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))


def order_events_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per redelivered event: the copy that arrived first."""
    events = read_table(spark, tables, "order_events")
    return first_copy(events, ["order_id", "status", "event_id", "ts_ms"], "seq")


def write_deduplicated_order_events(spark: SparkSession, tables: str, out_dir: str) -> None:
    order_events_dedup(spark, tables).write.mode("errorifexists").parquet(out_dir)


# DuckDB statements stating the same results, used by the tests.
PAY_OUTCOMES_SQL = """
WITH o AS (
  SELECT *, lead(status) OVER w AS nx_status, lead(ts_ms) OVER w AS nx_ts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, seq))
SELECT seq AS create_seq, order_id,
       CASE WHEN nx_ts IS NULL OR nx_ts >= ts_ms + 10000 THEN 'timeout' ELSE 'success' END AS outcome,
       event_id, ts_ms AS create_ts_ms
FROM o
WHERE status = 'create' AND (nx_ts IS NULL OR nx_ts >= ts_ms + 10000 OR nx_status = 'pay')
"""

OUTCOMES_HOURLY_SQL = f"""
SELECT epoch_ms(CAST(floor(create_ts_ms / 3600000.0) AS BIGINT) * 3600000) AS window_start,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts
FROM ({PAY_OUTCOMES_SQL}) GROUP BY 1
"""

PAY_DELAY_HOURLY_SQL = """
WITH o AS (
  SELECT *, lead(status) OVER w AS nx_status, lead(ts_ms) OVER w AS nx_ts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, seq))
SELECT epoch_ms(CAST(floor(ts_ms / 3600000.0) AS BIGINT) * 3600000) AS window_start,
       count(*) AS successes, avg(nx_ts - ts_ms) AS avg_delay_ms, max(nx_ts - ts_ms) AS max_delay_ms
FROM o WHERE status = 'create' AND nx_status = 'pay' AND nx_ts < ts_ms + 10000
GROUP BY 1
"""

EVENT_TIME_DISORDER_SQL = """
WITH a AS (
  SELECT seq, order_id, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ms
  FROM order_events)
SELECT seq, order_id, ts_ms, prev_max_ms,
       coalesce(ts_ms < prev_max_ms, false) AS out_of_order,
       CASE WHEN ts_ms < prev_max_ms THEN prev_max_ms - ts_ms ELSE 0 END AS behind_ms
FROM a
"""

ASCENDING_PAY_OUTCOMES_SQL = """
WITH a AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM order_events),
k AS (SELECT * FROM a WHERE pm IS NULL OR ts_ms >= pm),
o AS (
  SELECT *, lead(status) OVER w AS nx_status, lead(ts_ms) OVER w AS nx_ts
  FROM k WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, seq))
SELECT seq AS create_seq, order_id,
       CASE WHEN nx_ts IS NULL OR nx_ts >= ts_ms + 15000 THEN 'timeout' ELSE 'success' END AS outcome,
       event_id, ts_ms AS create_ts_ms
FROM o
WHERE status = 'create' AND (nx_ts IS NULL OR nx_ts >= ts_ms + 15000 OR nx_status = 'pay')
"""

VALIDATION_SQL = """
SELECT seq, order_id, status, ts_ms,
       CASE WHEN status IS NULL OR status NOT IN ('create', 'pay', 'cancel') THEN 'bad_status'
            ELSE 'bad_time' END AS reason
FROM order_events
WHERE status IS NULL OR status NOT IN ('create', 'pay', 'cancel') OR NOT (ts_ms > 0)
"""

DEDUP_SQL = """
SELECT min(seq) AS seq, order_id, status, event_id, ts_ms
FROM order_events GROUP BY order_id, status, event_id, ts_ms
"""


def order_pay_outcomes_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The 15 s alert run as a stream over ``order_events``: late rows dropped,
    success and timeout outputs written per micro-batch under the checkpoint
    folder, open creates flushed as timeouts at end of input."""
    from eventlens.session import scratch_path
    from eventlens.sources.tables import stream_table
    from eventlens.streaming.orders import OrderAlertStream

    root = scratch_path(spark, "order-alert")
    job = OrderAlertStream(spark, root, STREAM_PAY_WITHIN_MS)
    job.start(stream_table(spark, tables, "order_events"), os.path.join(root, "checkpoint")).awaitTermination()
    job.flush()
    return job.results()


def refunds_due(events: DataFrame) -> DataFrame:
    """The pays to give back, with the first reason that holds. An order has few events, so they meet in one task."""
    order = Window.partitionBy("order_id")
    before = order.orderBy("ts_ms", "seq").rowsBetween(Window.unboundedPreceding, -1)

    def came_before(status: str) -> Column:
        return F.coalesce(F.max(F.col("status") == status).over(before), F.lit(False))

    created = F.min(F.when(F.col("status") == "create", F.col("ts_ms"))).over(order)
    reason = (F.when(came_before("cancel"), "cancelled").when(came_before("pay"), "already_paid")
              .when(created.isNull() | (created > F.col("ts_ms")), "no_create"))
    return (events.withColumn("reason", reason).where((F.col("status") == "pay") & F.col("reason").isNotNull())
            .select("seq", "order_id", "event_id", "ts_ms", "reason"))


def order_refunds_due(spark: SparkSession, tables: str) -> DataFrame:
    """Payments on orders that were cancelled, paid already or never created."""
    valid, _ = split_valid(validate_order_events(order_events_dedup(spark, tables)))
    return refunds_due(valid)


def backlog_by_hour(events: DataFrame) -> DataFrame:
    """Opened, closed and open orders of each hour, and the most that were open at once.

    Openings and closings of one millisecond are added up first; a running sum over ranges of time gives the level."""
    ts, status = F.col("ts_ms"), F.col("status")
    opening = F.min(F.when(status == "create", ts)).over(Window.partitionBy("order_id"))
    orders = (events.withColumn("opening", opening).where("opening IS NOT NULL").groupBy("order_id").agg(
        F.first("opening").alias("opening"),
        F.min(F.when((status != "create") & (ts >= F.col("opening")), ts)).alias("closing")))
    steps = orders.select(F.explode(F.array(
        F.struct(F.col("opening").alias("ts_ms"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closing").alias("ts_ms"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("s")).select("s.*")
    steps = (steps.where("ts_ms IS NOT NULL").groupBy("ts_ms").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
             .withColumn("change", F.col("opened") - F.col("closed")))
    level = global_running(steps, "ts_ms", [Running("open", "sum", "change")], span=offset_span(events, "ts_ms"))
    hour = window_start_ms("ts_ms", HOUR_MS)
    # What was open before a step was open in this hour too, unless the hour begins with the step.
    most = F.greatest("open", F.when(ts > hour, F.col("open") - F.col("change")))
    return level.groupBy(ms_to_timestamp(hour).alias("window_start")).agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"),
        F.max_by("open", "ts_ms").cast("long").alias("open_at_end"), F.max(most).cast("long").alias("peak_open"))


def order_backlog_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """How many unpaid orders are open from hour to hour."""
    valid, _ = split_valid(validate_order_events(read_table(spark, tables, "order_events")))
    return backlog_by_hour(valid)


_VALID = "status IN ('create', 'pay', 'cancel') AND ts_ms > 0"

REFUNDS_SQL = f"""
WITH e AS (SELECT min(seq) AS seq, order_id, status, event_id, ts_ms FROM order_events WHERE {_VALID}
           GROUP BY order_id, status, event_id, ts_ms)
, f AS (SELECT order_id, min((ts_ms, seq)) FILTER (status = 'cancel') AS cancel, min((ts_ms, seq)) FILTER (status = 'pay') AS pay,
             min(ts_ms) FILTER (status = 'create') AS created FROM e GROUP BY order_id)
SELECT seq, order_id, event_id, ts_ms, reason FROM (
  SELECT e.*, CASE WHEN cancel < (ts_ms, seq) THEN 'cancelled' WHEN pay < (ts_ms, seq) THEN 'already_paid'
                   WHEN created IS NULL OR created > ts_ms THEN 'no_create' END AS reason
  FROM e JOIN f USING (order_id) WHERE status = 'pay') WHERE reason IS NOT NULL
"""

BACKLOG_SQL = f"""
WITH v AS (SELECT * FROM order_events WHERE {_VALID}),
o AS (SELECT order_id, min(ts_ms) AS opening FROM v WHERE status = 'create' GROUP BY order_id),
c AS (SELECT o.order_id, opening, min(v.ts_ms) AS closing
      FROM o LEFT JOIN v ON v.order_id = o.order_id AND v.status <> 'create' AND v.ts_ms >= opening GROUP BY 1, 2),
s AS (SELECT opening AS t, 1 AS up, 0 AS down FROM c UNION ALL SELECT closing, 0, 1 FROM c WHERE closing IS NOT NULL),
m AS (SELECT t, sum(up) AS up, sum(down) AS down FROM s GROUP BY t),
l AS (SELECT *, sum(up - down) OVER (ORDER BY t) AS level, t // 3600000 AS hour FROM m)
SELECT make_timestamp(hour * 3600000000) AS window_start, sum(up) AS opened, sum(down) AS closed, arg_max(level, t) AS open_at_end,
       max(greatest(level, CASE WHEN t > hour * 3600000 THEN level - up + down ELSE level END)) AS peak_open
FROM l GROUP BY hour
"""
