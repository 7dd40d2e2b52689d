"""Order and payment jobs over ``shop_orders`` and ``order_payments``:
interval, window and plain joins, the merged activity stream and delay stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import ms_to_timestamp
from eventlens.operators.joins import interval_join, window_join
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.common import schema_of
from eventlens.streaming.merge import KeyedMergeStream

JOIN_COLUMNS = ["order_no", "product", "order_time", "pay_type", "pay_time"]
WINDOW_MS = 2_000


def _orders(spark, tables):
    return read_table(spark, tables, "shop_orders")


def _payments(spark, tables):
    return read_table(spark, tables, "order_payments")


def order_payment_interval_join(spark: SparkSession, tables: str) -> DataFrame:
    """Orders with payments made from the order time to one hour later, inclusive."""
    out = interval_join(_orders(spark, tables), _payments(spark, tables), "order_no",
                        "order_time", "pay_time", "0 seconds", "1 hour")
    return out.select(JOIN_COLUMNS)


def payment_delay_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean and maximum payment delay (s) per payment type."""
    j = order_payment_interval_join(spark, tables)
    delay = (F.unix_micros("pay_time") - F.unix_micros("order_time")) / F.lit(1_000_000.0)
    return j.groupBy("pay_type").agg(F.count(F.lit(1)).alias("payments"),
                                     F.avg(delay).alias("avg_delay_s"), F.max(delay).alias("max_delay_s"))


def order_payment_window_join(spark: SparkSession, tables: str) -> DataFrame:
    """Order-payment pairs of one order in the same 2 s tumbling window."""
    out = window_join(_orders(spark, tables), _payments(spark, tables), "order_no",
                      "order_time", "pay_time", WINDOW_MS)
    return out.select("order_no", ms_to_timestamp("window_start_ms").alias("window_start"),
                      "product", "pay_type")


def order_payment_equi_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every matching order-payment pair, whatever the times."""
    return _orders(spark, tables).join(_payments(spark, tables), "order_no", "inner").select(JOIN_COLUMNS)


def order_activity_union(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and payments mapped to one shape and merged, duplicates kept."""
    o = _orders(spark, tables).select("order_no", F.lit("order").alias("kind"),
                                      F.col("order_time").alias("at"), F.col("product").alias("detail"))
    p = _payments(spark, tables).select("order_no", F.lit("payment").alias("kind"),
                                        F.col("pay_time").alias("at"), F.col("pay_type").alias("detail"))
    return o.unionByName(p)


# DuckDB statements stating the same results, used by the tests.
INTERVAL_JOIN_SQL = """
SELECT o.order_no, o.product, o.order_time, p.pay_type, p.pay_time
FROM shop_orders o JOIN order_payments p
  ON o.order_no = p.order_no AND p.pay_time >= o.order_time AND p.pay_time <= o.order_time + INTERVAL 1 HOUR
"""

DELAY_BY_TYPE_SQL = f"""
SELECT pay_type, count(*) AS payments,
       avg((epoch_us(pay_time) - epoch_us(order_time)) / 1e6) AS avg_delay_s,
       max((epoch_us(pay_time) - epoch_us(order_time)) / 1e6) AS max_delay_s
FROM ({INTERVAL_JOIN_SQL}) GROUP BY pay_type
"""

WINDOW_JOIN_SQL = """
SELECT o.order_no, epoch_ms(epoch_ms(o.order_time) - epoch_ms(o.order_time) % 2000) AS window_start,
       o.product, p.pay_type
FROM shop_orders o JOIN order_payments p
  ON o.order_no = p.order_no
 AND epoch_ms(o.order_time) // 2000 = epoch_ms(p.pay_time) // 2000
"""

EQUI_JOIN_SQL = """
SELECT o.order_no, o.product, o.order_time, p.pay_type, p.pay_time
FROM shop_orders o JOIN order_payments p ON o.order_no = p.order_no
"""

ACTIVITY_UNION_SQL = """
SELECT order_no, 'order' AS kind, order_time AS at, product AS detail FROM shop_orders
UNION ALL
SELECT order_no, 'payment', pay_time, pay_type FROM order_payments
"""


DAY_COUNTS = schema_of("order_no string, day date, orders bigint, payments bigint")


def day_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_no", "day").agg(F.sum("orders").alias("orders"), F.sum("payments").alias("payments"))


def reconciliation_job(spark: SparkSession, root: str) -> KeyedMergeStream:
    """Counts the rows of both streams by order number and day before they meet, so repeated rows never multiply."""
    return KeyedMergeStream(spark, root, DAY_COUNTS, ["order_no", "day"], day_counts,
                            lambda known, new: day_counts(known.unionByName(new)))


def both_sides(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and payments as rows (order_no, day, orders, payments) that count one of the two."""
    def side(rows: DataFrame, time: str, order: int) -> DataFrame:
        return rows.select("order_no", F.to_date(time).alias("day"), F.lit(order).cast("long").alias("orders"),
                           F.lit(1 - order).cast("long").alias("payments"))

    return side(orders, "order_time", 1).unionByName(side(payments, "pay_time", 0))


def with_status(counts: DataFrame) -> DataFrame:
    status = (F.when(F.col("payments") == 0, "unpaid").when(F.col("orders") == 0, "no_order").otherwise("matched"))
    return counts.select("order_no", "day", "orders", "payments", status.alias("status"))


def order_payment_daily_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Orders and payments of each order number and day, and what has no partner."""
    root = scratch_path(spark, "reconciliation")
    rows = both_sides(stream_table(spark, tables, "shop_orders"), stream_table(spark, tables, "order_payments"))
    return with_status(reconciliation_job(spark, root).run(rows, f"{root}/checkpoint"))


RECONCILIATION_SQL = """
SELECT order_no, day, sum(o) AS orders, sum(p) AS payments,
       CASE WHEN sum(p) = 0 THEN 'unpaid' WHEN sum(o) = 0 THEN 'no_order' ELSE 'matched' END AS status
FROM (SELECT order_no, CAST(order_time AS DATE) AS day, 1 AS o, 0 AS p FROM shop_orders
      UNION ALL SELECT order_no, CAST(pay_time AS DATE), 0, 1 FROM order_payments) GROUP BY 1, 2
"""
