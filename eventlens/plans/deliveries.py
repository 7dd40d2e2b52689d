"""Jobs that deliver their output and return what they stored.

Each writes to a fresh folder under the checkpoint root and reads it back, so the
rows that a caller sees are the ones that were delivered. Text files hold no source position; for them
the rows are stored as a table first and the files are written from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import activity, drinks, orders, profiles, text_feeds, trades
from eventlens.session import scratch_path
from eventlens.sinks.files import write_delimited, write_text
from eventlens.sinks.topic import publish_to_folder


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def order_pay_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Successes and timeouts as two outputs, read together."""
    out = scratch_path(spark, "pay-outcomes")
    orders.write_pay_outcomes(spark, tables, out)
    return spark.read.parquet(os.path.join(out, "success"), os.path.join(out, "timeout"))


def order_events_validation(spark: SparkSession, tables: str) -> DataFrame:
    """A clean table and a quarantine; returns the quarantine."""
    out = scratch_path(spark, "order-validation")
    orders.write_validated_order_events(spark, tables, out)
    return spark.read.parquet(os.path.join(out, "quarantine")).select("seq", "order_id", "status", "ts_ms", "reason")


def order_events_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The table of events without redelivered copies."""
    out = scratch_path(spark, "order-dedup")
    orders.write_deduplicated_order_events(spark, tables, out)
    return spark.read.parquet(out)


def activity_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantine table of the activity feed."""
    return _stored(activity.activity_line_quarantine(spark, tables), scratch_path(spark, "activity-quarantine"))


def token_length_routes(spark: SparkSession, tables: str) -> DataFrame:
    """One output for each route beside the main one; returns the routes."""
    out = scratch_path(spark, "token-routes")
    text_feeds.write_token_routes(spark, tables, out)
    return spark.read.parquet(os.path.join(out, "routes")).select("msg_offset", "position", "token", "length", "route")


def drink_china_text(spark: SparkSession, tables: str) -> DataFrame:
    """The country's lines, unchanged, in a text folder."""
    out = scratch_path(spark, "drink-text")
    rows = _stored(drinks.drink_china_text(spark, tables), os.path.join(out, "rows"))
    write_text(rows, "line", os.path.join(out, "text"))
    return rows


def drink_china_pipe_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The country's rows as pipe-delimited lines, and lines with too few fields in a quarantine."""
    out = scratch_path(spark, "drink-csv")
    rows = _stored(drinks.drink_china_pipe_csv(spark, tables), os.path.join(out, "rows"))
    write_delimited(rows.select("country", "drink", "timestamp"), os.path.join(out, "china"), sep="|")
    drinks.drink_quarantine(spark, tables).write.parquet(os.path.join(out, "quarantine"))
    return rows


def window_report_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """The activity report as messages in a landing folder; returns the messages as a reader of it gets them."""
    out = scratch_path(spark, "report-messages")
    publish_to_folder(activity.window_report_to_topic(spark, tables), "value", out)
    return spark.read.text(out)


def trade_binlog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The typed change list; messages that are no JSON objects go to a quarantine."""
    out = scratch_path(spark, "trade-changes")
    trades.change_quarantine(spark, tables).write.parquet(os.path.join(out, "quarantine"))
    return _stored(trades.trade_binlog_changes(spark, tables), os.path.join(out, "changes"))


def profile_conformed(spark: SparkSession, tables: str) -> DataFrame:
    """The typed profile records; malformed ones go to a quarantine."""
    out = scratch_path(spark, "profiles")
    profiles.profile_quarantine(spark, tables).write.parquet(os.path.join(out, "quarantine"))
    return _stored(profiles.profile_conformed(spark, tables), os.path.join(out, "records"))
