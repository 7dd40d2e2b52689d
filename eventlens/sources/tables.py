"""Table loading by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas of the shop's raw tables, so that stream readers need no
# inference and batch readers fail fast on drift.
TABLE_SCHEMAS = {
    "order_events": "seq BIGINT, order_id BIGINT, status STRING, event_id BIGINT, ts_ms BIGINT",
    "sensor_readings": "sensor_id STRING, ts_s BIGINT, temp DOUBLE",
    "activity_lines": "msg_offset BIGINT, line STRING",
    "cities": "city_id BIGINT, city_name STRING",
    "city_versions": "seq BIGINT, city_id BIGINT, city_name STRING, ts_ms BIGINT, recv_ms BIGINT",
    "user_visits": "visit_id BIGINT, user_name STRING, city_id BIGINT, ts_ms BIGINT, recv_ms BIGINT",
    "shop_orders": "order_no STRING, product STRING, order_time TIMESTAMP",
    "order_payments": "order_no STRING, pay_type STRING, pay_time TIMESTAMP",
    "trade_binlog": "msg_offset BIGINT, kafka_ts TIMESTAMP, value STRING",
    "profile_messages": "msg_offset BIGINT, record STRING, kafka_ts TIMESTAMP",
    "text_lines": "msg_offset BIGINT, source STRING, line STRING, ingest_ts TIMESTAMP",
    "drink_lines": "line_no BIGINT, line STRING",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<base_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the same table. Where it is a folder, files added to it
    later arrive as new rows."""
    path = table_path(base_dir, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    is_folder = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
