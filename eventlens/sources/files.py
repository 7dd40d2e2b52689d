"""File and topic readers: text lines, typed delimited files, line streams,
topic messages, and a seeded event generator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``: column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",",
                   skip_first_line: bool = False) -> DataFrame:
    """A typed table from delimited text with an explicit schema; the first
    line is skipped when asked (as a header, whatever it holds)."""
    return (spark.read.schema(schema).option("sep", sep).option("header", str(skip_first_line).lower())
            .option("mode", "PERMISSIVE").csv(path))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded newline-delimited text: every file landing in ``folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).withColumnRenamed("value", "line")


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = "latest",
               stream: bool = True) -> DataFrame:
    """Messages of a topic through Spark's Kafka connector: value as text,
    offset, partition and broker timestamp. Needs the connector on the
    classpath."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic).option("startingOffsets", starting).load())
    return df.select(F.col("value").cast("string").alias("value"), "topic", "partition",
                     F.col("offset").alias("msg_offset"), F.col("timestamp").alias("kafka_ts"))


def csv_messages(messages: DataFrame, schema: str, value: str = "value", sep: str = ",") -> DataFrame:
    """Typed columns from CSV text messages (a malformed message gives NULLs)."""
    return messages.select("*", F.from_csv(F.col(value), schema, {"sep": sep}).alias("_row")).select(
        *[c for c in messages.columns], "_row.*")


def generated_events(spark: SparkSession, rows: int, keys: int = 20, max_jitter_ms: int = 10_000,
                     start_ms: int = 0, step_ms: int = 1, seed: int = 42,
                     partitions: int | None = None) -> DataFrame:
    """Distributed, seeded generator: row n has key ``k<h % keys>`` and time
    ``start + n*step`` plus a forward jitter below ``max_jitter_ms``, both
    from a hash of (seed, n), so every run and partitioning gives the same rows."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    h: Column = F.abs(F.xxhash64(F.lit(seed), F.col("id")))
    return ids.select(
        F.col("id").alias("seq"),
        F.concat(F.lit("k"), F.pmod(h, F.lit(keys)).cast("string")).alias("key"),
        (F.lit(start_ms) + F.col("id") * step_ms + F.pmod(F.shiftright(h, 16), F.lit(max(max_jitter_ms, 1))))
        .alias("ts_ms"),
        F.lit(1).cast("long").alias("one"))
