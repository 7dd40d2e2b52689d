"""Publishing rows as topic messages, one text value per row.

With Spark's Kafka connector on the classpath the rows go to a Kafka topic;
``publish_to_folder`` writes the same messages as text files, one per line,
for a landing folder that another stream reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_available(spark: SparkSession) -> bool:
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def publish(df: DataFrame, value: str, bootstrap_servers: str, topic: str, key: str | None = None) -> None:
    """Write every row as one message (value as text; optional key)."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    (df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def publish_to_folder(df: DataFrame, value: str, folder: str) -> None:
    """Write every row's value as one line of text under ``folder``."""
    df.select(F.col(value).cast("string").alias("value")).write.mode("append").text(folder)
