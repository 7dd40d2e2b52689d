"""Tokenising, routing and labelling of text, all as built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, utf16_length


def tokenize(df: DataFrame, text_col: str, sep_regex: str, keep: Sequence[str],
             token: str = "token", position: str = "position") -> DataFrame:
    """One row per token with its 1-based position; JVM split semantics
    (trailing empty tokens dropped, an empty text gives one empty token)."""
    return (df.select(*keep, F.posexplode(split_fields(text_col, sep_regex)).alias("_p", token))
            .withColumn(position, (F.col("_p") + 1).cast("int")).drop("_p")
            .select(*keep, position, token))


def route_by_length(df: DataFrame, token: str, small_max: int = 3, mid_max: int = 6,
                    length: str = "length", route: str = "route") -> DataFrame:
    """Add UTF-16 ``length`` and the first matching route: small, mid or big."""
    n = utf16_length(token)
    return (df.withColumn(length, n)
            .withColumn(route, F.when(F.col(length) <= small_max, "small")
                        .when(F.col(length) <= mid_max, "mid").otherwise("big")))


def label_by_length(spark: SparkSession, df: DataFrame, token: str, labels: Sequence[str],
                    six_label: str, other_label: str, out: str = "label") -> DataFrame:
    """Label tokens by UTF-16 length: lengths 1..len(labels) take the list
    entry, length len(labels)+1 ``six_label``, any other length ``other_label``.

    The list is a small fixed table, shipped to every task by a broadcast join.
    """
    table = spark.createDataFrame([(i + 1, v) for i, v in enumerate(labels)],
                                  "_len int, _label string")
    d = df.withColumn("_len", utf16_length(token))
    joined = d.join(F.broadcast(table), on="_len", how="left")
    label = (F.when(F.col("_label").isNotNull(), F.col("_label"))
              .when(F.col("_len") == len(labels) + 1, F.lit(six_label))
              .otherwise(F.lit(other_label)))
    return joined.withColumn(out, label).drop("_len", "_label")
