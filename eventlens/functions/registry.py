"""Functions callable by name from SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventlens.functions.text import scaled_hash_udf


def register_sql_functions(spark: SparkSession, factor: float = 1.2) -> None:
    """Register ``hash_code(s)``: the scaled 32-bit string hash, vectorised."""
    spark.udf.register("hash_code", scaled_hash_udf(factor))
