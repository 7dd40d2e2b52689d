"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: each linked node with the least node of its component,
    as ``node`` and ``root``.

    Nodes are pointed at ever smaller neighbours by turns of large-star and
    small-star steps, which never put all links of a node into one group of rows.
    Each turn is stored under the checkpoint folder, so its lineage stays short;
    it ends when a turn changes nothing.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "links")
    links.select("a", "b").where("a <> b").write.parquet(path)
    kept, before = spark.read.parquet(path), None
    while True:
        both = kept.select("a", "b").union(kept.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select("a", "b", "m")
        turn = small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select("b", "m")).distinct()
        path = scratch_path(spark, "links")
        turn.write.parquet(path)
        kept = spark.read.parquet(path)
        state = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return kept.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                kept.select("b", "b").distinct())
        before = state
