"""Enrichment joins: dimension lookups, as-of (temporal) joins, interval and
window joins.

The lookup joins differ in which dimension version a fact sees and in what a
miss gives: an empty string, NULL, or no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.functions.time import window_start_ms

HOUR_MS = 3_600_000


def dimension_join(facts: DataFrame, dim: DataFrame, key: str, values: Sequence[str],
                   default: Column | None = None, how: str = "left") -> DataFrame:
    """Enrich ``facts`` with ``values`` of ``dim`` on ``key``.

    Spark picks the join from the sizes it measures. With ``default``, a miss, a
    NULL key and a NULL stored value all give ``default``.
    """
    d = dim.select(F.col(key).alias("_dim_key"), *values)
    out = facts.join(d, facts[key] == d["_dim_key"], how).drop("_dim_key")
    if default is not None:
        for v in values:
            out = out.withColumn(v, F.coalesce(F.col(v), default))
    return out


def asof_join(facts: DataFrame, versions: DataFrame, key: str, fact_time: str,
              version_time: str, version_tiebreak: str, payload: Sequence[str],
              how: str = "inner", bucket_size: int = HOUR_MS,
              default: Column | None = None) -> DataFrame:
    """Join each fact to the newest version of its key with
    ``version_time <= fact_time`` (greatest ``version_tiebreak`` among equal
    times). The version's payload is taken whole, NULL attributes included.

    ``how='inner'`` drops facts without a version (and facts with a NULL key);
    ``how='left'`` keeps them with NULL payload, or ``default`` which then also
    replaces NULL payload values.

    Plan: facts and versions are tagged and unioned, cut by (key, time
    bucket), and a window per (key, bucket) carries the last version forward.
    The newest version from earlier buckets comes from a small table of the
    last version per (key, bucket), scanned per key. A busy key is thus split
    into one task per bucket, and no side is broadcast.
    """
    fact_cols = facts.columns
    pl = F.struct(*[F.col(c) for c in payload]).alias("_pl")
    v = (versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
         .select(F.col(key).alias("_k"), F.col(version_time).alias("_t"),
                 F.col(version_tiebreak).alias("_tb"), pl))
    keyed = facts.where(F.col(key).isNotNull())
    f = keyed.select(F.col(key).alias("_k"), F.col(fact_time).alias("_t"),
                     F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"))
    bucket = F.floor(F.col("_t") / F.lit(bucket_size)).cast("long")
    v = v.withColumn("_b", bucket)
    f = f.withColumn("_b", bucket)

    # Newest version of each earlier bucket, carried to every fact bucket.
    last_per_bucket = v.groupBy("_k", "_b").agg(
        F.max_by("_pl", F.struct("_t", "_tb")).alias("_pl"))
    fact_buckets = f.select("_k", "_b").distinct()
    marks = (last_per_bucket.select("_k", "_b", F.lit(1).alias("_side"), "_pl")
             .unionByName(fact_buckets.select("_k", "_b", F.lit(0).alias("_side"),
                                              F.lit(None).cast(v.schema["_pl"].dataType).alias("_pl"))))
    # Within a bucket the fact mark sorts before the bucket's own versions.
    w_carry = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carry = (marks.withColumn("_carry", F.last("_pl", ignorenulls=True).over(w_carry))
             .where(F.col("_side") == 0).select("_k", "_b", "_carry"))

    # Versions before facts at equal time; equal-time versions by tie-break.
    rows = (v.select("_k", "_b", "_t", F.lit(0).alias("_side"), "_tb", "_pl",
                     F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"))
            .unionByName(f.select("_k", "_b", "_t", F.lit(1).alias("_side"),
                                  F.lit(None).cast(v.schema["_tb"].dataType).alias("_tb"),
                                  F.lit(None).cast(v.schema["_pl"].dataType).alias("_pl"), "_fact")))
    w_local = Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_tb") \
        .rowsBetween(Window.unboundedPreceding, 0)
    matched = (rows.withColumn("_match", F.last("_pl", ignorenulls=True).over(w_local))
               .where(F.col("_side") == 1)
               .join(carry, on=["_k", "_b"], how="left")
               .withColumn("_match", F.coalesce(F.col("_match"), F.col("_carry"))))
    if how == "inner":
        matched = matched.where(F.col("_match").isNotNull())
    out = matched.select("_fact.*", *[F.col("_match").getField(c).alias(c) for c in payload])
    if how == "left":
        unkeyed = facts.where(F.col(key).isNull()).select(
            *fact_cols, *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in payload])
        out = out.unionByName(unkeyed)
        if default is not None:
            for c in payload:
                out = out.withColumn(c, F.coalesce(F.col(c), default))
    return out


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str,
                  right_time: str, lower: str, upper: str) -> DataFrame:
    """Inner equi-join on ``key`` with
    ``left_time + lower <= right_time <= left_time + upper`` (interval strings
    such as '0 seconds' and '1 hour'; both ends inclusive). The range
    condition is evaluated inside the sort-merge join."""
    cond = ((left[key] == right[key])
            & (right[right_time] >= left[left_time] + F.expr(f"INTERVAL {lower}"))
            & (right[right_time] <= left[left_time] + F.expr(f"INTERVAL {upper}")))
    return left.join(right, cond, "inner").drop(right[key])


def window_join(left: DataFrame, right: DataFrame, key: str, left_time: str,
                right_time: str, size_ms: int) -> DataFrame:
    """Every left-right pair with equal ``key`` whose times fall in the same
    epoch-aligned tumbling window; adds ``window_start_ms``."""
    lw = left.withColumn("window_start_ms", window_start_ms(F.unix_millis(F.col(left_time)), size_ms))
    rw = right.withColumn("window_start_ms", window_start_ms(F.unix_millis(F.col(right_time)), size_ms))
    return lw.join(rw, on=[key, "window_start_ms"], how="inner")
