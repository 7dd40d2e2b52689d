"""Grouped and running aggregates, top-n and retract changelogs.

The changelog operators emit what an updating aggregate sends downstream:
``(is_add=false, old)`` then ``(is_add=true, new)`` per update. In batch they
are computed from running aggregates in scan order, so every emission is a
function of the rows up to its step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.scan import BUCKET, Running, running_aggregates

# Rank 2 of a one-row group: the smallest 64-bit integer, as a double.
MIN_LONG_AS_DOUBLE = -9223372036854775808.0

# Exact decimal for running sums, so that means do not depend on summation order.
EXACT = "decimal(38,10)"



def top_n(df: DataFrame, keys: Sequence[str], value: str, n: int = 2,
          rank_col: str = "rank") -> DataFrame:
    """The ``n`` largest non-NULL values per key with rank 1..n; ties take
    separate ranks. Spark plans a partial per-partition limit before the
    shuffle, so a hot key ships at most n rows per input partition."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
            .withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def pad_top2(top: DataFrame, keys: Sequence[str], value: str, rank_col: str = "rank",
             pad: float = MIN_LONG_AS_DOUBLE) -> DataFrame:
    """Add a rank-2 row holding ``pad`` for every key that has only rank 1."""
    single = (top.groupBy(*keys).agg(F.max(rank_col).alias("_r"))
              .where(F.col("_r") == 1)
              .select(*keys, F.lit(pad).alias(value), F.lit(2).alias(rank_col)))
    return top.select(*keys, value, rank_col).unionByName(single)


def mean_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   bucket: Column, out: str = "avg_temp") -> DataFrame:
    """Retract changelog of the running mean of ``value`` per key.

    Step k is the k-th non-NULL row in ``order``. Step 1 adds the first mean;
    a later step whose mean differs from the previous one retracts the old
    mean and adds the new one. Sums are exact decimals; values must stay below
    10^16 and a key's rows below 10^11.
    """
    rows = df.where(F.col(value).isNotNull()).withColumn("_v", F.col(value).cast(EXACT))
    scanned = running_aggregates(rows, keys, order, bucket, [
        Running("_k", "count"), Running("_s", "sum", "_v")])
    k = F.col("_k")
    s = F.col("_s")
    prev_s = s - F.col("_v")
    # The mean stays if the new value equals it; this product keeps all ten decimals.
    changed = (k == 1) | (F.col("_v").cast("decimal(26,10)") * (k - 1).cast("decimal(11,0)") != prev_s)
    new_mean = s.cast("double") / k
    old_mean = F.when(k > 1, prev_s.cast("double") / F.greatest(k - 1, F.lit(1)))
    emits = F.array(
        F.struct(F.lit(False).alias("is_add"), old_mean.alias(out), (k > 1).alias("_on")),
        F.struct(F.lit(True).alias("is_add"), new_mean.alias(out), F.lit(True).alias("_on")))
    return (scanned.where(changed)
            .select(*keys, k.cast("long").alias("step"), F.explode(emits).alias("_e"))
            .where(F.col("_e._on"))
            .select(*keys, "step", F.col("_e.is_add").alias("is_add"), F.col(f"_e.{out}").alias(out)))


def running_top2(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 bucket: Column, pad: float = MIN_LONG_AS_DOUBLE) -> DataFrame:
    """Add ``_k`` (step), ``_n`` (steps of the key), ``top1`` and ``top2``:
    the two largest values among rows 1..k in ``order``, ``top2`` = ``pad``
    at step 1.

    Fed values v_1, v_2, ... with running maximum M, the values that are not
    the maximum after step j are c_2..c_j with c_j = min(v_j, M_{j-1}) (a new
    maximum demotes the old one, any other value stays below). So the second
    largest of a prefix is the running maximum of c. Per key the rows are cut
    by ``bucket``: the top two of all earlier buckets come from a small table
    of each bucket's two largest values (limited per partition before the
    shuffle), and one shuffle on (key, bucket) finishes every row. Rows that
    tie in ``order`` must be identical, as exact copies are.
    """
    keys = list(keys)
    v = F.col(value)
    d = df.withColumn(BUCKET, bucket)

    best = Window.partitionBy(*keys, BUCKET).orderBy(v.desc())
    tops = d.select(*keys, BUCKET, value).withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= 2)
    in_order = Window.partitionBy(*keys).orderBy(BUCKET, v.desc())
    earlier_rows = in_order.rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_mb", F.max(v).over(earlier_rows))
    tops = tops.withColumn("_c", F.when(F.col("_mb").isNotNull(), F.least(v, F.col("_mb"))))
    earlier_buckets = Window.partitionBy(*keys).orderBy(BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    carry_top = (tops.select(*keys, BUCKET, F.max(v).over(earlier_buckets).alias("_c1"),
                             F.max("_c").over(earlier_buckets).alias("_c2"))
                 .groupBy(*keys, BUCKET).agg(F.max("_c1").alias("_c1"), F.max("_c2").alias("_c2")))
    by_key = Window.partitionBy(*keys)
    carry_n = (d.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_bn"))
               .select(*keys, BUCKET,
                       F.coalesce(F.sum("_bn").over(by_key.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_before"),
                       F.sum("_bn").over(by_key).alias("_n")))
    carry = carry_n.join(carry_top, on=[*keys, BUCKET], how="left")

    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    out = (d.join(carry, on=[*keys, BUCKET], how="left")
           .withColumn("_k", F.col("_before") + F.row_number().over(local))
           .withColumn("_l1", F.max(v).over(upto))
           .withColumn("_lmb", F.max(v).over(before)))
    out = (out.withColumn("_lc", F.when(F.col("_lmb").isNotNull(), F.least(v, F.col("_lmb"))))
           .withColumn("_l2", F.max("_lc").over(upto)))
    top2 = F.greatest(F.col("_c2"), F.when(F.col("_c1").isNotNull(), F.least(F.col("_c1"), F.col("_l1"))),
                      F.col("_l2"))
    return (out.withColumn("top1", F.greatest(F.col("_c1"), F.col("_l1")))
            .withColumn("top2", F.coalesce(top2, F.lit(pad)))
            .drop(BUCKET, "_before", "_c1", "_c2", "_l1", "_lmb", "_lc", "_l2"))


def top2_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   bucket: Column, pad: float = MIN_LONG_AS_DOUBLE) -> DataFrame:
    """Retract changelog of the top two per key: step 1 adds its pair; every
    later step retracts the previous pair and adds the new one."""
    rows = df.where(F.col(value).isNotNull())
    t = running_top2(rows, keys, order, value, bucket, pad)
    k = F.col("_k")

    def emit(step, is_add, rank, on):
        return F.struct(step.cast("long").alias("step"), F.lit(is_add).alias("is_add"),
                        F.lit(rank).alias("rank"),
                        (F.col("top1") if rank == 1 else F.col("top2")).alias(value),
                        on.alias("_on"))

    more = k < F.col("_n")
    emits = F.array(emit(k, True, 1, F.lit(True)), emit(k, True, 2, F.lit(True)),
                    emit(k + 1, False, 1, more), emit(k + 1, False, 2, more))
    return (t.select(*keys, F.explode(emits).alias("_e"))
            .where(F.col("_e._on"))
            .select(*keys, "_e.step", "_e.is_add", "_e.rank", F.col(f"_e.{value}").alias(value)))
