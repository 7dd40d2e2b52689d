"""Ordered scans that stay parallel when one key holds a large share of rows.

A window ``PARTITION BY key ORDER BY t`` puts every row of a key in one task.
These helpers add a bucket column that grows with the order (a time or offset
range) and work in two levels:

1. the rows of each (key, bucket) are summarised by a partial aggregate;
2. a window over the small summary table, one row per (key, bucket), carries
   each bucket's preceding totals forward;
3. the carry is joined back on (key, bucket) and a window partitioned by
   (key, bucket) finishes the scan. The join and that window share one
   hash exchange on (key, bucket).

A hot key is split into as many tasks as it has buckets. Key columns must be
non-NULL; callers route NULL keys around the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET = "_bucket"

# Rows that one task groups or scans at a time. A task then needs the same memory however long the table is.
ROWS_PER_TASK = 500_000

# Upper bound on the number of buckets of an unkeyed scan. The carry table of
# such a scan has at most this many rows, so broadcasting it is safe.
MAX_GLOBAL_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is sum, count, max, min, last or next.

    ``last`` is the last non-NULL value in scan order; ``next`` is the value
    of the following row of the key (NULL for its last row). ``current`` overrides
    the call's ``include_current`` for this column. With ``whole_key`` the
    aggregate covers every row of the key instead of a prefix.
    """

    name: str
    kind: str
    value: Column | str | None = None
    current: bool | None = None
    whole_key: bool = False

    def col(self) -> Column:
        if self.value is None:
            return F.lit(1)
        return F.col(self.value) if isinstance(self.value, str) else self.value


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _bucket_summary(spec: Running, order: Sequence[str]) -> Column:
    v = spec.col()
    if spec.kind == "sum":
        return F.sum(v)
    if spec.kind == "count":
        return F.count(v)
    if spec.kind == "max":
        return F.max(v)
    if spec.kind == "min":
        return F.min(v)
    if spec.kind == "last":
        return F.max_by(v, F.when(v.isNotNull(), _order_struct(order)))
    if spec.kind == "next":
        return F.min_by(v, _order_struct(order))
    raise ValueError(f"unknown running aggregate {spec.kind}")


def _carry(kind: str, c: Column, w, following=None) -> Column:
    if kind == "next":
        return F.lead(c).over(following)
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _in_bucket(spec: Running, w) -> Column:
    v = spec.col()
    if spec.kind == "next":
        return F.lead(v).over(w)
    if spec.kind == "sum":
        return F.sum(v).over(w)
    if spec.kind == "count":
        return F.count(v).over(w)
    if spec.kind == "max":
        return F.max(v).over(w)
    if spec.kind == "min":
        return F.min(v).over(w)
    return F.last(v, ignorenulls=True).over(w)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("next", "last"):
        return F.coalesce(local, carry)
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    return F.coalesce(local, carry)


def tasks_for(df: DataFrame) -> int:
    """Into how many tasks to deal the rows of ``df``; counts them, which costs little for a plain table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def offset_span(df: DataFrame, order_col: str) -> tuple[int | None, int | None]:
    """(min, max) of one column: a scan of that column alone."""
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    return row["lo"], row["hi"]


def global_bucket_width(df: DataFrame, order_col: str,
                        max_buckets: int = MAX_GLOBAL_BUCKETS,
                        min_width: int = 1024,
                        span: tuple[int | None, int | None] | None = None) -> tuple[int, int]:
    """(origin, width) so that ``(order_col - origin) div width`` has at most
    ``max_buckets`` values. ``span`` is the (min, max) of the column when
    known, for instance from the raw table before parsing; otherwise one
    small aggregate over ``order_col`` finds it."""
    lo, hi = span if span is not None else offset_span(df, order_col)
    if lo is None:
        return 0, min_width
    span = int(hi) - int(lo) + 1
    width = max(min_width, -(-span // max_buckets))
    return int(lo), width


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       bucket: Column, specs: Sequence[Running],
                       include_current: bool = True,
                       broadcast_carry: bool = False, tasks: int | None = None) -> DataFrame:
    """Add one column per ``Running`` spec, computed in scan order per key.

    ``bucket`` must not decrease along ``order`` within a key. With
    ``include_current`` the current row is part of its own aggregate; without
    it the aggregate covers strictly earlier rows (NULL or 0 for the first).
    ``broadcast_carry`` may be set only when the number of (key, bucket) pairs
    has a known small bound, as for an unkeyed scan with a capped bucket count.
    ``tasks`` is how many tasks share the buckets, by default as many as other shuffles have.
    """
    keys = list(keys)
    order = list(order)
    d = df.withColumn(BUCKET, bucket)
    if tasks:
        d = d.repartition(tasks, *keys, BUCKET)
    summary = d.groupBy(*keys, BUCKET).agg(
        *[_bucket_summary(s, order).alias(f"_sum_{s.name}") for s in specs])
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = by_key.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = by_key.orderBy(BUCKET)
    carry = summary.select(
        *keys, BUCKET,
        *[_carry(s.kind, F.col(f"_sum_{s.name}"), whole if s.whole_key else before, following)
          .alias(f"_carry_{s.name}") for s in specs])
    if broadcast_carry:
        carry = F.broadcast(carry)
    joined = d.join(carry, on=[*keys, BUCKET], how="left")
    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    out = joined
    for s in specs:
        if s.whole_key:
            out = out.withColumn(s.name, F.col(f"_carry_{s.name}"))
            continue
        current = include_current if s.current is None else s.current
        frame = local if s.kind == "next" else local.rowsBetween(Window.unboundedPreceding, 0 if current else -1)
        out = out.withColumn(s.name, _combine(s.kind, F.col(f"_carry_{s.name}"),
                                              _in_bucket(s, frame)))
    return out.drop(BUCKET, *[f"_carry_{s.name}" for s in specs])


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             bucket: Column, fields: Sequence[str], out: str = "next") -> DataFrame:
    """Add struct column ``out`` holding ``fields`` of the following row in
    ``order`` within the same key, NULL for the last row of a key."""
    row = F.struct(*[F.col(f) for f in fields])
    return running_aggregates(df, keys, order, bucket, [Running(out, "next", row)])


def global_running(df: DataFrame, order_col: str, specs: Sequence[Running],
                   include_current: bool = True,
                   max_buckets: int = MAX_GLOBAL_BUCKETS,
                   span: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Running aggregates over all rows in ``order_col`` order (unique offsets).

    Offsets are cut into at most ``max_buckets`` ranges, so the carry table is
    bounded and is broadcast; each range is scanned by its own task.
    """
    origin, width = global_bucket_width(df, order_col, max_buckets, span=span)
    bucket = F.floor((F.col(order_col) - F.lit(origin)) / F.lit(width)).cast("long")
    return running_aggregates(df, [], [order_col], bucket, specs,
                              include_current=include_current, broadcast_carry=True)
