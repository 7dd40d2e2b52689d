"""Applying change feeds and partial updates to keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_state(changes: DataFrame, key: str, version: str, kind: str, delete_kinds: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Current table from a change feed: per key the change with the greatest
    ``version`` wins; a winning delete removes the key. Replays carry an equal
    version and equal content, so they change nothing. One hash aggregate
    with map-side combine."""
    row = F.struct(F.col(kind).alias("_kind"), *[F.col(c) for c in columns])
    win = (changes.groupBy(key).agg(F.max_by(row, F.col(version)).alias("_w"),
                                    F.max(version).alias("_v")))
    return (win.where(~F.col("_w._kind").isin(*delete_kinds))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in columns if c != key], "_v"))


def partial_upsert(updates: DataFrame, key: str, order: str, columns: Sequence[str],
                   valid: dict[str, object] | None = None) -> DataFrame:
    """Final table after applying ``updates`` in ``order``: each column keeps
    its last value that was set (non-NULL, or passing ``valid[column]``), and
    ``last_<order>`` is the order of the last applied update."""
    valid = valid or {}
    aggs = []
    for c in columns:
        ok = valid.get(c, F.col(c).isNotNull())
        aggs.append(F.max_by(F.col(c), F.when(ok, F.col(order))).alias(c))
    return updates.groupBy(key).agg(*aggs, F.max(order).alias(f"last_{order}"))


def distinct_changes(changes: DataFrame, key: str, version: str, arrival: str) -> DataFrame:
    """One row for each (key, version): of replays the one that arrived first."""
    columns = [c for c in changes.columns if c not in (key, version)]
    first = changes.groupBy(key, version).agg(F.min_by(F.struct(*columns), arrival).alias("_row"))
    return first.select(key, version, *[F.col(f"_row.{c}").alias(c) for c in columns])


def validity_spans(changes: DataFrame, key: str, version: str, time: str) -> DataFrame:
    """Adds ``valid_from``, ``valid_to`` and ``is_current`` to distinct changes. A state holds until the
    next change of its key; the last one has no ``valid_to``. A key stands for one record and has few changes."""
    following = F.lead(F.struct(F.col(time).alias("t"))).over(Window.partitionBy(key).orderBy(version))
    return changes.withColumns({"valid_from": F.col(time), "_next": following}).withColumns(
        {"valid_to": F.col("_next.t"), "is_current": F.col("_next").isNull()}).drop("_next")
