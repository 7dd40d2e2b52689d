"""Sequence detection: a start event immediately followed by an end event.

Per key, rows are ordered by (time, tie-break). A start row whose next row is
the end event before the deadline succeeds; a start row with no next row, or
whose next row comes at or after the deadline, times out; any other next row
before the deadline ends the attempt silently. This is strict contiguity with
a ``within`` bound, and the timeout branch is the unpaid-order alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_outcomes(events: DataFrame, key: str, time_ms: str, tiebreak: str,
                      kind: str, start: str, end: str, within_ms: int) -> DataFrame:
    """One row per start row with an outcome.

    Keeps the input columns of the start row and adds ``outcome`` ('success'
    or 'timeout') and ``next_time_ms`` (time of the row that followed, NULL
    when none). Kinds match exactly; NULL or other kinds match nothing. A key
    stands for one process, such as an order, and so has few rows.
    """
    order = Window.partitionBy(key).orderBy(time_ms, tiebreak)
    with_next = events.withColumn("_nx", F.lead(F.struct(kind, time_ms)).over(order))
    deadline = F.col(time_ms) + F.lit(within_ms)
    nxt_time = F.col("_nx").getField(time_ms)
    nxt_kind = F.col("_nx").getField(kind)
    outcome = (F.when(F.col("_nx").isNull() | (nxt_time >= deadline), F.lit("timeout"))
                .when(F.coalesce(nxt_kind == F.lit(end), F.lit(False)), F.lit("success")))
    return (with_next.where(F.col(kind) == F.lit(start))
            .withColumn("outcome", outcome)
            .where(F.col("outcome").isNotNull())
            .withColumn("next_time_ms", nxt_time)
            .drop("_nx"))


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The match output and the timeout side output as two DataFrames."""
    return (outcomes.where(F.col("outcome") == "success"),
            outcomes.where(F.col("outcome") == "timeout"))
