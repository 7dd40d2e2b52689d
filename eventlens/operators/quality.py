"""Validation, quarantine and de-duplication of raw event rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify(df: DataFrame, checks: Sequence[tuple[str, Column]],
             reason_col: str = "reason") -> DataFrame:
    """Add ``reason``: the name of the first failed check, NULL when all pass.

    ``checks`` are (reason, is_valid) pairs tried in order; a NULL validity
    counts as a failure.
    """
    reason = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return df.withColumn(reason_col, reason)


def split_valid(df: DataFrame, reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(clean rows without the reason column, rejected rows with it)."""
    return (df.where(F.col(reason_col).isNull()).drop(reason_col),
            df.where(F.col(reason_col).isNotNull()))


def first_copy(df: DataFrame, identity: Sequence[str], order: str) -> DataFrame:
    """Keep, per group of rows equal in ``identity`` (NULL equals NULL), the row
    with the smallest ``order``. The other columns must be functions of the
    identity plus ``order``; a hash aggregate with map-side combine does it."""
    return df.groupBy(*identity).agg(F.min(order).alias(order)).select(df.columns)
