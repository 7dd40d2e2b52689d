"""Keyed state on streams with ``transformWithStateInPandas``.

State lives in the RocksDB state store and is checkpointed with the query,
so counts and dimension values survive a restart exactly once. Within a
micro-batch a key's rows arrive unordered; each processor sorts them by the
arrival columns before applying them. Column names given to a processor must
not start with an underscore: such names do not survive the hand-over to
pandas.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.session import ship_package
from eventlens.streaming.common import use_rocksdb_state


class RunningCount(StatefulProcessor):
    """The n-th row of a key, in ``order``, gets ``out`` = n. One LONG per key."""

    def __init__(self, order: Sequence[str], columns: Sequence[str], out: str):
        self.order = list(order)
        self.columns = list(columns)
        self.out = out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        base = self.count.get()[0] if self.count.exists() else 0
        pdf[self.out] = base + pd.RangeIndex(1, len(pdf) + 1)
        self.count.update((int(base + len(pdf)),))
        yield pdf[self.columns + [self.out]]

    def close(self) -> None:
        pass


def running_count_stream(stream: DataFrame, key: str, order: Sequence[str], out: str = "n") -> DataFrame:
    """Streaming form of a per-key running count, one output row per input row."""
    use_rocksdb_state(stream.sparkSession)
    ship_package(stream.sparkSession)
    columns = stream.columns
    schema = T.StructType(stream.schema.fields + [T.StructField(out, T.LongType(), False)])
    return stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningCount(order, columns, out), outputStructType=schema,
        outputMode="Append", timeMode="None")


class LatestValueLookup(StatefulProcessor):
    """Dimension updates and facts of one key, merged in arrival order.

    Update rows (``is_dimension_update`` true) replace the key's value; fact rows are
    emitted with the value at that point. Without a value a fact gets
    ``default`` or, when ``drop_missing``, is dropped.
    """

    def __init__(self, order: Sequence[str], fact_columns: Sequence[str], value: str,
                 value_type: str, default=None, drop_missing: bool = False):
        self.order = list(order)
        self.fact_columns = list(fact_columns)
        self.value = value
        self.value_type = value_type
        self.default = default
        self.drop_missing = drop_missing

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("latest", f"v {self.value_type}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        # Updates before facts of the same arrival position.
        pdf["_fact_after"] = (~pdf["is_dimension_update"].astype(bool)).astype(int)
        pdf = pdf.sort_values(self.order + ["_fact_after"], kind="stable")
        has = self.state.exists()
        current = self.state.get()[0] if has else None
        out_values, keep = [], []
        for is_update, v in zip(pdf["is_dimension_update"].tolist(), pdf[self.value].tolist()):
            if is_update:
                has, current = True, (None if pd.isna(v) else v)
                keep.append(False)
                out_values.append(None)
                continue
            if not has:
                keep.append(not self.drop_missing)
                out_values.append(self.default)
            else:
                keep.append(True)
                out_values.append(self.default if current is None and self.default is not None else current)
        if has:
            self.state.update((current,))
        res = pdf.assign(**{self.value: out_values})[keep]
        yield res[self.fact_columns + [self.value]]

    def close(self) -> None:
        pass


def latest_value_stream(facts: DataFrame, updates: DataFrame, key: str, order: Sequence[str],
                        value: str, default=None, drop_missing: bool = False) -> DataFrame:
    """Enrich a fact stream from a dimension update stream by arrival order.

    ``updates`` has ``key``, the ``order`` columns and ``value``; ``facts``
    has ``key`` and the ``order`` columns. Facts with a NULL key get
    ``default`` (or are dropped with ``drop_missing``) without touching state.
    """
    use_rocksdb_state(facts.sparkSession)
    ship_package(facts.sparkSession)
    fact_cols = facts.columns
    vtype = updates.schema[value].dataType
    extra = [c for c in order if c not in fact_cols]
    tagged_f = facts.select(*fact_cols, *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in extra],
                            F.lit(None).cast(vtype).alias(value), F.lit(False).alias("is_dimension_update"))
    tagged_u = updates.select(*[F.col(c) if c in updates.columns else F.lit(None).cast(facts.schema[c].dataType).alias(c)
                                for c in fact_cols], *extra,
                              F.col(value), F.lit(True).alias("is_dimension_update"))
    keyed = tagged_f.where(F.col(key).isNotNull()).unionByName(tagged_u.where(F.col(key).isNotNull()))
    schema = T.StructType([facts.schema[c] for c in fact_cols] + [T.StructField(value, vtype, True)])
    proc = LatestValueLookup(order, fact_cols, value, vtype.simpleString(), default, drop_missing)
    out = keyed.groupBy(key).transformWithStateInPandas(statefulProcessor=proc, outputStructType=schema,
                                                         outputMode="Append", timeMode="None")
    if drop_missing:
        return out
    unkeyed = facts.where(F.col(key).isNull()).select(*fact_cols, F.lit(default).cast(vtype).alias(value))
    return out.unionByName(unkeyed)
