"""Aggregates in user code, with one or several result rows for each group.

An `Accumulator` says how rows enter a state, how two states become one and which rows a
state gives. It runs in two steps like a built-in aggregate: each task first folds its own
rows into one state per group, then the few states of a group meet and are merged. So
a group with a large share of all rows is folded by many tasks, and only states are shuffled.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlens.session import ship_package

# States that a task holds before it sends them on.
GROUPS_IN_MEMORY = 100_000
# Rows that a task folds at a time. A call of user code costs far more than a row, so many groups need many rows.
ROWS_AT_ONCE = 500_000


class Accumulator(ABC):
    """``merge`` must not depend on the order of its calls. States must be picklable.

    ``accumulate`` and ``merge`` may change and return their first state."""

    @abstractmethod
    def start(self) -> Any:
        """The state of no rows."""

    @abstractmethod
    def accumulate(self, state: Any, rows: pd.DataFrame) -> Any:
        """The state after some more rows of the group."""

    @abstractmethod
    def merge(self, state: Any, other: Any) -> Any:
        """The state of all rows of two states."""

    @abstractmethod
    def emit(self, state: Any) -> Iterable[tuple]:
        """The result rows of a group: none, one or several."""


def accumulate(df: DataFrame, keys: Sequence[str], values: Sequence[str], function: Accumulator,
               result: T.StructType) -> DataFrame:
    """``function`` over the ``values`` of each group; ``result`` is the schema of what it emits.

    Rows with equal keys form a group, NULL keys one of their own."""
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial = T.StructType([*key_fields, T.StructField("state", T.BinaryType())])

    def plain(key: tuple) -> tuple:
        return tuple(None if pd.isna(k) else k for k in key)

    def frames(rows: Iterable[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
        some = []
        for row in rows:
            some.append(row)
            if len(some) == 10_000:
                yield pd.DataFrame(some, columns=names)
                some = []
        yield pd.DataFrame(some, columns=names)

    def gathered(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some, n = [], 0
        for batch in batches:
            some.append(batch)
            n += len(batch)
            if n >= ROWS_AT_ONCE:
                yield pd.concat(some, ignore_index=True)
                some, n = [], 0
        if n:
            yield pd.concat(some, ignore_index=True)

    def fold(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def states() -> Iterator[tuple]:
            held: dict[tuple, Any] = {}
            for batch in gathered(batches):
                for key, rows in batch.groupby(keys, dropna=False, sort=False):
                    key = plain(key)
                    held[key] = function.accumulate(held[key] if key in held else function.start(), rows[list(values)])
                    if len(held) > GROUPS_IN_MEMORY:
                        yield from ((*k, pickle.dumps(s)) for k, s in held.items())
                        held = {}
            yield from ((*k, pickle.dumps(s)) for k, s in held.items())

        yield from frames(states(), [*keys, "state"])

    def finish(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def results() -> Iterator[tuple]:
            group, state = None, None
            for batch in batches:
                for *key, part in batch.itertuples(index=False, name=None):
                    key = plain(key)
                    if key == group:
                        state = function.merge(state, pickle.loads(part))
                        continue
                    if group is not None:
                        yield from ((*group, *row) for row in function.emit(state))
                    group, state = key, pickle.loads(part)
            if group is not None:
                yield from ((*group, *row) for row in function.emit(state))

        yield from frames(results(), [*keys, *result.names])

    states = df.select(*keys, *values).mapInPandas(fold, partial)
    return (states.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(finish, T.StructType([*key_fields, *result.fields])))


class ValueCounts(Accumulator):
    """How often each value of one column occurs; for values that repeat, such as rounded readings. NULLs are left out."""

    def start(self) -> Counter:
        return Counter()

    def accumulate(self, state: Counter, rows: pd.DataFrame) -> Counter:
        state.update(rows.iloc[:, 0].dropna().tolist())
        return state

    def merge(self, state: Counter, other: Counter) -> Counter:
        state.update(other)
        return state

    def emit(self, state: Counter) -> Iterable[tuple]:
        return sorted(state.items())


class Quartiles(ValueCounts):
    """Three rows (quartile, value): the least value that a quarter, half or three quarters of all do not exceed."""

    def emit(self, state: Counter) -> Iterable[tuple]:
        n, seen, quartile = state.total(), 0, 1
        for value, count in sorted(state.items()):
            seen += count
            while quartile < 4 and 4 * seen >= quartile * n:
                yield quartile, float(value)
                quartile += 1


class MiddleMean(ValueCounts):
    """The mean without the lowest and the highest quarter of all values (rounded down)."""

    def emit(self, state: Counter) -> Iterable[tuple]:
        n = state.total()
        if not n:
            return
        first, last, seen, total = n // 4, n - n // 4, 0, 0.0
        for value, count in sorted(state.items()):
            total += value * max(0, min(seen + count, last) - max(seen, first))
            seen += count
        yield (total / (last - first),)
