"""Typed conversions, field changes and user-written aggregates."""

import json
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import types as T

from eventlens.operators.accumulators import Accumulator, MiddleMean, Quartiles, ValueCounts, accumulate
from eventlens.plans import orders, sensors
from eventlens.streaming.common import schema_of
from tests.oracle import assert_same

CASES = [(sensors.sensor_hourly_levels, sensors.HOURLY_LEVELS_SQL), (sensors.sensor_quartiles, sensors.QUARTILES_SQL),
         (sensors.sensor_middle_mean, sensors.MIDDLE_MEAN_SQL), (orders.order_refunds_due, orders.REFUNDS_SQL),
         (orders.order_backlog_hourly, orders.BACKLOG_SQL)]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, sf001, query, sql):
    for tables in (odd, sf001):
        assert assert_same(query(spark, tables), sql, tables) > 0


def change(kind, xid, data, old=None, **more):
    return json.dumps({"database": "shop", "table": "stock", "type": kind, "ts": 1, "xid": xid, "data": data}
                      | ({} if old is None else {"old": old}) | more)


class Spread(ValueCounts):
    """Two rows: the least and the greatest value."""

    def emit(self, state):
        return [("least", float(min(state))), ("greatest", float(max(state)))] if state else []


def test_user_aggregates_split_a_hot_group(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["hot", "hot", "hot", None, "b"]), rng.choice([1, 2]), rng.choice([None, 1.5, 2.0, 7.25])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, part int, v double").repartition(7)
    groups = defaultdict(list)
    for k, part, v in rows:
        groups[k, part] += [] if v is None else [v]
    found = accumulate(df, ["k", "part"], ["v"], Spread(), schema_of("which string, value double")).collect()
    assert {tuple(r) for r in found} == {(*g, *row) for g, v in groups.items() for row in (("least", min(v)), ("greatest", max(v)))}
    assert len(found) == 2 * len(groups)
    assert accumulate(df.limit(0), ["k"], ["v"], Spread(), schema_of("which string, value double")).count() == 0


class Calls(Accumulator):
    """How often a group's rows were handed over."""

    def start(self):
        return 0

    def accumulate(self, state, rows):
        return state + 1

    def merge(self, state, other):
        return state + other

    def emit(self, state):
        return [(state,)]


def test_a_task_hands_over_the_rows_of_a_group_together(spark):
    rows = spark.range(0, 45_000, 1, 1).selectExpr("id % 3 AS k", "id AS v")
    assert {tuple(r) for r in accumulate(rows, ["k"], ["v"], Calls(), schema_of("calls bigint")).collect()} == {(0, 1), (1, 1), (2, 1)}


def test_value_counts_grow_in_place():
    state = ValueCounts().start()
    more = ValueCounts().accumulate(ValueCounts().start(), pd.DataFrame({"v": [2.0, None]}))
    assert ValueCounts().accumulate(state, pd.DataFrame({"v": [1.0, 2.0, None]})) is state
    assert ValueCounts().merge(state, more) is state
    assert state == {1.0: 1, 2.0: 2}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 9])
def test_quartiles_and_middle_mean_of_few_values(n):
    values = [float(v * v) for v in range(n)]
    for function, expected in [
            (Quartiles(), [(q, min(v for v in values if 4 * sum(w <= v for w in values) >= q * n)) for q in (1, 2, 3)] if n else []),
            (MiddleMean(), [(sum(values[n // 4:n - n // 4]) / (n - 2 * (n // 4)),)] if n else [])]:
        half = function.accumulate(function.start(), pd.DataFrame({"v": values[::2]}))
        other = function.accumulate(function.start(), pd.DataFrame({"v": values[1::2]}))
        assert list(function.emit(function.merge(half, other))) == expected
