"""Jobs that keep keyed tables or timers: several batches, a restart, replays and late rows."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from eventlens.plans import shop, visits
from eventlens.sources.tables import TABLE_SCHEMAS
from eventlens.streaming.board import board_changes
from eventlens.streaming.common import schema_of
from eventlens.streaming.parts import PartedTable
from eventlens.streaming.timers import SettledChanges, settled
from tests.landing import land_slices
from tests.oracle import assert_same


class Feed:
    """A table that arrives in slices; each file is one micro-batch."""

    def __init__(self, spark, tables, name, order, workdir, parts=4):
        self.spark, self.name = spark, name
        self.folder = os.path.join(workdir, name)
        os.makedirs(self.folder)
        self.waiting = land_slices(os.path.join(tables, f"{name}.parquet"), order, os.path.join(workdir, f"{name}-later"), parts)

    def arrive(self, n):
        for path in self.waiting[:n]:
            os.link(path, os.path.join(self.folder, os.path.basename(path)))
        self.waiting = self.waiting[n:]

    def stream(self):
        return self.spark.readStream.schema(TABLE_SCHEMAS[self.name]).option("maxFilesPerTrigger", 1).parquet(self.folder)


@pytest.mark.parametrize("name, order, start, result, sql", [
    ("user_visits", "recv_ms", visits.session_job, visits.session_report, visits.SESSIONS_SQL)])
def test_keyed_table_over_batches_and_a_restart(spark, odd, workdir, name, order, start, result, sql):
    feed = Feed(spark, odd, name, order, workdir)
    root = os.path.join(workdir, "job")
    for n in (2, 2):
        feed.arrive(n)
        job = start(spark, root)  # a new process would begin like this
        job.run(feed.stream(), os.path.join(root, "checkpoint"))
    job.process(spark.read.parquet(feed.folder), 1)  # a batch that runs again changes nothing
    assert_same(result(job.table()), sql, odd)


def test_both_sides_of_the_reconciliation(spark, odd, workdir):
    orders = Feed(spark, odd, "shop_orders", "product", workdir, 3)
    payments = Feed(spark, odd, "order_payments", "pay_type", workdir, 2)
    root = os.path.join(workdir, "job")
    for n in (1, 2):
        orders.arrive(n)
        payments.arrive(1)
        rows = shop.both_sides(orders.stream(), payments.stream())
        counts = shop.reconciliation_job(spark, root).run(rows, os.path.join(root, "checkpoint"))
    assert_same(shop.with_status(counts), shop.RECONCILIATION_SQL, odd)


def test_changes_are_settled_in_order():
    # Invented changes: version -> (second, payload).
    waiting = {1: (0, "a"), 2: (600, "b"), 3: (1300, "c"), 5: (1301, "d")}
    assert settled(waiting, 2, 600, 601) == ([], [1], 3)
    assert settled(waiting, 0, 600, 1201) == ([(2, 1200, 2, "b")], [1, 2], 0)
    assert settled(waiting, 0, 600, 10_000) == ([(2, 1200, 2, "b"), (5, 1901, 2, "d")], [1, 2, 3, 5], 0)
    assert settled({}, 4, 600, 10_000) == ([], [], 4)


class CountedState:
    """Stands in for a key's state and counts how often it is read or written."""

    def __init__(self):
        self.value, self.uses, self.timers = None, 0, []

    def getValueState(self, name, schema):
        return self

    def registerTimer(self, timer):
        self.timers.append(timer)

    def get(self):
        self.uses += 1
        return self.value

    def update(self, value):
        self.uses += 1
        self.value = value


def test_many_changes_of_a_trade_cost_one_read_and_one_write():
    state, job = CountedState(), SettledChanges("Id", 600)
    job.init(state)
    changes = [Row(version=v, time_s=v, payload="made up") for v in [*range(50, 0, -1), 7]]
    assert list(job.handleInputRows((1,), iter(changes), None)) == []
    assert state.uses == 2 and state.timers == [602_000]


def test_board_changes_keep_what_stays():
    assert board_changes([("a", 5), ("b", 3)], [(2, "c", 4), (1, "b", 3), (2, "b", 4)], 2) == ([], [("a", 5), ("b", 4)])
    assert board_changes([("a", 1)], [(9, "b", 2)], 1) == ([(9, False, 1, "a"), (9, True, 1, "b")], [("b", 2)])


def test_a_batch_rewrites_only_the_parts_it_touches(spark, workdir):
    table = PartedTable(workdir, "t", schema_of("k string, n bigint"), ["k"], parts=16)

    def add(stored, new):
        return stored.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))

    def data_files():
        return {os.path.join(d, f) for d, _, files in os.walk(workdir) for f in files if f.endswith(".parquet")}

    table.merge(spark.range(200).select(F.col("id").cast("string").alias("k"), F.lit(1).cast("bigint").alias("n")), add, 0)
    for version in range(1, 51):
        before = data_files()
        table.merge(spark.createDataFrame([("7", 1)], table.schema), add, version)
        assert len(data_files() - before) == 1
    assert len(data_files()) <= 18  # superseded files do not pile up
    rows = {r.k: r.n for r in table.read(spark).collect()}
    assert len(rows) == 200 and rows["7"] == 51 and rows["8"] == 1
    table.merge(spark.createDataFrame([("7", 0)], table.schema), lambda stored, _: stored.where("k <> '7'"), 51)
    assert table.read(spark).count() == 199
