"""Streams over folders of part files, replayed batches, and what sinks store."""

import os

from eventlens.functions.text import bigint_or_null, int_or_null_trimmed, split_fields
from eventlens.sinks.files import write_delimited
from eventlens.sources.tables import read_table, table_path
from eventlens.streaming.common import VersionedState


def in_parts(spark, source, folder, names, parts=4):
    """Copies tables as folders of part files that keep the order of the rows."""
    for name in names:
        rows = read_table(spark, source, name).toPandas()
        step = -(-len(rows) // parts)
        for i in range(0, len(rows), step):
            spark.createDataFrame(rows[i:i + step], read_table(spark, source, name).schema).coalesce(1).write.mode(
                "append").parquet(table_path(folder, name))
    return folder


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_table_reads_see_rows_added_later(spark, workdir):
    path = table_path(workdir, "cities")
    for n in (1, 2):
        spark.range(5).write.mode("append").parquet(path)
        assert read_table(spark, workdir, "cities").count() == 5 * n


def test_replays_keep_the_version_they_start_from(spark, workdir):
    schema = spark.range(1).schema
    state = VersionedState(workdir, "s", schema)
    for batch in (0, 1, 2, 2, 2, 2):
        before = state.read_before(spark, batch)
        assert before.count() == batch
        state.write(before.union(spark.range(batch, batch + 1)), batch)
    assert state.read_latest(spark).count() == 3


def test_delimited_files_keep_blanks_and_empty_fields(spark, workdir):
    path = os.path.join(workdir, "out")
    write_delimited(spark.createDataFrame([(" Corona ", "", "x")], "a string, b string, c string"), path)
    assert [r.value for r in spark.read.text(path).collect()] == [" Corona ||x"]


def test_patterns_do_not_skip_a_final_line_break(spark):
    row = spark.createDataFrame([("a \n", "12\n", "12")], "a string, b string, c string").select(
        split_fields("a", " ").alias("a"), bigint_or_null("b").alias("b"), int_or_null_trimmed("b").alias("i"),
        bigint_or_null("c").alias("c")).first()
    assert (row.a, row.b, row.i, row.c) == (["a", "\n"], None, None, 12)


def test_order_alert_shuffles_once(spark, sf0001):
    from eventlens.plans.orders import order_pay_outcomes
    plan = order_pay_outcomes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
