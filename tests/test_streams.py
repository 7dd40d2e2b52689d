import os

from pyspark.sql import functions as F

from eventlens.plans import orders
from eventlens.sources.tables import TABLE_SCHEMAS
from eventlens.streaming.orders import OrderAlertStream
from tests.landing import land_slices
from tests.oracle import assert_same


def test_order_stream_matches_sql(spark, sf001):
    assert_same(orders.order_pay_outcomes_stream(spark, sf001), orders.ASCENDING_PAY_OUTCOMES_SQL, sf001)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_stream_restart_is_exactly_once(spark, sf001, workdir):
    landing = os.path.join(workdir, "landing")
    root = os.path.join(workdir, "job")
    ckpt = os.path.join(root, "checkpoint")
    files = land_slices(os.path.join(sf001, "order_events.parquet"), "seq", landing, 6)
    hidden = [p for p in files[3:]]
    for p in hidden:
        os.rename(p, p + ".hold")
    stream = lambda: spark.readStream.schema(TABLE_SCHEMAS["order_events"]).option("maxFilesPerTrigger", 1) \
        .option("pathGlobFilter", "*.parquet").parquet(landing)
    first = OrderAlertStream(spark, root)
    first.start(stream(), ckpt).awaitTermination()
    for i, p in enumerate(hidden):
        os.rename(p + ".hold", p)
        os.utime(p, (1_700_000_100 + i, 1_700_000_100 + i))
    second = OrderAlertStream(spark, root)
    second.start(stream(), ckpt).awaitTermination()
    second.flush()
    got = second.results()
    assert got.count() == got.select("create_seq").distinct().count()
    assert_same(got, orders.ASCENDING_PAY_OUTCOMES_SQL, sf001)
    assert second.timeouts().where(F.col("outcome") != "timeout").count() == 0


def test_asof_stream_matches_sql(spark, sf001):
    from eventlens.plans import visits
    assert_same(visits.visit_city_asof_join_stream(spark, sf001), visits.ASOF_SQL, sf001)


def test_asof_stream_in_arrival_slices_with_restart(spark, sf001, workdir):
    from eventlens.plans import visits
    from eventlens.streaming.asof import AsofJoinStream
    fl, vl = os.path.join(workdir, "visits"), os.path.join(workdir, "versions")
    fs = land_slices(os.path.join(sf001, "user_visits.parquet"), "recv_ms", os.path.join(workdir, "sv"), 4)
    vs = land_slices(os.path.join(sf001, "city_versions.parquet"), "recv_ms", os.path.join(workdir, "svv"), 4)
    os.makedirs(fl)
    os.makedirs(vl)

    def deliver(paths, folder, first):
        for i, p in enumerate(paths):
            target = os.path.join(folder, os.path.basename(p))
            os.rename(p, target)
            os.utime(target, (first + i, first + i))

    def streams():
        f = (spark.readStream.schema(TABLE_SCHEMAS["user_visits"]).option("maxFilesPerTrigger", 1).parquet(fl)
             .select("visit_id", "user_name", "city_id", "ts_ms"))
        v = (spark.readStream.schema(TABLE_SCHEMAS["city_versions"]).option("maxFilesPerTrigger", 1).parquet(vl)
             .select("seq", "city_id", "city_name", "ts_ms"))
        return f, v

    root = os.path.join(workdir, "job")
    ckpt = os.path.join(root, "checkpoint")
    deliver(fs[:2], fl, 1_700_000_000)
    deliver(vs[:2], vl, 1_700_000_000)
    f, v = streams()
    job = AsofJoinStream(spark, root, f.schema, v.schema, "city_id", "ts_ms", "ts_ms", "seq", ["city_name"])
    job.start(f, v, ckpt).awaitTermination()
    deliver(fs[2:], fl, 1_700_000_100)
    deliver(vs[2:], vl, 1_700_000_100)
    f, v = streams()
    job = AsofJoinStream(spark, root, f.schema, v.schema, "city_id", "ts_ms", "ts_ms", "seq", ["city_name"])
    job.start(f, v, ckpt).awaitTermination()
    job.flush()
    got = job.results()
    assert got.count() == got.select("visit_id").distinct().count()
    assert_same(got.select(visits.VISIT_COLUMNS), visits.ASOF_SQL, sf001)


def _deliver(paths, folder, first):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        target = os.path.join(folder, os.path.basename(p))
        os.rename(p, target)
        os.utime(target, (first + i, first + i))
