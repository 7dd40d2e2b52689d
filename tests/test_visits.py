import pytest
from pyspark.sql import Observation

from eventlens.plans import visits
from tests.oracle import assert_same

CASES = [
    (visits.visit_city_asof_join, visits.ASOF_SQL),
    (visits.visit_city_latest_on_arrival, visits.LATEST_ON_ARRIVAL_SQL),
    (visits.visit_city_proctime_inner, visits.PROCTIME_INNER_SQL),
    (visits.visit_city_cached_lookup, visits.CACHED_LOOKUP_SQL),
    (visits.visit_city_static_join, visits.STATIC_JOIN_SQL),
    (visits.visit_city_lookup_ordered, visits.LOOKUP_SQL),
    (visits.visit_city_lookup_unordered, visits.LOOKUP_SQL),
    (visits.city_visits_hourly, visits.CITY_VISITS_HOURLY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


def test_ordered_lookup_keeps_order_and_reports(spark, sf001):
    obs = Observation("lookups")
    rows = visits.visit_city_lookup_ordered(spark, sf001, observation=obs).collect()
    ids = [r.visit_id for r in rows]
    assert ids == sorted(ids)
    assert obs.get["lookup_timeouts"] == 0


def test_asof_fixture(spark):
    # Users and city versions of a worked temporal-join example.
    from eventlens.operators.joins import asof_join
    facts = spark.createDataFrame([("user1", 1001, 1), ("user1", 1001, 10), ("user2", 1002, 2),
                                   ("user2", 1002, 15)], "user_name string, city_id int, ts_ms long")
    vers = spark.createDataFrame([(1001, "beijing", 1, 1), (1001, "beijing2", 10, 2),
                                  (1002, "shanghai", 1, 3), (1002, "shanghai2", 5, 4)],
                                 "city_id int, city_name string, ts_ms long, seq long")
    out = asof_join(facts, vers, "city_id", "ts_ms", "ts_ms", "seq", ["city_name"], bucket_size=4)
    got = sorted((r.user_name, r.ts_ms, r.city_name) for r in out.collect())
    assert got == [("user1", 1, "beijing"), ("user1", 10, "beijing2"),
                   ("user2", 2, "shanghai"), ("user2", 15, "shanghai2")]
    newer = spark.createDataFrame([(1, "nanjing", 15, 1)], "city_id int, city_name string, ts_ms long, seq long")
    one = spark.createDataFrame([("user1", 1, 11)], "user_name string, city_id int, ts_ms long")
    assert asof_join(one, newer, "city_id", "ts_ms", "ts_ms", "seq", ["city_name"]).count() == 0


def test_asof_null_name_does_not_fall_back(spark):
    from eventlens.operators.joins import asof_join
    facts = spark.createDataFrame([(1, 7, 100), (2, 7, 5000), (3, None, 100)], "id int, city_id int, t long")
    vers = spark.createDataFrame([(7, "old", 0, 1), (7, None, 50, 2), (7, "new", 4000, 3), (7, "tie", 4000, 4)],
                                 "city_id int, city_name string, t long, seq long")
    out = asof_join(facts, vers, "city_id", "t", "t", "seq", ["city_name"], how="left", bucket_size=1000)
    got = {r.id: r.city_name for r in out.collect()}
    assert got == {1: None, 2: "tie", 3: None}


class SlowClient:
    """A made-up store for the test: 'slow' keys never answer in time."""

    def get(self, key):
        import time
        if key % 2 == 0:
            time.sleep(0.5)
        return f"v{key}"

    def close(self):
        pass


def test_lookup_timeouts_are_per_request_and_reported(spark):
    from eventlens.operators.lookup import async_lookup
    df = spark.createDataFrame([(i, i) for i in range(1, 41)] + [(99, None)], "id int, k int").repartition(2)
    obs = Observation("slow")
    out = async_lookup(df, "k", "v", SlowClient, capacity=8, timeout_s=0.2, on_timeout="", observation=obs)
    got = {r.id: r.v for r in out.collect()}
    assert all(got[i] == (f"v{i}" if i % 2 else "") for i in range(1, 41))
    assert got[99] is None
    assert obs.get["lookup_timeouts"] == 20


def test_lookup_timeout_can_fail_the_job(spark):
    import pytest

    from eventlens.operators.lookup import async_lookup
    df = spark.createDataFrame([(2,)], "k int")
    out = async_lookup(df, "k", "v", SlowClient, capacity=1, timeout_s=0.1, fail_on_timeout=True)
    with pytest.raises(Exception, match="TimeoutError|longer than"):
        out.collect()


def test_each_key_of_a_batch_is_looked_up_once(spark, tmp_path):
    from functools import partial

    from eventlens.operators.lookup import StoredTable, async_lookup
    path = str(tmp_path / "store")
    spark.createDataFrame([(i, f"v{i}" if i else None) for i in range(50)], "k long, v string").repartition(3).write.parquet(path)
    df = spark.createDataFrame([(i, i % 60 if i % 7 else None) for i in range(600)], "id int, k int")
    for store in (path, "file://" + path):
        for ordered in (True, False):
            out = async_lookup(df, "k", "v", partial(StoredTable, store, "k", "v"), ordered=ordered)
            want = {i: f"v{i % 60}" if i % 7 and 0 < i % 60 < 50 else None for i in range(600)}
            assert {r.id: r.v for r in out.collect()} == want
    obs = Observation("repeats")
    slow = spark.createDataFrame([(2,)] * 5 + [(1,)], "k int").coalesce(1)
    rows = async_lookup(slow, "k", "v", SlowClient, timeout_s=0.2, on_timeout="", observation=obs).collect()
    assert [r.v for r in rows] == [""] * 5 + ["v1"] and obs.get["lookup_timeouts"] == 1
