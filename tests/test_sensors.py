import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import java_string_hash, scaled_hash_code, split_fields, utf16_length
from eventlens.operators import scan
from eventlens.plans import sensors
from tests.oracle import assert_same

CASES = [
    (sensors.sensor_mean, sensors.MEAN_SQL),
    (sensors.sensor_mean_changelog, sensors.MEAN_CHANGELOG_SQL),
    (sensors.sensor_top2, sensors.TOP2_SQL),
    (sensors.sensor_top2_changelog, sensors.TOP2_CHANGELOG_SQL),
    (sensors.sensor_tumble_count, sensors.TUMBLE_COUNT_SQL),
    (sensors.sensor_hourly_stats, sensors.HOURLY_STATS_SQL),
    (sensors.sensor_min_by_fields, sensors.MIN_BY_FIELDS_SQL),
    (sensors.sensor_debounced_count, sensors.DEBOUNCED_COUNT_SQL),
    (sensors.sensor_id_split, sensors.ID_SPLIT_SQL),
    (sensors.sensor_hash_code, sensors.HASH_CODE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


@pytest.mark.parametrize("query,share", [(sensors.sensor_tumble_count, 1), (sensors.sensor_debounced_count, 2)],
                         ids=["tumble_count", "debounced_count"])
def test_longer_tables_get_more_tasks(spark, workdir, monkeypatch, query, share):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 200)
    spark.range(6100).selectExpr("concat('s', id % 5) AS sensor_id", "id * 7 AS ts_s", "CAST(id AS double) AS temp").write.parquet(
        f"{workdir}/sensor_readings.parquet")
    assert query(spark, workdir).rdd.getNumPartitions() == share * 31


def jvm_hash(s: str) -> int:
    """Brute-force String.hashCode over UTF-16 code units."""
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def scaled(s: str, f: float = 1.2) -> int:
    v = jvm_hash(s) * f
    v = max(min(v, 2147483647.0), -2147483648.0)
    return int(v)


def test_hash_examples(spark):
    words = ["aa_1", "bb_2", "cc_3", "dd_4", "ee_5", "polygenelubricants", "", "kiln_0",
             "😀_3", "Côte d’Ivoire", "bay__7 "]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    rows = df.select("s", java_string_hash("s").alias("h"), scaled_hash_code("s").alias("x")).collect()
    for r in rows:
        assert r.h == jvm_hash(r.s), r
        assert r.x == scaled(r.s), r
    got = {r.s: r.x for r in rows}
    assert got["aa_1"] == 3583125 and got["bb_2"] == 3620029 and got["ee_5"] == 3730740
    assert {r.s: r.h for r in rows}["polygenelubricants"] == -2147483648


def test_hash_matches_bruteforce_on_table(spark, odd):
    out = sensors.sensor_hash_code(spark, odd)
    ids = out.select("sensor_id", "hash_code").distinct().collect()
    assert ids
    for r in ids:
        assert r.hash_code == scaled(r.sensor_id), r


def test_split_and_length(spark):
    cases = {"_12": ["", "12"], "bay__7": ["bay", "", "7"], "dock_5_": ["dock", "5"],
             "": [""], "___": [], "a": ["a"]}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: list(r.p) for r in df.select("s", split_fields("s", "_").alias("p")).collect()}
    assert got == cases
    n = spark.createDataFrame([("😀",), ("é",), ("ab",)], "s string").select(utf16_length("s").alias("n"))
    assert [r.n for r in n.collect()] == [2, 1, 2]


def test_changelogs_of_two_sensors(spark):
    # Invented readings: the mean of "u" stays the same at its third one.
    rows = [("u", 10, 4.0), ("u", 20, 6.0), ("u", 7300, 5.0), ("v", 15, -1.5)]
    df = spark.createDataFrame(rows, "sensor_id string, ts_s bigint, temp double")
    from eventlens.operators.aggregates import mean_changelog, top2_changelog
    b = F.floor(F.col("ts_s") / 3600)
    means = sorted(tuple(r) for r in mean_changelog(df, ["sensor_id"], ["ts_s", "temp"], "temp", b).collect())
    assert means == [("u", 1, True, 4.0), ("u", 2, False, 4.0), ("u", 2, True, 5.0), ("v", 1, True, -1.5)]
    pairs = top2_changelog(df, ["sensor_id"], ["ts_s", "temp"], "temp", b).where("sensor_id = 'v'").collect()
    assert sorted((r.rank, r.is_add, r.temp) for r in pairs) == [(1, True, -1.5), (2, True, -9223372036854775808.0)]


def test_the_smallest_change_of_a_mean_is_emitted(spark):
    df = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 1.0000001), ("s", 3, 1.00000005)],
                               "sensor_id string, ts_s bigint, temp double")
    from eventlens.operators.aggregates import mean_changelog
    steps = mean_changelog(df, ["sensor_id"], ["ts_s"], "temp", F.lit(0)).collect()
    assert sorted((r.step, r.is_add) for r in steps) == [(1, True), (2, False), (2, True)]


def test_top2_changelog_with_copies(spark):
    # Identical copies and ties must give the same pairs whatever their order.
    rows = [("s", 1, 5.0), ("s", 2, 7.0), ("s", 2, 7.0), ("s", 2, 7.0), ("s", 3, 6.0), ("s", 3, 9.0)]
    df = spark.createDataFrame(rows, "sensor_id string, ts_s bigint, temp double")
    from eventlens.operators.aggregates import top2_changelog
    tc = top2_changelog(df, ["sensor_id"], ["ts_s", "temp"], "temp", F.col("ts_s")).collect()
    adds = sorted((r.step, r.rank, r.temp) for r in tc if r.is_add)
    assert adds == [(1, 1, 5.0), (1, 2, -9223372036854775808.0), (2, 1, 7.0), (2, 2, 5.0),
                    (3, 1, 7.0), (3, 2, 7.0), (4, 1, 7.0), (4, 2, 7.0), (5, 1, 7.0), (5, 2, 7.0),
                    (6, 1, 9.0), (6, 2, 7.0)]


def test_vectorized_hash_equals_expression(spark, odd):
    from eventlens.functions.text import scaled_hash_code_vectorized
    r = spark.read.parquet(f"{odd}/sensor_readings.parquet").select("sensor_id").distinct()
    bad = r.where(scaled_hash_code("sensor_id") != scaled_hash_code_vectorized("sensor_id"))
    assert bad.count() == 0
