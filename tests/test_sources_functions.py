import os

from eventlens.functions.json import json_to_map, map_get, record_to_json
from eventlens.functions.registry import register_sql_functions
from eventlens.sources.files import csv_messages, generated_events, read_delimited, read_lines, stream_lines


def test_delimited_with_first_line_skipped(spark, workdir):
    # Nine integer pairs of a bulk-load example; the first line is a header in effect.
    path = os.path.join(workdir, "id_vid.csv")
    with open(path, "w") as f:
        f.write("111,111\n222,222\n333,333\n444,444\n555,555\n666,666\n777,777\n888,888\n2021,0115\n")
    df = read_delimited(spark, path, "id int, val int", skip_first_line=True)
    rows = sorted(tuple(r) for r in df.collect())
    assert len(rows) == 8 and (2021, 115) in rows and (111, 111) not in rows


def test_lines_and_line_stream(spark, workdir):
    folder = os.path.join(workdir, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("China,Corona,1411-09-25 19:39:33Z\n\nx\n")
    assert [r.line for r in read_lines(spark, folder).collect()] == ["China,Corona,1411-09-25 19:39:33Z", "", "x"]
    q = (stream_lines(spark, folder).writeStream.format("memory").queryName("lines_test")
         .option("checkpointLocation", os.path.join(workdir, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.sql("SELECT count(*) AS n FROM lines_test").first().n == 3


def test_csv_messages(spark):
    msgs = spark.createDataFrame([("1,ann",), ("x,bob",), ("3",)], "value string")
    got = [(r.id, r.name) for r in csv_messages(msgs, "id int, name string").collect()]
    assert got == [(1, "ann"), (None, "bob"), (3, None)]


def test_generator_is_deterministic(spark):
    a = generated_events(spark, 500, partitions=3).collect()
    b = generated_events(spark, 500, partitions=7).orderBy("seq").collect()
    assert sorted(a) == b
    assert {r.key for r in a} <= {f"k{i}" for i in range(20)}
    assert all(0 <= r.ts_ms - r.seq < 10_000 for r in a)


def test_json_map_round_trip(spark):
    df = spark.createDataFrame([("u1", "Ann", 41)], "userid string, name string, age int")
    m = df.select(json_to_map(record_to_json("userid", "name", "age")).alias("m"))
    r = m.select(map_get("m", "name").alias("n"), map_get("m", "age").alias("a"), map_get("m", "x").alias("x")).first()
    assert (r.n, r.a, r.x) == ("Ann", "41", None)
    assert spark.createDataFrame([("[1]",)], "v string").select(json_to_map("v").alias("m")).first().m is None


def test_hash_code_by_name_in_sql(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT hash_code('aa_1') AS a, hash_code('polygenelubricants') AS p").first()
    assert got.a == 3583125 and got.p == -2147483648


def test_lateral_split_in_sql(spark):
    spark.createDataFrame([("aa_1", 1)], "sensor_id string, ts_s long").createOrReplaceTempView("r_split")
    rows = spark.sql("SELECT sensor_id, word, length(word) AS n FROM r_split "
                     "LATERAL VIEW explode(split(sensor_id, '_')) t AS word").collect()
    assert sorted((r.word, r.n) for r in rows) == [("1", 1), ("aa", 2)]
