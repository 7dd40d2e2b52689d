"""Jobs that return what they stored, cached dimensions and changes of a streamed mean."""

import pytest
from pyspark.sql import functions as F

from eventlens.plans import  sensors
from eventlens.sources.tables import read_table
from eventlens.streaming.changelog import MeanChangelogStream
from eventlens.streaming.dimension import CachedDimension
from tests.oracle import assert_same


def test_dimension_is_loaded_again_when_it_is_old(spark):
    clock, names = [0.0], ["old"]
    cities = CachedDimension(spark, lambda: spark.createDataFrame([(1, names[0])], "city int, name string"), 600, lambda: clock[0])
    visits = spark.createDataFrame([(1,), (2,), (None,)], "city int")

    def seen():
        return sorted(r.name for r in cities.enrich(visits, "city", "name", "").collect())

    assert seen() == ["", "", "old"]
    names[0] = "new"
    clock[0] = 600.0
    assert seen() == ["", "", "old"]
    clock[0] = 600.1
    assert seen() == ["", "", "new"]


def test_changes_of_the_mean_add_up(spark, odd, workdir):
    readings = read_table(spark, odd, "sensor_readings")
    job = MeanChangelogStream(spark, workdir, readings.schema["sensor_id"], "temp")
    for n in range(3):
        job.process(readings.where(F.pmod("ts_s", F.lit(3)) == n), n)
    job.process(readings, 1)  # a batch that runs again
    changes = job.changes()
    assert changes.where("NOT is_add").count() > 0
    # What was added and not taken back is the current mean.
    left = changes.groupBy("sensor_id", "mean").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n")).where("n <> 0")
    assert left.where("n <> 1").count() == 0
    current = left.select("sensor_id", F.col("mean").alias("avg_temp"))
    assert_same(current, f"SELECT sensor_id, avg_temp FROM ({sensors.MEAN_SQL}) WHERE avg_temp IS NOT NULL", odd)
