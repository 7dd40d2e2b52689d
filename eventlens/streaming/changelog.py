"""A running mean per key on a stream that takes back what it said before.

The table of keys remembers the mean that was emitted last. A batch that changes it gives
two rows: the old mean with ``is_add`` false and the new one with ``is_add`` true. So the changes of any
number of batches add up to the current means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.aggregates import EXACT
from eventlens.streaming.common import BatchOutput
from eventlens.streaming.parts import PartedTable


class MeanChangelogStream:
    def __init__(self, spark: SparkSession, root: str, key: T.StructField, value: str):
        self.spark = spark
        self.key = key.name
        self.value = value
        number = T.DecimalType(38, 10)
        self.table = PartedTable(root, "means", T.StructType(
            [key, T.StructField("total", number), T.StructField("n", T.LongType())]), [key.name])
        self.schema = T.StructType([key, T.StructField("is_add", T.BooleanType()), T.StructField("mean", T.DoubleType())])
        self.output = BatchOutput(root, "changes")

    def _sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(F.sum("total").cast(EXACT).alias("total"), F.sum("n").alias("n"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(self.spark, batch_id):
            return
        new = self._sums(batch.where(F.col(self.value).isNotNull()).select(
            self.key, F.col(self.value).cast(EXACT).alias("total"), F.lit(1).cast("long").alias("n"))).persist()
        known = self.table.read(self.spark, batch_id).select(
            F.col(self.key).alias("k"), F.col("total").alias("t"), F.col("n").alias("m"))
        both = new.join(known, F.col(self.key).eqNullSafe(F.col("k")), "left")
        old = F.col("t").cast("double") / F.col("m")
        mean = (F.col("total") + F.coalesce("t", F.lit(0))).cast("double") / (F.col("n") + F.coalesce("m", F.lit(0)))
        changed = both.select(self.key, old.alias("old"), mean.alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
        rows = changed.select(self.key, F.explode(F.array(
            F.struct(F.lit(False).alias("is_add"), F.col("old").alias("mean")),
            F.struct(F.lit(True).alias("is_add"), F.col("new").alias("mean")))).alias("c")).select(self.key, "c.*")
        self.output.write(rows.where("mean IS NOT NULL"), batch_id)
        self.table.merge(new, lambda stored, more: self._sums(stored.unionByName(more)), batch_id)
        new.unpersist()

    def changes(self) -> DataFrame:
        return self.output.read(self.spark, self.schema)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
