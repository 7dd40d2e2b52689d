"""Merging each micro-batch of changes into a keyed table.

``changes`` turns a micro-batch into typed rows with the table's key, ``merge``
combines them with the stored rows of the parts they fall into. Both are batch
operators. A replayed batch changes nothing. Rejected input rows go to a quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.streaming.common import BatchOutput
from eventlens.streaming.parts import PARTS, PartedTable


class KeyedMergeStream:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 changes: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame, DataFrame], DataFrame],
                 rejects: Callable[[DataFrame], DataFrame] | None = None,
                 reject_schema: T.StructType | None = None, parts: int = PARTS):
        self.spark = spark
        self.stored = PartedTable(root, "table", schema, keys, parts)
        self.changes = changes
        self.merge = merge
        self.rejects = rejects
        self.reject_schema = reject_schema
        self.quarantine = BatchOutput(root, "quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.stored.has(self.spark, batch_id):
            return
        if self.rejects is not None:
            self.quarantine.write(self.rejects(batch), batch_id)
        changes = self.changes(batch).persist()
        self.stored.merge(changes, self.merge, batch_id)
        changes.unpersist()

    def table(self) -> DataFrame:
        return self.stored.read(self.spark)

    def quarantined(self) -> DataFrame:
        return self.quarantine.read(self.spark, self.reject_schema)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Takes in all that is there and returns the table."""
        self.start(stream, checkpoint).awaitTermination()
        return self.table()
