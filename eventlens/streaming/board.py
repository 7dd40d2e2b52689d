"""A board of the most frequent items, kept from hour to hour, that emits only its changes.

An hour closes when the greatest time seen is ``delay_ms`` past its end, or at the end
of the input. Totals of all items lie in a keyed table; an hour touches only the items
it counted. As totals only grow, an item can enter the board only in an hour that counted
it, so each hour's new board follows from the one before and from the hour's own best
items. These are few, and the boards of a batch are worked out from them in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.streaming.common import BatchOutput, VersionedState, schema_of, single_value
from eventlens.streaming.parts import PartedTable

HOUR_MS = 3_600_000
TOTALS = schema_of("item string, total bigint")
OPEN = schema_of("end_ms bigint, item string, n bigint")
BOARD = schema_of("rank int, item string, total bigint")
CLOCK = schema_of("max_ms bigint")
CHANGES = schema_of("end_ms bigint, is_add boolean, rank int, item string")


def board_changes(board: list[tuple[str, int]], best: Iterable[tuple[int, str, int]],
                  size: int) -> tuple[list[tuple[int, bool, int, str]], list[tuple[str, int]]]:
    """The changes (end, is_add, rank, item) from hour to hour, and the last board.

    ``board`` lists (item, total) by rank; ``best`` has (end, item, total) of each hour's best items."""
    hours: dict[int, dict[str, int]] = {}
    for end, item, total in best:
        hours.setdefault(end, {})[item] = total
    changes = []
    for end in sorted(hours):
        new = sorted((dict(board) | hours[end]).items(), key=lambda x: (-x[1], x[0]))[:size]
        was, now = ([(rank, item) for rank, (item, _) in enumerate(b, 1)] for b in (board, new))
        changes += [(end, False, *pair) for pair in was if pair not in now]
        changes += [(end, True, *pair) for pair in now if pair not in was]
        board = new
    return changes, board


class LeaderBoardStream:
    """Takes rows of (item, time_ms). Rows for an hour that has closed count from the next one to close."""

    def __init__(self, spark: SparkSession, root: str, size: int = 10, delay_ms: int = HOUR_MS):
        self.spark = spark
        self.size = size
        self.delay_ms = delay_ms
        self.totals = PartedTable(root, "totals", TOTALS, ["item"])
        self.open = VersionedState(root, "open_hours", OPEN)
        self.board = VersionedState(root, "board", BOARD)
        self.clock = VersionedState(root, "clock", CLOCK)
        self.output = BatchOutput(root, "changes")

    def process(self, batch: DataFrame, batch_id: int, close_all: bool = False) -> None:
        if self.totals.has(self.spark, batch_id):
            return
        closed_to = single_value(self.clock.read_before(self.spark, batch_id), "max_ms")
        end = (F.floor(F.col("time_ms") / HOUR_MS) + 1) * HOUR_MS
        if closed_to is not None:  # what comes too late counts in the first hour that is still open
            end = F.greatest(end, F.lit((closed_to - self.delay_ms) // HOUR_MS * HOUR_MS + HOUR_MS))
        new = batch.groupBy(end.alias("end_ms"), "item").agg(F.count(F.lit(1)).alias("n"))
        counts = (self.open.read_before(self.spark, batch_id).unionByName(new)
                  .groupBy("end_ms", "item").agg(F.sum("n").alias("n")).persist())
        newest = single_value(batch.agg(F.max("time_ms").alias("m")), "m")
        clock = max((v for v in (closed_to, newest) if v is not None), default=None)
        is_closed = F.lit(close_all) if clock is None or close_all else F.col("end_ms") <= clock - self.delay_ms
        closed = counts.where(is_closed)

        by_item = Window.partitionBy("item").orderBy("end_ms")
        standings = (closed.join(self.totals.read(self.spark, batch_id), "item", "left")
                     .select("end_ms", "item", (F.coalesce("total", F.lit(0)) + F.sum("n").over(by_item)).alias("total")))
        place = F.row_number().over(Window.partitionBy("end_ms").orderBy(F.desc("total"), "item"))
        best = standings.withColumn("place", place).where(F.col("place") <= self.size)  # limited before the shuffle too
        known = self.board.read_before(self.spark, batch_id).orderBy("rank").collect()
        changes, board = board_changes([(r["item"], r["total"]) for r in known],
                                       [(r["end_ms"], r["item"], r["total"]) for r in best.collect()], self.size)

        self.output.write(self.spark.createDataFrame(changes, CHANGES), batch_id)
        self.board.write(self.spark.createDataFrame([(i, *b) for i, b in enumerate(board, 1)], BOARD), batch_id)
        self.open.write(counts.where(~is_closed), batch_id)
        self.clock.write(self.spark.createDataFrame([(clock,)], CLOCK), batch_id)
        self.totals.merge(closed.select("item", F.col("n").alias("total")),
                          lambda stored, more: stored.unionByName(more).groupBy("item").agg(F.sum("total").alias("total")),
                          batch_id)
        counts.unpersist()

    def flush(self) -> None:
        """End of input: the hours that are still open close."""
        self.process(self.spark.createDataFrame([], "item string, time_ms bigint"),
                     self.totals.version(self.spark) + 1, close_all=True)

    def changes(self) -> DataFrame:
        return self.output.read(self.spark, CHANGES)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
