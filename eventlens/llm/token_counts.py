"""Documents and tokens of flat token files that have no index.

A file is nothing but token ids of fixed width, each document closed by an
end-of-document id. Files are cut into blocks; a first pass notes where each
block's last separator stands, a prefix scan over those few numbers tells every
block where its first document began, and a second pass lists the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import ship_package

BLOCK_BYTES = 8 << 20


def open_store(path: str):
    """The file system and inner path of a location such as ``file:/...``, ``hdfs://...`` or ``s3://...``."""
    from pyarrow import fs

    path = path.replace("file:///", "/").removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def separators(path: str, start: int, count: int, width: int, end_id: int) -> np.ndarray:
    """The positions, in tokens from the file's start, of ``end_id`` among ``count`` tokens."""
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        tokens = np.frombuffer(file.read_at(count * width, start * width), dtype=f"<u{width}")
    return np.flatnonzero(tokens == end_id) + start


def _blocks(spark: SparkSession, folder: str, width: int, block_bytes: int) -> DataFrame:
    """One row for each block of each file; the files' contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens"))
    step = max(1, block_bytes // width)
    starts = F.explode(F.expr(f"sequence(0L, greatest(tokens - 1, 0L), {step}L)"))
    return files.where("tokens > 0").select("file", "tokens", starts.alias("start")).withColumn(
        "count", F.least(F.lit(step), F.col("tokens") - F.col("start")))


def document_lengths(spark: SparkSession, folder: str, width: int, end_id: int,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document of the ``*.bin`` files in ``folder``: file, number in the file
    from 0, start and number of tokens.

    The separator counts as a document's last token. Tokens after a file's last
    separator are a document too, marked as not ``closed``. An empty file has none.
    """
    ship_package(spark)
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = _blocks(spark, folder, width, block_bytes).repartition(tasks)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                found = separators(row["file"], row["start"], row["count"], width, end_id)
                row["documents"], row["last"] = len(found), int(found[-1]) if len(found) else -1
            yield pa.RecordBatch.from_pylist(rows, batch.schema.append(pa.field("documents", pa.int64())).append(
                pa.field("last", pa.int64())))

    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.mapInArrow(summarise, "file string, tokens bigint, start bigint, count bigint, documents bigint, last bigint")
               .withColumns({"begun": F.coalesce(F.max("last").over(before), F.lit(-1)) + 1,
                             "number": F.coalesce(F.sum("documents").over(before), F.lit(0))})
               .repartition(tasks, "file", "start"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = separators(row["file"], row["start"], row["count"], width, end_id) + 1
                closed = np.ones(len(ends), dtype=bool)
                if row["start"] + row["count"] == row["tokens"] and (row["last"] + 1 or row["begun"]) < row["tokens"]:
                    ends, closed = np.append(ends, row["tokens"]), np.append(closed, False)
                starts = np.concatenate([[row["begun"]], ends])[:len(ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(ends), pa.string()), pa.array(row["number"] + np.arange(len(ends))),
                     pa.array(starts.astype(np.int64)), pa.array((ends - starts).astype(np.int64)), pa.array(closed)],
                    ["file", "document", "start", "n_tokens", "closed"])

    return carried.mapInArrow(listed, "file string, document bigint, start bigint, n_tokens bigint, closed boolean")
