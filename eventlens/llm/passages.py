"""Passages that repeat earlier text, found at anchors that equal windows share.

All texts together are the reference. It is indexed at anchors: of the thirteen
8-word phrases in a window of 20 words, the one with the least hash. Equal windows
have equal anchors, so only texts that share an anchor can share a window. Where the whole surroundings of an anchor, as far as
its windows reach, stand at an earlier place too, they need no closer look. Where surroundings differ, the single windows
are looked up in the index. Windows found at an earlier place are duplicate spans. A text may hold up to 67 million words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.near_copies import document_id
from eventlens.llm.unit_ids import gather
from eventlens.llm.words import Words, mix, powers, slices, split_words, window_hashes
from eventlens.session import scratch_path, ship_package

WINDOW = 20
PHRASE = 8
REACH = WINDOW - PHRASE
_PLACE_BITS = np.uint64(26)


def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of each whole window of the batch, its anchor's position, and all phrase hashes."""
    phrases = window_hashes(hashes, PHRASE)
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), phrases
    # Ties within a window go to its first phrase, in every copy of the window alike.
    keys = phrases >> _PLACE_BITS << _PLACE_BITS | np.arange(len(phrases), dtype=np.uint64)
    least, width = keys, 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[:n], least[rest:rest + n])
    last = np.repeat(words.first[1:], words.counts)
    start = np.flatnonzero(np.arange(n) + WINDOW <= last[:n])
    return start, (least[start] & (np.uint64(1) << _PLACE_BITS) - np.uint64(1)).astype(np.int64), phrases


def _read_anchors(docs: DataFrame) -> DataFrame:
    """One row for each anchor and its surroundings; copies within a batch ride along
    as ``copy_id`` and ``copy_start`` with the earliest of them."""
    def read(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                words = split_words(batch.column("text").slice(i, j - i))
                hashes = words.hashes()
                _, at, phrases = anchors(words, hashes)
                at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
                owner = np.searchsorted(words.first, at, side="right") - 1
                low = np.maximum(at - REACH, words.first[owner])
                high = np.minimum(at + WINDOW, words.first[owner + 1])
                down, up = powers(len(hashes) + 1)[::-1]
                total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[:-1])])
                around = mix((total[high] - total[low]) * down[low] + ((high - low) * WINDOW + at - low).astype(np.uint64))
                ids = batch.column("id").slice(i, j - i).to_numpy()[owner]
                base = words.first[owner]
                order = np.lexsort((at - base, ids, around))
                ids, around, low, at, base, high = (x[order] for x in (ids, around, low, at, base, high))
                new = np.append(True, around[1:] != around[:-1])[:len(around)]
                heads = np.flatnonzero(new)
                group = np.cumsum(new) - 1
                later = ~new & ((ids != ids[heads][group]) | (at - base != (at - base)[heads][group]))
                offsets = np.concatenate([[0], np.cumsum(np.bincount(group[later], minlength=len(heads)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(phrases[at[heads]].view(np.int64)), pa.array(around[heads].view(np.int64)), pa.array(ids[heads]),
                    *(pa.array(x[heads].astype(np.int32)) for x in (at - base, low - base, high - low)),
                    pa.ListArray.from_arrays(offsets, ids[later]),
                    pa.ListArray.from_arrays(offsets, (low - base)[later].astype(np.int32))],
                    ["phrase", "around", "id", "at", "start", "length", "copy_id", "copy_start"])

    return docs.select("id", "text").mapInArrow(
        read, "phrase bigint, around bigint, id bigint, at int, start int, length int, copy_id array<bigint>, copy_start array<int>")


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with compressed texts, which makes them cheaper to shuffle."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        raw = ((t.as_py() or "").encode() for t in texts)
        return pa.array([len(r).to_bytes(8, "little") + pa.compress(r, "zstd", asbytes=True) if r else b"" for r in raw],
                        pa.binary())

    return docs.withColumn("text", pack("text"))


def _unpacked(column: pa.Array) -> pa.Array:
    return pa.array([pa.decompress(p[8:], int.from_bytes(p[:8], "little"), "zstd", asbytes=True).decode() if p else ""
                     for p in column.to_pylist()], pa.large_string())


def _boundary_windows(held: DataFrame) -> DataFrame:
    """The windows of the anchors listed in ``open`` for each text."""
    def read(batches):
        for batch in batches:
            for i, j in slices(batch.column("text"), 1 << 20):
                part = batch.slice(i, j - i)
                words = split_words(_unpacked(part.column("text")))
                hashes = words.hashes()
                start, at, _ = anchors(words, hashes)
                wanted = part.column("open")
                place = wanted.flatten().to_numpy() + np.repeat(words.first[:-1], np.diff(wanted.offsets.to_numpy()))
                marked = np.zeros(len(hashes) + 1, dtype=bool)
                marked[place] = True
                start = start[marked[at]]
                owner = np.searchsorted(words.first, start, side="right") - 1
                one, two = window_hashes(hashes, WINDOW), window_hashes(words.hashes(1), WINDOW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[start].view(np.int64)), pa.array(two[start].view(np.int64)),
                     part.column("id").take(pa.array(owner)), pa.array((start - words.first[owner]).astype(np.int32))],
                    ["window", "check", "id", "start"])

    return held.select("id", "text", "open").mapInArrow(read, "window bigint, check bigint, id bigint, start int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For documents ``id``, ``text``: the spans of each document, as arrays ``start``
    and ``length`` in words, that windows of `WINDOW` words found at an earlier place
    cover. Spans may overlap; documents without any have no row.

    Earlier means in a document of smaller id, or further up in the same one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    place = F.struct("id", "at")
    same_phrase = Window.partitionBy("phrase")
    same_text = Window.partitionBy("phrase", "around").orderBy("id", "at")
    found = _read_anchors(docs).withColumns({
        "least": F.min("around").over(same_phrase), "most": F.max("around").over(same_phrase),
        "first": F.first(place).over(same_text)})
    copies = F.transform(F.arrays_zip("copy_id", "copy_start"), lambda c: F.struct(
        c["copy_id"].alias("id"), c["copy_start"].alias("start"), F.col("length").alias("length"), F.lit(-1).alias("open")))
    own = F.when(place > F.col("first"), F.array(F.struct("id", "start", "length", F.lit(-1).alias("open")))).when(
        F.col("least") != F.col("most"), F.array(F.struct("id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.col("at").alias("open"))))
    marks = found.where("least <> most or size(copy_id) > 0 or struct(id, at) > first").select(
        F.explode(F.concat(copies, F.coalesce(own, F.array().cast("array<struct<id: bigint, start: int, length: int, open: int>>")))).alias("m"))
    path = scratch_path(spark, "factors")
    marks.select("m.*").write.parquet(path)
    marks = spark.read.parquet(path)

    unsure = marks.where("open >= 0").groupBy("id").agg(F.collect_set("open").alias("open"))
    windows = _boundary_windows(_packed(docs).join(unsure, "id"))
    same = Window.partitionBy("window", "check").orderBy("id", "start")
    later = windows.withColumn("first", F.first(F.struct("id", "start")).over(same)).where("struct(id, start) > first").select(
        "id", "start", F.lit(WINDOW).alias("length"))
    path = scratch_path(spark, "windows")
    later.write.parquet(path)
    spans = marks.where("open < 0").select("id", "start", "length").union(spark.read.parquet(path))
    return spans.distinct().groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("spans")).select(
        "id", F.col("spans.start").alias("start"), F.col("spans.length").alias("length"))


def without_passages(docs: DataFrame) -> DataFrame:
    """Each document without the words of repeated passages: ``id``, ``n_words``,
    ``n_removed`` and ``text``, the words left joined by one space.

    Only ``doc_id`` and ``text`` are read. A null text has no words; a null id is
    replaced by a hash of the text. Rows of one id and text get one result each;
    neither counts as earlier than the other.
    """
    docs = docs.select(document_id().alias("id"), "text")
    spans = repeated_passages(docs)

    def strip(batches):
        for batch in batches:
            for i, j in slices(batch.column("text"), 1 << 20):
                part = batch.slice(i, j - i)
                words = split_words(_unpacked(part.column("text")))
                start, length = part.column("start"), part.column("length")
                sizes = np.diff(start.offsets.to_numpy()) * np.asarray(start.is_valid())
                begin = start.flatten().to_numpy() + np.repeat(words.first[:-1], sizes)
                end = np.minimum(begin + length.flatten().to_numpy(), np.repeat(words.first[1:], sizes))
                n = len(words.start)
                cover = np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n]
                kept = cover == 0
                owner = words.text_of()[kept]
                # A kept word and the byte after it; the last one's is cut off below.
                sizes = words.end[kept] - words.start[kept] + 1
                data = np.append(words.data, np.uint8(0x20))
                flat = gather(data, words.start[kept], sizes).copy()
                flat[np.cumsum(sizes) - 1] = 0x20
                stops = np.concatenate([[0], np.cumsum(np.bincount(owner, sizes, len(words.counts)))]).astype(np.int64)
                texts = [flat[a:max(a, b - 1)].tobytes() for a, b in zip(stops[:-1], stops[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(words.counts), pa.array(words.counts - np.bincount(owner, minlength=len(words.counts))),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])

    return _packed(docs).join(spans, "id", "left").mapInArrow(
        strip, "id bigint, n_words bigint, n_removed bigint, text string")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document when passages that repeat earlier text are removed."""
    return without_passages(spark.read.parquet(f"{tables}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
