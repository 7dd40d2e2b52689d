"""Repeated and nearly repeated lines, by a segment-partition edit join.

Two lines within an edit distance of t share one of t + 1 segments of the shorter
one, at a place that the difference in length allows. Every line therefore gives
hashed keys for its own segments and for the substrings that could match segments
of lines up to t shorter. Lines that share a key are candidates; they are
compared with a banded bit-parallel edit distance.

Distances count whole words, so that a changed word is one edit however long it is, and
grow with the length of the line. Lines of a few words, such as those of scripts without
spaces, are compared by their UTF-8 bytes. Lines with different digits are never near:
dates, prices and numbers are what lines of one pattern differ by.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.components import components
from eventlens.llm.near_copies import alike, document_id
from eventlens.llm.words import CHUNK_BYTES, byte_table, mix, powers, slices, span_hashes, text_bytes
from eventlens.session import scratch_path, ship_package

# The words from which on lines may differ by so many of them; the shorter line decides.
WORD_EDITS = ((6, 1), (40, 2))
MOST_EDITS = 2
# Lines of fewer words may differ by one byte if they have this many; still shorter
# ones repeat others only if they equal them, as an edit can change all they say.
LEAST_BYTES = 30
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_edits(n_words):
    """How many words may differ between a line of ``n_words`` and one that is not shorter."""
    return np.array([0, *(edits for _, edits in WORD_EDITS)])[
        np.searchsorted([least for least, _ in WORD_EDITS], n_words, side="right")]


def key_places(distance: int, shorter: int) -> list[tuple[int, int]]:
    """Which substrings to take as keys for lines that are ``shorter`` by so many
    symbols: (segment, shift from the segment's start in that line)."""
    places = []
    for part in range(distance + 1):
        low = max(-part, shorter - (distance - part))
        high = min(part, shorter + (distance - part))
        places += [(part, shift) for shift in range(low, high + 1)]
    return places


N_KEYS = sum(len(key_places(MOST_EDITS, shorter)) for shorter in range(MOST_EDITS + 1))


def segment_keys(symbols: np.ndarray, first: np.ndarray, last: np.ndarray, edits: Callable, salt: np.ndarray) -> np.ndarray:
    """The keys of sequences ``first`` to ``last`` of hashed symbols, 0 where there is none.

    ``edits`` gives the distance allowed for each length of the shorter sequence, and
    only sequences of equal ``salt`` share keys."""
    up, down = powers(len(symbols) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(symbols * up[:-1])])
    out = np.zeros((len(first), N_KEYS), dtype=np.uint64)
    column = 0
    for shorter in range(MOST_EDITS + 1):
        length = np.maximum(last - first - shorter, 0)
        allowed = edits(length)
        for distance in range(max(1, shorter), MOST_EDITS + 1):
            rows = np.flatnonzero(allowed == distance)
            size, begin, end = length[rows], first[rows], last[rows]
            for k, (part, shift) in enumerate(key_places(distance, shorter)):
                left = np.clip(begin + size * part // (distance + 1) + shift, begin, end)
                right = np.clip(begin + size * (part + 1) // (distance + 1) + shift, begin, end)
                place = mix(size.astype(np.uint64) * np.uint64(MOST_EDITS + 1) + np.uint64(part))
                out[rows, column + k] = mix((total[right] - total[left]) * down[left] + place + salt[rows])
        column += len(key_places(MOST_EDITS, shorter))
    return out


def line_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and each line's start, end, text and number in it."""
    data, offsets = text_bytes(texts)
    heads = np.zeros(len(data) + 1, dtype=bool)
    heads[1:] = data == 0x0A
    heads[offsets[:-1]] = True
    start = np.flatnonzero(heads)
    start = start[start < len(data)] if len(data) else start[:0]
    end = np.append(start[1:], len(data))[:len(start)]
    end = end - ((data[end - 1] == 0x0A) & (end > start))
    owner = np.searchsorted(offsets, start, side="right") - 1
    first = np.searchsorted(owner, np.arange(len(texts)))
    return data, start, end, owner, np.arange(len(start)) - first[owner]


def blank_lines(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which lines hold nothing but white space."""
    marks = np.concatenate([[0], np.cumsum(~_SPACE[data])])
    return marks[end] == marks[start]


def line_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each line two hashes of its bytes, a parity mask of its words, how many bits of
    it may differ between near lines, and the line's keys. No line may be blank."""
    out = np.zeros((len(start), 4 + N_KEYS), dtype=np.uint64)
    out[:, 0], out[:, 1] = span_hashes(data, start, end, 3), span_hashes(data, start, end, 4)
    i = 0
    while i < len(start):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + CHUNK_BYTES, side="right")))
        a, b = start[i:j] - base, end[i:j] - base
        part = data[base:base + int(b[-1])]
        inside = ~_SPACE[part]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        begins[a], stops[b - 1] = inside[a], inside[b - 1]  # a text may end in a word and the next one begin with one
        begins = np.flatnonzero(begins)
        words = span_hashes(part, begins, np.flatnonzero(stops) + 1)
        first, last = np.searchsorted(begins, a), np.searchsorted(begins, b)

        places = np.flatnonzero(part - np.uint8(0x30) < 10)
        up, down = powers(len(places) + 1)
        digits = np.concatenate([[np.uint64(0)], np.cumsum(part[places] * up[:-1])])
        low, high = np.searchsorted(places, a), np.searchsorted(places, b)
        salt = mix((digits[high] - digits[low]) * down[low])

        flips = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(np.left_shift(np.uint64(1), words >> np.uint64(58)))])
        out[i:j, 2] = flips[last] ^ flips[first]
        few = last - first < WORD_EDITS[0][0]
        # A changed word flips two bits; a space more or less in a line of few words makes two words of one.
        out[i:j, 3] = np.where(few, 3, 2 * word_edits(last - first))
        out[i:j, 4:] = segment_keys(words, first, last, word_edits, salt)
        few = np.flatnonzero(few & (b - a >= LEAST_BYTES))
        if len(few):
            size = b[few] - a[few]
            stop = np.cumsum(size)
            symbols = part[np.arange(stop[-1]) + np.repeat(a[few] - stop + size, size)]
            out[i + few, 4:] = segment_keys(byte_table(3)[symbols], stop - size, stop,
                                            lambda length: (length >= LEAST_BYTES).astype(int), ~salt[few])
        i = j
    return out


def within(a: Sequence, b: Sequence, distance: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``distance`` insertions, deletions or changes.

    After common ends are cut off, columns of the distance matrix are held as bit
    vectors of the 2 * distance + 1 diagonals that can matter."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > distance:
        return False
    head = len(os.path.commonprefix([a, b]))
    a, b = a[head:], b[head:]
    tail = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not b:
        return len(a) <= distance
    rows: dict[int, int] = {}
    for i, value in enumerate(a):
        rows[value] = rows.get(value, 0) | 1 << i + distance
    band = (1 << 2 * distance + 1) - 1
    target = 1 << len(a) - len(b) + distance
    total, rise, fall = len(a) - len(b), band & -1 << distance, 0
    for j, value in enumerate(b):
        same = rows.get(value, 0) >> j & band
        level = ((same & rise) + rise ^ rise | same | fall) & band
        right, left = (fall | ~(level | rise)) & band, level & rise
        total += not level & target
        if total > 2 * distance:
            return False
        rise, fall = (left | ~(level >> 1 | right)) & band, level >> 1 & right
    return total <= distance


def near(a: bytes, b: bytes) -> bool:
    """Whether two lines with the same digits differ by no more than lines of their length may."""
    one, two = a.split(), b.split()
    if max(len(one), len(two)) < WORD_EDITS[0][0]:
        return min(len(a), len(b)) >= LEAST_BYTES and within(a, b, 1)
    edits = int(word_edits(min(len(one), len(two))))
    return edits > 0 and within(one, two, edits)


_KEYS = [f"key{k}" for k in range(N_KEYS)]


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line that is not blank, and one numbered -1 for each document."""
    names = ["id", "line", "n_lines", "hash", "check", "parity", "flips", *_KEYS]

    def read(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                data, start, end, owner, number = line_spans(part.column("text"))
                full = ~blank_lines(data, start, end)
                counts = np.bincount(owner, minlength=j - i)
                table = line_hashes(data, start[full], end[full]).view(np.int64)
                table = np.concatenate([table, np.zeros((j - i, table.shape[1]), dtype=np.int64)])
                owner = np.concatenate([owner[full], np.arange(j - i)])
                number = np.concatenate([number[full], np.full(j - i, -1)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner)), *(pa.array(c) for c in (number, counts[owner], *table.T[:4])),
                     *(pa.array(c, mask=c == 0) for c in table.T[4:])], names)

    return docs.select(document_id().alias("id"), "text").mapInArrow(
        read, ", ".join(f"`{n}` bigint" for n in names))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _groups(lines: DataFrame) -> DataFrame:
    """The different lines that share a key with others, a row for each such key, with
    the most frequent line of the key as ``centre``."""
    distinct = lines.where(F.coalesce(*_KEYS).isNotNull()).groupBy("hash").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("parity", "flips", *_KEYS)))
    keyed = distinct.select("hash", "copies", "parity", "flips", F.explode(F.array_distinct(F.array(*_KEYS))).alias("key")).where(
        "key IS NOT NULL")
    # A window shuffles the keys once; a join with their counts would write them all twice.
    of_key = Window.partitionBy("key")
    shared = keyed.select("key", "hash", "parity", "flips", F.count("*").over(of_key).alias("n"),
                          F.max(F.struct("copies", "hash", "parity", "flips")).over(of_key).alias("c")).where("n > 1")
    return shared.select(
        "key", "hash", "parity", "flips", F.col("c.hash").alias("centre"),
        _similar("parity", "flips", "c.parity", "c.flips").alias("similar"))


def _similar(x: str, f: str, y: str, g: str) -> Column:
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= F.least(f, g)


def _line_texts(wanted: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of each line whose hash is in ``wanted``, cut from one document that has it."""
    homes = (lines.where("line >= 0").join(wanted, "hash").groupBy("hash").agg(F.min("id").alias("id"))
             .groupBy("id").agg(F.collect_list("hash").alias("wanted")))
    held = homes.join(docs.select(document_id().alias("id"), "text"), "id").select("text", "wanted")

    def find(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                data, start, end, owner, _ = line_spans(part.column("text"))
                hashes = span_hashes(data, start, end, 3).view(np.int64)
                chosen = np.flatnonzero(np.isin(hashes, part.column("wanted").flatten().to_numpy()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[chosen]), pa.array([data[start[c]:end[c]].tobytes() for c in chosen], pa.binary())],
                    ["hash", "bytes"])

    return held.mapInArrow(find, "hash bigint, bytes binary").dropDuplicates(["hash"])


def _near_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")

    def verify(batches):
        for batch in batches:
            close = [near(x.as_py(), y.as_py()) for x, y in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(verify, "a bigint, b bigint")


def close_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different lines, by their hashes ``a`` and ``b``, that are near each
    other; they connect every two near lines, directly or through others.

    Of the lines that share a key, each is first compared with the most frequent one. Only
    those that no link has joined to it then meet the others, so the variants of a line
    that thousands of copies have changed are not compared pair by pair.
    """
    groups = _stored(_groups(lines), "line-groups")
    texts = _stored(_line_texts(groups.select("hash").distinct(), lines, docs), "line-texts")
    stars = groups.where("similar AND hash <> centre").select(F.col("hash").alias("a"), F.col("centre").alias("b")).distinct()
    links = _stored(_near_pairs(stars, texts), "line-links")

    roots = components(links).toDF("hash", "root")
    placed = (groups.join(roots, "hash", "left").join(roots.toDF("centre", "home"), "centre", "left")
              .withColumns({"root": F.coalesce("root", "hash"), "home": F.coalesce("home", "centre")})
              .select("key", "hash", "parity", "flips", "root", (F.col("root") != F.col("home")).alias("apart"),
                      (F.col("hash") == F.col("centre")).alias("central")))
    one = placed.where("apart").select("key", "hash", "parity", "flips", "root").toDF("k", "a", "x", "f", "r")
    rest = one.join(placed.where("NOT central"), (F.col("k") == F.col("key")) & (F.col("r") != F.col("root"))
                    & (~F.col("apart") | (F.col("a") < F.col("hash"))) & _similar("x", "f", "parity", "flips"))
    return links.union(_near_pairs(rest.select("a", F.col("hash").alias("b")).distinct(), texts))


def _repeats(docs: DataFrame) -> DataFrame:
    """As `repeated_lines`, but each repeated line comes with the place, ``id`` and
    ``line``, of the first line of its class as ``first``."""
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "lines")
    _lines(docs).write.parquet(path)
    lines = spark.read.parquet(path)
    roots = components(close_lines(lines, docs)).toDF("hash", "root")
    placed = lines.select("id", "line", "n_lines", "hash", "check").join(roots, "hash", "left").select(
        "id", "line", "n_lines", F.coalesce("root", "hash").alias("a"),
        F.when(F.col("root").isNull(), F.col("check")).otherwise(0).alias("b"))
    first = (placed.where("line >= 0").groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("first"))
             .where("n > 1").drop("n"))
    again = F.when((F.col("line") >= 0) & (F.struct("id", "line") > F.col("first")),
                   F.struct(F.col("line").cast("int").alias("line"), "first"))
    return placed.join(first, ["a", "b"], "left").groupBy("id").agg(
        F.max("n_lines").alias("n_lines"), F.count_if(F.col("line") >= 0).alias("n_full"),
        F.array_sort(F.collect_set(again)).alias("repeated"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document its number of lines and the numbers, from 0, of those that
    repeat an earlier line, up to a changed word or, from 40 words on, two.

    Earlier means in a document of smaller id, or further up in the same one. Lines
    close to a common line count as one class. Lines of fewer than six words may differ by
    one byte, those of them under `LEAST_BYTES` by none, and blank lines repeat none; ``n_full`` counts the lines that are not blank.
    Only ``doc_id`` and ``text`` are read; a null text has no lines, a null id is
    replaced by a hash of the text, and rows of one id are one document.
    """
    return _repeats(docs).withColumn("repeated", F.col("repeated.line"))


def _copied_whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents that repeat more than half of their lines, most of them from one earlier
    document that the whole text resembles, as ``id`` and ``source``."""
    spark = docs.sparkSession
    sources = (found.where("2 * size(repeated) > n_full")
               .select("id", F.size("repeated").alias("n"), F.explode("repeated.first.id").alias("source"))
               .where("source <> id").groupBy("id", "source", "n").count().where("2 * count > n").select("id", "source"))
    path = scratch_path(spark, "line-sources")
    sources.write.parquet(path)
    sources = spark.read.parquet(path)
    wanted = sources.select("id").union(sources.select("source")).distinct()
    texts = docs.select(document_id().alias("id"), "text").join(wanted, "id", "left_semi")
    return alike(sources.toDF("a", "b"), texts, "bigint").distinct().toDF("id", "source")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that repeat earlier ones; all columns stay, with
    ``n_chars``, where there is one, set anew for changed texts.

    A document that is a copy of an earlier one as a whole keeps the lines that it
    shares with it, each once, for a comparison of whole documents to judge: cutting
    them would leave shreds that nothing resembles.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "repeats")
    _repeats(docs).where("size(repeated) > 0").write.parquet(path)
    found = spark.read.parquet(path)
    shared = (found.join(_copied_whole(found, docs), "id").select("id", "source", F.explode("repeated").alias("r"))
              .where("r.first.id = source").groupBy("id", "r.first").agg(F.min("r.line").alias("line"))
              .groupBy("id").agg(F.collect_list("line").alias("shared")))
    gone = found.join(shared, "id", "left").select(F.col("id").alias("_id"), F.array_except(
        "repeated.line", F.coalesce("shared", F.array().cast("array<int>"))).alias("_gone")).where("size(_gone) > 0")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for text, left_out in zip(texts, numbers):
            text, left_out = text.as_py(), set(left_out.as_py() or ())
            if left_out and text:
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in left_out)
            out.append(text)
        return pa.array(out, pa.string())

    joined = docs.withColumn("_id", document_id()).join(gone, "_id", "left")
    changed = joined.withColumn("text", cut("text", "_gone"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(
            F.col("_gone").isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The repeated lines of every document."""
    found = repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", F.size("repeated").cast("bigint").alias("n_repeated"), "repeated")
