"""Quality rules: fixed limits on document statistics, then gradient-boosted
trees over the same statistics.

The trees learn from documents labelled good (1) or bad (0). Statistics that
can only speak against a text (symbols, repeated lines, repeated phrases) are
monotone: more of them never raises a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import boosting
from eventlens.llm.words import (mix, slices, span_hashes, split_words, text_bytes, whole_windows,
                                 window_hashes)
from eventlens.session import ship_package

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_letters", "n_distinct_words", "n_stops")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Labelled documents that the trees learn from, at most; taken in the order of a hash of their id.
TRAINING_ROWS = 20_000
# Direction in which each feature of `features` may move the score; 0 leaves it free.
MONOTONE = [0, 0, -1, -1, -1, 0, 1, 0, 0]
# A document goes when the odds that it is good are below 1 to 4.
CUT_LOG_ODDS = float(np.log(0.25))


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marks are set between consecutive offsets."""
    total = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _distinct(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """The number of different hashes of each text."""
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return np.bincount(owner[order][new], minlength=texts)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of `STATISTICS` for each text; all zero for a null or empty one."""
    words = split_words(texts)
    data, offsets = text_bytes(texts)
    n = len(texts)
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[0x21:0x80] = 1
    kinds[0xC0:] = 3
    kinds[[*range(0x00, 0x09), *range(0x0E, 0x20)]] = 1
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] |= 2
    kinds[list(SYMBOLS.encode())] |= 4
    kinds[list(b".!?")] |= 8
    kind = kinds[data]

    breaks = np.flatnonzero(data == 0x0A)
    start = np.union1d(offsets[:-1], breaks + 1)
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[np.maximum(end - 1, 0)] == 0x0A) if len(start) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    line_owner = np.searchsorted(offsets, start, side="right") - 1
    n_lines = np.bincount(line_owner, minlength=n)

    hashes, owner = words.hashes(), words.text_of()
    inside = whole_windows(words, REPEAT_WINDOW)
    phrases = window_hashes(hashes, REPEAT_WINDOW)
    covered = np.zeros(len(hashes) + 1, dtype=np.int32)
    at = np.flatnonzero(inside)
    if len(at):
        keys = phrases[at] ^ mix(owner[at].astype(np.uint64))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        twice = at[count[which] > 1]
        covered[twice] += 1
        np.subtract.at(covered, twice + REPEAT_WINDOW, 1)
    covered = np.cumsum(covered[:-1]) > 0
    return np.stack([
        words.counts, _per_text(kind & 1, offsets), _per_text(kind & 4 > 0, offsets),
        n_lines - _distinct(line_owner, span_hashes(data, start, end), n), _per_text(covered, words.first),
        n_lines, _per_text(kind & 2 > 0, offsets), _distinct(owner, hashes, n),
        _per_text(kind & 8 > 0, offsets)], axis=1).astype(np.int64)


def features(statistics: np.ndarray) -> np.ndarray:
    """Shares and means that do not depend on a text's length, and its length in words."""
    s = {name: statistics[:, i].astype(float) for i, name in enumerate(STATISTICS)}
    words, chars, lines = (np.maximum(s[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words,
                     s["n_dup_lines"] / lines, s["n_repeat_words"] / words, words / lines,
                     s["n_letters"] / chars, s["n_distinct_words"] / words, s["n_stops"] / words], axis=1)


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Too short, or more than a fifth of the words in phrases that the text repeats."""
    words, repeated = (statistics[:, STATISTICS.index(k)] for k in ("n_words", "n_repeat_words"))
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def _all_statistics(texts: pa.Array) -> np.ndarray:
    parts = [text_statistics(texts.slice(a, b - a)) for a, b in slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)), dtype=np.int64)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Forest | None:
    """Fits the trees to at most ``rows`` labelled documents.

    Labels that are null or neither 0 nor 1 are left out, and so are documents
    labelled both ways. None when the labels do not show both kinds.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
              .where("low = high").select("doc_id", F.col("low").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batches):
        for batch in batches:
            table = features(_all_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), *(pa.array(c) for c in table.T)],
                ["quality", *(f"f{i}" for i in range(len(MONOTONE)))])

    schema = "quality int, " + ", ".join(f"f{i} double" for i in range(len(MONOTONE)))
    found = known.mapInArrow(measure, schema).toPandas()
    found = found.sort_values(list(found.columns)).to_numpy(float)
    if len(np.unique(found[:, 0])) < 2:
        return None
    return boosting.fit(found[:, 1:], found[:, 0], MONOTONE)


def judged(docs: DataFrame, labels: DataFrame, name: str = "quality") -> DataFrame:
    """Adds to each document a struct column ``name`` with its statistics,
    ``base_failed`` and ``kept``.

    A null text counts as empty and fails the base rules. Without usable labels
    the base rules alone decide. Repeated rows are judged alike.
    """
    ship_package(docs.sparkSession)
    forest = train(docs, labels)

    @F.arrow_udf("struct<" + ", ".join(f"{k}: bigint" for k in STATISTICS)
                 + ", base_failed: boolean, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        table = _all_statistics(texts)
        failed = base_failed(table)
        good = ~failed
        if forest is not None and good.any():
            good[good] = forest.score(features(table[good])) >= CUT_LOG_ODDS
        return pa.StructArray.from_arrays(
            [*(pa.array(c) for c in table.T), pa.array(failed), pa.array(good)],
            [*STATISTICS, "base_failed", "kept"])

    return docs.withColumn(name, judge("text"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    return judged(docs, labels, "_quality").where("_quality.kept").drop("_quality")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics, base verdict and final verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return judged(docs.select("doc_id", "text"), labels, "q").select(
        "doc_id", *(f"q.{k}" for k in STATISTICS[:5]), "q.base_failed", "q.kept")
