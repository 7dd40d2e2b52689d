"""Toxicity scores of texts whose writers may hide words from simple filters.

Hidden words are seen as sent through a noisy channel that writes letters as digits or
signs, stretches them or spaces them out. For each such span the letters it may stand
for form a lattice, and a Viterbi search under a character language model of all
documents finds the likeliest original ("1d10t", "i d i o t" and "idiooot" all give
"idiot"). The score is then a logistic regression on the restored text: words and
beginnings of words are weighted by how much likelier they make the label among
the labelled documents, and a text counts by its strongest ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.unit_ids import UnitTable
from eventlens.llm.words import slices, span_hashes, split_words, text_bytes
from eventlens.session import ship_package

# Signs that can stand for letters.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "+": "t", "€": "e", "£": "l"}
# Single signs with white space or marks between them, and one sign or a run of it with the gap before.
SPREAD = re.compile(r"[^\s.\-_*~|](?:[\s.\-_*~|]+[^\s.\-_*~|])+")
SIGNS = re.compile(r"([\s.\-_*~|]*)(([^\s.\-_*~|])\3*)")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
# Costs, as log probabilities, of a stretched letter, of a letter read for a sign, of a
# second word in a spaced-out span.
STRETCHED, DISGUISED, NEW_WORD = -1.0, -0.5, -4.0
# Longer spans are decoded in parts of this many characters.
WINDOW = 64
CLASSES = 28  # 0: between words, 1 to 26: letters, 27: any other letter

BUCKETS = 1 << 20  # of hashed words and beginnings
BEGINNINGS = (3, 4, 5)
PRIOR = 2.0
STRONGEST = (4, 12)
# Labelled documents that weights are learned from, at most; taken in the order of a hash of their id.
TRAINING_ROWS = 20_000


def character_counts(texts: pa.Array) -> np.ndarray:
    """How often each three successive character classes stand in the texts."""
    kinds = np.zeros(256, dtype=np.int32)
    kinds[0x41:0x5B] = kinds[0x61:0x7B] = np.arange(1, 27)
    kinds[0xC0:] = 27
    data = text_bytes(texts)[0]
    some = kinds[data[(data & 0xC0) != 0x80]]
    if len(some) < 3:
        return np.zeros(CLASSES ** 3, dtype=np.int64)
    return np.bincount((some[:-2] * CLASSES + some[1:-1]) * CLASSES + some[2:], minlength=CLASSES ** 3)


def language_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a character class after two others, counted over all texts."""
    def count(batches: Iterable[pa.RecordBatch]):
        total = np.zeros(CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for a, b in slices(batch.column("text")):
                total += character_counts(batch.column("text").slice(a, b - a))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["code", "n"])

    rows = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n")).toPandas()
    counts = np.zeros(CLASSES ** 3)
    counts[rows.iloc[:, 0].to_numpy(int)] = rows.iloc[:, 1].to_numpy(float)
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    # Rare pairs lean on what follows the second character alone.
    single = counts.sum(axis=0) + 1
    single /= single.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * single) / (counts.sum(axis=2, keepdims=True) + 5))


def _class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def lattice(span: str) -> list[list[tuple[str, float]]]:
    """For each sign of a span in lower case, with the gap before it, what it may stand for and at what cost."""
    spread = SPREAD.fullmatch(span) is not None
    steps = []
    for gap, run, sign in SIGNS.findall(span):
        n = len(run)
        if sign in DISGUISES:
            readings = [(letter * k, DISGUISED + STRETCHED * (k != n))
                        for letter in DISGUISES[sign] for k in {1, min(n, 2)}]
        elif n > 2 and sign.isalpha():
            readings = [(sign, STRETCHED), (sign * 2, STRETCHED)]
        else:
            readings = [(run, 0.0)]
        if gap:
            apart = [(" " + reading, cost + NEW_WORD * spread) for reading, cost in readings]
            readings = readings + apart if spread else apart
        steps.append(readings)
    return steps


def restore(span: str, model: list) -> str:
    """The likeliest words behind a span in lower case: the best path through its lattice."""
    if len(span) > WINDOW:
        return "".join(restore(span[i:i + WINDOW], model) for i in range(0, len(span), WINDOW))
    states = {(0, 0): (0.0, "")}
    for readings in lattice(span):
        best: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in states.items():
            for reading, cost in readings:
                x, y, total = a, b, score + cost
                for letter in reading:
                    z = _class(letter)
                    total += model[x][y][z]
                    x, y = y, z
                if (x, y) not in best or total > best[x, y][0]:
                    best[x, y] = (total, text + reading)
        states = best
    return max((score + model[a][b][0], text) for (a, b), (score, text) in states.items())[1]


def hidden(word: str) -> bool:
    """Whether a word in lower case, without marks at its ends, mixes letters with signs, or stretches or spreads them."""
    if TRIPLE.search(word):
        return True
    return (not word.isalpha() and any(c.isalpha() for c in word)
            and (any(c in DISGUISES for c in word) or SPREAD.fullmatch(word) is not None))


def restored_words(span: str, model: list) -> list[str]:
    """The words of a span of text, in lower case and restored where they are hidden."""
    span = span.lower().strip("\"'`.,;:!?#*()[]{}<>|-_~=/\\%&^ \t\n\r\v\f")
    if hidden(span):
        span = restore(span, model)
    return re.findall(r"[^\W\d_]+", span)


def word_keys(words: list[str]) -> list[int]:
    """The buckets of the words and their beginnings."""
    return [zlib.crc32(key.encode()) % BUCKETS for word in words
            for key in (f"{word}$", *(word[:n] for n in BEGINNINGS if len(word) > n))]


def spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch as (data, start, end, text number); three or more single characters in a row are one span."""
    words = split_words(texts)
    owner = words.text_of()
    single = np.concatenate([[False], words.end - words.start == 1, [False]])
    joined = single[1:-1] & single[:-2]  # this word and the one before it
    joined[1:] &= owner[1:] == owner[:-1]
    joined[:1] = False
    after = np.append(joined[1:], False)
    alone = joined & ~after & ~np.insert(joined[:-1], 0, False)  # pairs such as "I a" stay apart
    joined &= ~alone
    heads = np.flatnonzero(~joined)
    last = np.append(heads[1:], len(joined)) - 1
    return words.data, words.start[heads], words.end[last] if len(heads) else words.end, owner[heads]


class Reader:
    """Turns texts into buckets of restored words; each distinct span is restored once."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.table = UnitTable(self._encode)

    def _encode(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys = [word_keys(restored_words(u.decode("utf-8", "replace"), self.model)) for u in units]
        return (np.array([k for some in keys for k in some], dtype=np.int64),
                np.array([len(some) for some in keys], dtype=np.int64))

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text number, bucket) pairs of a batch."""
        data, start, end, owner = spans(texts)
        if not len(start):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        _, first = np.unique(span_hashes(data, start, end) ^ (owner.astype(np.uint64) << np.uint64(40)), return_index=True)
        first.sort()
        keys, lengths = self.table.ids(data, start[first], end[first])
        pairs = np.unique(np.repeat(owner[first], lengths) * BUCKETS + keys)
        return pairs // BUCKETS, pairs % BUCKETS


_readers: dict[bytes, Reader] = {}


def reader(model: np.ndarray) -> Reader:
    """One reader for each worker process and model, kept between batches."""
    name = model.tobytes()
    if name not in _readers:
        _readers.clear()
        _readers[name] = Reader(model)
    return _readers[name]


def weight(toxic: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """How much a word in ``toxic`` of ``total`` documents raises the log odds of the label."""
    p = (toxic + PRIOR * share) / (total + PRIOR)
    return np.log(p / (1 - p)) - np.log(share / (1 - share))


def strengths(owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """For each text the sum of its strongest weights, of the next ones, and how many there are."""
    order = np.lexsort((-weights, owner))
    owner, weights = owner[order], weights[order]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    first, last = STRONGEST
    return np.stack([np.bincount(owner, weights * (place < first), texts),
                     np.bincount(owner, weights * ((place >= first) & (place < last)), texts),
                     np.log1p(np.bincount(owner, minlength=texts))], axis=1)


def regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; the first coefficient is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


@dataclass
class Scorer:
    """A fitted model: buckets in order with their weights, and the regression."""

    language: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for a, b in slices(texts):
            owner, keys = reader(self.language).keys(texts.slice(a, b - a))
            at = np.minimum(np.searchsorted(self.buckets, keys), max(len(self.buckets) - 1, 0))
            hit = self.buckets[at] == keys if len(self.buckets) else np.zeros(len(keys), dtype=bool)
            x = strengths(owner[hit], self.weights[at[hit]] if hit.any() else np.zeros(0), b - a)
            odds = self.coefficients[0] + x @ self.coefficients[1:]
            parts.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return np.concatenate(parts)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Scorer:
    """Learns from at most ``rows`` labelled documents; the language model from all of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 and 1 and documents labelled both
    ways are left out. Without labels of both kinds every text gets the same score: the share of
    toxic labels, with one of each kind added."""
    ship_package(docs.sparkSession)
    language = language_model(docs)
    sample = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("high"))
              .where("toxic = high").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")

    def count(batches: Iterable[pa.RecordBatch]):
        """Documents and toxic ones by bucket; the last bucket counts all of them."""
        total, toxic = (np.zeros(BUCKETS + 1, dtype=np.int64) for _ in range(2))
        for batch in batches:
            for a, b in slices(batch.column("text")):
                owner, keys = reader(language).keys(batch.column("text").slice(a, b - a))
                label = np.asarray(batch.column("toxic").slice(a, b - a))
                total += np.bincount(keys, minlength=BUCKETS + 1)
                toxic += np.bincount(keys[label[owner] == 1], minlength=BUCKETS + 1)
                total[-1] += b - a
                toxic[-1] += label.sum()
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found]), pa.array(toxic[found])],
                                         ["bucket", "total", "toxic"])

    counts = (known.mapInArrow(count, "bucket bigint, total bigint, toxic bigint").groupBy("bucket")
              .agg(F.sum("total").alias("total"), F.sum("toxic").alias("toxic"))
              .where((F.col("toxic") > 1) | (F.col("bucket") == BUCKETS)).toPandas().sort_values("bucket").to_numpy(np.int64))
    n, positive = counts[-1, 1:] if len(counts) else (0, 0)
    if not 0 < positive < n:
        share = (positive + 1) / (n + 2)
        return Scorer(language, np.zeros(0, dtype=np.int64), np.zeros(0), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    share = positive / n
    buckets, total, toxic = counts[:-1].T
    weights = weight(toxic, total, share)
    strong = weights > 1
    buckets, total, toxic, weights = buckets[strong], total[strong], toxic[strong], weights[strong]

    def measure(batches: Iterable[pa.RecordBatch]):
        """What the scorer would see if the document itself had not been counted."""
        for batch in batches:
            for a, b in slices(batch.column("text")):
                label = np.asarray(batch.column("toxic").slice(a, b - a))
                owner, keys = reader(language).keys(batch.column("text").slice(a, b - a))
                at = np.searchsorted(buckets, keys)
                at[at == len(buckets)] = 0
                hit = np.flatnonzero(buckets[at] == keys) if len(buckets) else np.zeros(0, dtype=int)
                own, at = owner[hit], at[hit]
                others = toxic[at] - label[own]
                value = weight(others, total[at] - 1, share)
                seen = (others > 0) & (value > 0)
                x = strengths(own[seen], value[seen], b - a)
                yield pa.RecordBatch.from_arrays([pa.array(label), *map(pa.array, x.T)], ["toxic", "a", "b", "c"])

    rows = known.mapInArrow(measure, "toxic int, a double, b double, c double").toPandas().to_numpy(float)
    rows = rows[np.lexsort(rows.T)]
    return Scorer(language, buckets, weights, regression(rows[:, 1:], rows[:, 0]))


def scored(docs: DataFrame, scorer: Scorer, name: str = "toxicity") -> DataFrame:
    """Adds to each document the column ``name``, from 0 to 1; it takes the place of one of that name.

    A null text is scored as an empty one. Rows that repeat are scored alike."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.scores(texts))

    return docs.withColumn(name, score("text"))


def held_out(doc_id) -> Column:
    """Documents whose labels are kept for tests: a fifth, by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned without the labels of the held-out ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    score = F.col("score")
    return (scored(docs.select("doc_id", "text"), train(docs, labels), "score")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    F.when(score >= 0.5, 1).otherwise(0).alias("predicted")))
