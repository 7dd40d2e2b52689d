"""Near duplicates by DartMinHash signatures, verified exactly.

A text is a weighted set of phrases of five words; a phrase's weight is how often
it occurs. Each unit of weight is a strip at which hashed darts are thrown, and a
signature keeps the earliest dart of each coordinate. Texts alike in all four
coordinates of one of 16 bands share a bucket. Within a bucket every text is
compared with one centre. Texts that this has not joined are compared with the others
of the bucket, so the short cut loses no link. Two texts are read side by side only
if their signatures agree well enough, and in the second step only if longer signatures
do too and they could be alike at all: phrases that no other open text has cannot be shared.
Links of at least 0.8 weighted Jaccard similarity join texts into classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import components
from eventlens.llm.words import Words, mix, slices, split_words, window_hashes
from eventlens.session import scratch_path, ship_package

PHRASE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4
# Coordinates two signatures must share before texts are compared: with similarity
# 0.8 fewer than this agree about once in 20,000 pairs.
LEAST_AGREEING = 38
# Texts that no centre has joined get a longer signature too: this many blocks of
# BANDS * ROWS coordinates, of which as many must agree (missed once in 20,000 as well).
BLOCKS = 4
LEAST_AGREEING_LONG = 179


def phrases(texts: pa.Array, seed: int = 0) -> tuple[np.ndarray, np.ndarray, Words]:
    """One hash for each unit of weight, its text, and the words. The nth occurrence
    of a phrase has a hash of its own. A text of fewer words is a single phrase."""
    words = split_words(texts)
    hashes = words.hashes(seed)
    counts = words.counts
    # Short texts are filled up with a mark that is no word.
    short = np.flatnonzero((counts > 0) & (counts < PHRASE_WORDS))
    gaps = np.repeat(words.first[short + 1], PHRASE_WORDS - counts[short])
    hashes = np.insert(hashes, gaps, np.uint64(0))
    counts = np.where((counts > 0) & (counts < PHRASE_WORDS), PHRASE_WORDS, counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    found = window_hashes(hashes, PHRASE_WORDS)
    whole = owner[PHRASE_WORDS - 1:] == owner[:len(found)] if len(found) else np.zeros(0, dtype=bool)
    found, owner = found[whole], owner[:len(whole)][whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    occurrence = np.arange(len(found)) - np.repeat(at, np.diff(np.append(at, len(found))))
    again = occurrence > 0
    found[again] = mix(found[again] + occurrence[again].astype(np.uint64))
    return found, owner, words


def signatures(strips: np.ndarray, owner: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The signature of each text; a row of zeros for one without phrases.

    Darts arrive at each strip as a Poisson process, so the darts below a limit are
    the same for every text that holds the strip. A text takes darts until each
    coordinate has one."""
    out = np.zeros((texts, size), dtype=np.uint32)
    weight = np.bincount(owner, minlength=texts)
    limit = (size * np.log(size) + 2 * size) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        active = open_texts[owner]
        strip, text = strips[active], owner[active]
        time, turn, darts = np.zeros(len(strip)), 0, []
        while len(strip):
            turn += 1
            dart = mix(strip + np.uint64(turn * 0x632BE59BD9B4E019 % (1 << 64)))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            near = time < limit[text]
            strip, text, time, dart = strip[near], text[near], time[near], dart[near]
            darts.append((text, time, mix(dart)))
        text, time, dart = (np.concatenate(c) for c in zip(*darts))
        place = text * size + (dart % np.uint64(size)).astype(np.int64)
        order = np.lexsort((time, place))
        place, dart = place[order], dart[order]
        first = np.append(True, place[1:] != place[:-1]) if len(place) else np.zeros(0, dtype=bool)
        out.ravel()[place[first]] = (dart[first] >> np.uint64(32)).astype(np.uint32)
        filled = np.bincount(place[first] // size, minlength=texts) == size
        open_texts &= ~filled
        limit[open_texts] *= 2
    return out


def bit_planes(table: np.ndarray) -> np.ndarray:
    """The lowest eight bits of each signature's coordinates as eight 64-bit numbers for
    every 64 of them: the first holds the lowest bit of each coordinate, and so on."""
    texts, table = len(table), table.reshape(-1, BANDS * ROWS)
    bits = (table[:, None, :] >> np.arange(8, dtype=np.uint32)[None, :, None]) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.int64).reshape(texts, -1)


def agreeing(x: str, y: str, blocks: int = 1) -> Column:
    """In how many coordinates two signatures agree, from their bit planes. Others agree
    by chance once in 256, so the count is never too low."""
    count = F.lit(blocks * BANDS * ROWS)
    for block in range(blocks):
        apart = F.lit(0).cast("bigint")
        for i in range(8 * block, 8 * block + 8):
            apart = apart.bitwiseOR(F.col(x)[i].bitwiseXOR(F.col(y)[i]))
        count = count - F.bit_count(apart)
    return count


def text_keys(words: Words) -> list[bytes]:
    """16 bytes for each text that stand for its sequence of words."""
    keys = []
    for seed in (1, 2):
        hashes = words.hashes(seed)
        place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + mix(place.astype(np.uint64))))])
        keys.append(mix(total[words.first[1:]] - total[words.first[:-1]] + words.counts.astype(np.uint64)))
    raw = np.stack(keys, axis=1).astype(">u8").tobytes()
    return [raw[i:i + 16] for i in range(0, len(raw), 16)]


def document_id() -> Column:
    """The document's id; a row without one is known by its text."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _signed(docs: DataFrame) -> DataFrame:
    def sign(batches):
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                strips, owner, words = phrases(part.column("text"))
                table = signatures(strips, owner, b - a)
                bands = mix(mix(table[:, 0::2].astype(np.uint64) << np.uint64(32) | table[:, 1::2]))
                bands = mix(bands[:, 0::2] + mix(bands[:, 1::2] + np.arange(BANDS, dtype=np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(text_keys(words), pa.binary()),
                     pa.array(np.bincount(owner, minlength=b - a)),
                     _lists(bands), _lists(bit_planes(table))],
                    ["id", "node", "weight", "bands", "planes"])

    return docs.select(document_id().alias("id"), "text").mapInArrow(
        sign, "id bigint, node binary, weight bigint, bands array<bigint>, planes array<bigint>")


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts; 0 where both are empty."""
    n = len(left)
    (a, owner_a, _), (b, owner_b, _) = phrases(left), phrases(right)
    found, owner = np.concatenate([a, b]), np.concatenate([owner_a, owner_b])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    shared = np.bincount(owner[1:][(found[1:] == found[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    return shared / np.maximum(np.bincount(owner, minlength=n) - shared, 1)


def alike(pairs: DataFrame, texts: DataFrame, key: str = "binary") -> DataFrame:
    """The pairs ``a``, ``b``, of type ``key``, whose texts are similar enough."""
    def compare(batches):
        for batch in batches:
            for i, j in slices(batch.column("left")):
                part = batch.slice(i, j - i)
                same = similarities(part.column("left"), part.column("right")) >= SIMILARITY
                yield part.select(["a", "b"]).filter(pa.array(same))

    left, right = texts.toDF("a", "left"), texts.toDF("b", "right")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        compare, f"a {key}, b {key}")


def _lone_phrases(texts: DataFrame) -> DataFrame:
    """For each ``node``, known by its hash ``mark``, the weight ``lone`` of the phrases
    that no other text of ``texts`` has."""
    def phrase_rows(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                strips, owner, _ = phrases(part.column("text"))
                marks = part.column("mark").to_numpy()
                for at in range(0, len(strips), 1 << 17):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(strips[at:at + (1 << 17)].view(np.int64)), pa.array(marks[owner[at:at + (1 << 17)]])],
                        ["phrase", "mark"])

    rows = texts.select(F.xxhash64("node").alias("mark"), "text").mapInArrow(phrase_rows, "phrase bigint, mark bigint")
    return (rows.groupBy("phrase").agg(F.count("*").alias("n"), F.min("mark").alias("mark")).where("n = 1")
            .groupBy("mark").agg(F.count("*").alias("lone")))


def _long_signatures(texts: DataFrame) -> DataFrame:
    """For each ``node`` the bit planes ``long`` of a signature of more coordinates,
    drawn independently of the first."""
    def sign(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                strips, owner, _ = phrases(part.column("text"), seed=3)
                table = signatures(strips, owner, j - i, BLOCKS * BANDS * ROWS)
                yield pa.RecordBatch.from_arrays([part.column("node"), _lists(bit_planes(table))], ["node", "long"])

    return texts.mapInArrow(sign, "node binary, long array<bigint>")


def near_links(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that join all different texts at least `SIMILARITY` alike that share a bucket.

    ``nodes`` has one row for each text: ``node``, an ``id`` that has it, ``weight``,
    ``bands`` and ``planes`` of its signature."""
    spark = nodes.sparkSession
    members = nodes.where("weight > 0").select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    path = scratch_path(spark, "buckets")
    members.join(sizes, "bucket").write.parquet(path)
    shared = spark.read.parquet(path)
    # A text that others were made from meets more of them than they meet each other.
    company = shared.groupBy("node").agg(F.sum("n").alias("met"))
    centres = shared.join(company, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    path = scratch_path(spark, "centres")
    shared.drop("n").join(centres, "bucket").write.parquet(path)
    shared = spark.read.parquet(path)

    wanted = nodes.select("node", "id").join(shared.select("node").distinct(), "node", "left_semi")
    found = wanted.join(docs.select(document_id().alias("id"), "text"), "id").select("node", "text")

    def own(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                keys = text_keys(split_words(part.column("text")))
                yield part.filter(pa.array([k == n for k, n in zip(keys, part.column("node").to_pylist())], pa.bool_()))

    texts_path = scratch_path(spark, "texts")
    found.mapInArrow(own, "node binary, text string").dropDuplicates(["node"]).write.parquet(texts_path)
    texts = spark.read.parquet(texts_path)

    stars = shared.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    planes = nodes.select("node", "planes")
    stars = (stars.join(planes.toDF("a", "x"), "a").join(planes.toDF("b", "y"), "b")
             .where(agreeing("x", "y") >= LEAST_AGREEING).select("a", "b"))
    links_path = scratch_path(spark, "stars")
    alike(stars, texts).write.parquet(links_path)
    links = spark.read.parquet(links_path)

    # Texts that the stars have joined already need no further comparison. Of two texts
    # of one bucket that are still apart, one at least is apart from the centre.
    roots_path = scratch_path(spark, "roots")
    components(links).write.parquet(roots_path)
    roots = spark.read.parquet(roots_path)
    placed = (shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
              .join(roots.toDF("centre", "middle"), "centre", "left").withColumn("middle", F.coalesce("middle", "centre")))
    open_buckets = placed.where("root <> middle").select("bucket").distinct()
    path = scratch_path(spark, "open")
    placed.join(open_buckets, "bucket", "left_semi").write.parquet(path)
    placed = spark.read.parquet(path)
    # What two texts share is at most what each has in common with any open text, and
    # must be at least this part of their weights together.
    apart = texts.join(placed.select("node").distinct(), "node", "left_semi")
    path = scratch_path(spark, "common")
    (nodes.withColumn("mark", F.xxhash64("node")).join(_lone_phrases(apart), "mark")
     .select("node", "lone").write.parquet(path))
    common = (nodes.select("node", "weight", "bands", "planes").join(spark.read.parquet(path), "node", "left")
              .withColumn("common", F.col("weight") - F.coalesce("lone", F.lit(0)))
              .where(F.col("common") >= SIMILARITY * F.col("weight") - 1e-6).drop("lone"))
    path = scratch_path(spark, "long")
    _long_signatures(apart.join(common.select("node"), "node", "left_semi")).write.parquet(path)
    left = (placed.join(common.join(spark.read.parquet(path), "node"), "node")
            .withColumn("open", F.col("root") != F.col("middle")))
    columns = ["bucket", "node", "root", "open", "weight", "common", "bands", "planes", "long"]
    rest = left.where("open").select(*[F.col(c).alias(f"{c}_a") for c in columns])
    others = left.where("node <> centre").select(*[F.col(c).alias(f"{c}_b") for c in columns])
    possible = (F.least("common_a", "common_b") * (1 + SIMILARITY)
                >= SIMILARITY * (F.col("weight_a") + F.col("weight_b")) - 1e-6)
    # Two texts meet in each bucket that they share, and twice if both are open there;
    # the pair is made once, in the first of these buckets.
    once = ((~F.col("open_b") | (F.col("node_a") < F.col("node_b")))
            & (F.array_intersect("bands_a", "bands_b")[0] == F.col("bucket_a")))
    more = rest.join(others, (F.col("bucket_a") == F.col("bucket_b")) & (F.col("root_a") != F.col("root_b"))
                     & possible & (agreeing("planes_a", "planes_b") >= LEAST_AGREEING)
                     & (agreeing("long_a", "long_b", BLOCKS) >= LEAST_AGREEING_LONG) & once).select(
        F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    return roots.toDF("a", "b").union(alike(more, texts))


def near_classes(docs: DataFrame) -> DataFrame:
    """The class of each document: ``id``, ``class_id`` (the least id in the class) and
    ``class_size``, one row for each row of ``docs``.

    Texts with the same words are copies, those without any words too. Only
    ``doc_id`` and ``text`` are read; a null text is empty, and a null id is
    replaced by a hash of the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "signatures")
    _signed(docs).write.parquet(path)
    signed = spark.read.parquet(path)
    copies = signed.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    path = scratch_path(spark, "nodes")
    signed.join(copies.drop("n"), ["node", "id"]).dropDuplicates(["node"]).write.parquet(path)
    nodes = spark.read.parquet(path)
    roots = components(near_links(nodes, docs))
    placed = copies.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = placed.groupBy("root").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    return signed.select("id", "node").join(
        placed.join(classes, "root").select("node", "class_id", "class_size"), "node").drop("node")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least id; all columns stay."""
    kept = near_classes(docs).select(F.col("class_id").alias("_kept_id")).distinct()
    keyed = docs.withColumn("_kept_id", document_id())
    return keyed.join(kept, "_kept_id", "left_semi").dropDuplicates(["_kept_id"]).drop("_kept_id")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_classes(docs).select(F.col("id").alias("doc_id"), "class_id", "class_size")
