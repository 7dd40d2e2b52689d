"""Best-fit packing of tokenized documents into sequences of fixed size by a
grouping genetic algorithm.

Documents are dealt at random to blocks of bounded size. Several islands evolve
packings of each block: a crossover injects whole well-filled sequences of one
parent into another, dissolves the sequences that hold the same documents, and
best-fits what that displaced. After each epoch the best packing of an island
migrates to its neighbour. The best packing of a block over all islands is kept.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.word_ids import WordTokenizer, tokenizer_path
from eventlens.session import scratch_path, ship_package

SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_PIECES = 16_384
ISLANDS = 3
EPOCHS = 2
CROSSOVERS = 6


def best_fit(lengths: list[int], free: dict[int, list[int]], bins: int, size: int) -> tuple[list[int], int]:
    """Puts each length, in the given order, into the fullest bin that takes it.

    ``free`` maps free space to the bins that have it and is used up. Returns
    each length's bin and the number of bins after new ones were opened."""
    mask = sum(1 << space for space in free)
    placed = []
    for n in lengths:
        above = mask >> n
        if above:
            space = n + (above & -above).bit_length() - 1
            here = free[space]
            chosen = here.pop()
            if not here:
                del free[space]
                mask ^= 1 << space
        else:
            space, chosen = size, bins
            bins += 1
        placed.append(chosen)
        rest = space - n
        if rest in free:
            free[rest].append(chosen)
        else:
            free[rest] = [chosen]
            mask |= 1 << rest
    return placed, bins


def fitness(bins: np.ndarray, lengths: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer bins are better, then bins that are unevenly full; lower is better."""
    fill = np.bincount(bins, lengths)
    fill = fill[fill > 0]
    return len(fill), -float(((fill / size) ** 2).sum())


def crossover(ours: np.ndarray, theirs: np.ndarray, lengths: np.ndarray, size: int,
              rng: np.random.Generator) -> np.ndarray:
    """A child of two packings that holds some of ``theirs``' fullest bins whole."""
    fill = np.bincount(theirs, lengths)
    full = np.flatnonzero(fill >= np.quantile(fill[fill > 0], 0.5))
    taken = np.zeros(len(fill), dtype=bool)
    taken[rng.choice(full, max(1, len(full) // 3), replace=False)] = True
    injected = taken[theirs]
    dissolved = np.zeros(ours.max() + 1, dtype=bool)
    dissolved[ours[injected]] = True
    kept = ~injected & ~dissolved[ours]
    child = np.empty_like(ours)
    child[injected] = np.unique(theirs[injected], return_inverse=True)[1]
    bins = int(taken.sum())
    child[kept] = bins + np.unique(ours[kept], return_inverse=True)[1]
    bins = int(child[injected | kept].max()) + 1
    rest = np.flatnonzero(~injected & ~kept)
    rest = rest[np.argsort(-lengths[rest] * rng.uniform(0.9, 1, len(rest)), kind="stable")]
    free: dict[int, list[int]] = {}
    fill = np.bincount(child[injected | kept], lengths[injected | kept], bins).astype(int)
    for b, used in enumerate(fill.tolist()):
        if used < size:
            free.setdefault(size - used, []).append(b)
    child[rest] = best_fit(lengths[rest].tolist(), free, bins, size)[0]
    return child


def evolve(lengths: np.ndarray, elites: list[np.ndarray], seed: int, size: int = SEQUENCE_TOKENS,
           crossovers: int = CROSSOVERS) -> np.ndarray:
    """Evolves packings of ``lengths`` from the given ones, or from fresh ones, and
    returns the best. Stops as soon as no packing could have fewer bins."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // size)
    population = list(elites)
    while len(population) < 3:
        noise = rng.uniform(0.8, 1, len(lengths)) if population or seed % ISLANDS else 1
        order = np.argsort(-lengths * noise, kind="stable")
        packing = np.empty(len(lengths), dtype=np.int64)
        packing[order] = best_fit(lengths[order].tolist(), {}, 0, size)[0]
        population.append(packing)
        if packing.max() + 1 == least:
            return packing
    scores = [fitness(p, lengths, size) for p in population]
    for _ in range(crossovers):
        if min(scores)[0] == least:
            break
        a, b = rng.permutation(len(population))[:2]
        child = crossover(population[a], population[b], lengths, size, rng)
        score = fitness(child, lengths, size)
        worst = scores.index(max(scores))
        if score < scores[worst]:
            population[worst], scores[worst] = child, score
    return population[scores.index(min(scores))]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    ``pieces`` has unique numbers ``piece_no`` and a ``length``, and is read from
    a stored table. Pieces of full size get a sequence of their own at once.
    Every piece is placed; pieces in a sequence lie gapless from offset 0.
    """
    ship_package(pieces.sparkSession)
    loose = pieces.where(F.col("length") < size)
    blocks = -(-loose.count() // BLOCK_PIECES)
    if not blocks:
        return pieces.withColumns({"sequence_id": F.col("piece_no"), "offset": F.lit(0).cast("bigint")})
    state = loose.select(F.pmod(F.xxhash64("piece_no"), F.lit(blocks)).alias("block"), "piece_no", "length",
                         F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                         F.lit(0).alias("origin"), F.lit(-1).cast("bigint").alias("bin"))
    schema = "block bigint, piece_no bigint, length bigint, island int, origin int, bin bigint"

    def epoch(number: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["origin", "piece_no"], ignore_index=True)
            packings = [part["bin"].to_numpy() for _, part in rows.groupby("origin")]
            rows = rows.iloc[:len(packings[0])].copy()
            known = [p for p in packings if p[0] >= 0]
            seed = (int(key[0]) * EPOCHS + number) * ISLANDS + int(key[1])
            rows["bin"] = evolve(rows["length"].to_numpy(), known, seed, size)
            return rows
        return run

    for number in range(EPOCHS):
        if number:  # the best of each island also goes to the next one
            state = state.select("block", "piece_no", "length", "bin", F.explode(F.array(
                F.struct("island", F.lit(0).alias("origin")),
                F.struct(((F.col("island") + 1) % ISLANDS).alias("island"), F.lit(1).alias("origin")))).alias("to"),
            ).select("block", "piece_no", "length", "to.island", "to.origin", "bin")
        state = state.groupBy("block", "island").applyInPandas(epoch(number), schema)

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        islands = [part for _, part in rows.groupby("island")]
        best = min(islands, key=lambda p: fitness(p["bin"].to_numpy(), p["length"].to_numpy(), size))
        best = best.sort_values(["bin", "piece_no"])
        ends = best.groupby("bin")["length"].cumsum()
        return pd.DataFrame({"piece_no": best["piece_no"], "offset": ends - best["length"],
                             "sequence_id": (best["block"] + 1) * -BLOCK_PIECES * 1024 - best["bin"]})

    placed = state.groupBy("block").applyInPandas(finish, "piece_no bigint, offset bigint, sequence_id bigint")
    return pieces.join(placed, "piece_no", "left").withColumns({
        "sequence_id": F.coalesce("sequence_id", "piece_no"), "offset": F.coalesce("offset", F.lit(0).cast("bigint"))})


def token_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenizes documents, ends each with `END_ID`, and cuts only those longer than
    ``size`` into pieces. A null text is empty and gives one piece of one token."""
    ship_package(docs.sparkSession)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

    def cut(batches):
        tokenizer = WordTokenizer.ready(definition)
        for batch in batches:
            rows, kept = [], []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encoded(batch.column("text"))):
                ids = np.append(ids, END_ID).astype("<u4")
                for start in range(0, len(ids), size):
                    some = ids[start:start + size]
                    rows.append((doc, start // size, start, len(some), zlib.crc32(some.tobytes())))
                    if with_ids:
                        kept.append(some.astype(np.int32))
            columns = list(zip(*rows)) if rows else [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32()] + [pa.int64()] * 3)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, schema + ", ids array<int>" * with_ids)


def packed(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenizes, cuts and packs documents; one row for each piece, with its token ids if wanted.

    Only ``doc_id`` and ``text`` are read. Repeated rows are packed as often as
    they stand there. The pieces are stored under the checkpoint folder, so a lost
    executor costs no second tokenization.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    pieces = token_pieces(docs, definition, size, with_ids)
    pieces.withColumn("piece_no", F.monotonically_increasing_id()).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), size).drop("piece_no")


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    with open(tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    return packed(spark.read.parquet(f"{tables}/documents.parquet"), definition)
