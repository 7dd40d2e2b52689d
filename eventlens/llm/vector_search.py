"""Exact nearest rows by inner product, with cover trees over both sides.

Vectors are cut into blocks. A block of candidates and a block of queries are
each indexed by a cover tree: every node knows a centre and the radius that
covers its rows. A pair of nodes is skipped when even the nearest edges of both
could not reach the worst kth score in the query group; leaves that remain are
compared row by row. Every pair of blocks is searched, and the best k per query
over all blocks are the answer, so blocks only bound memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import ship_package

K = 5
QUERY_STEP = 50
SCALE = 256
LEAF_ROWS = 256
BLOCK_ROWS = 10_000


@dataclass
class Node:
    """A centre row, the radius that covers ``rows``, and children unless a leaf."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF_ROWS) -> Node:
    """Indexes points. Children's centres lie more than half the parent's radius
    apart, and each point belongs to the first centre within that distance. Where
    such balls would hold next to nothing, the node stays a leaf."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(axis=0)
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    radius = float(distance.max())
    node = Node(centre, radius, rows, [])
    if len(rows) <= leaf or radius == 0:
        return node
    left, groups = np.arange(len(rows)), []
    while len(left):
        reach = np.sqrt(((own[left] - own[left[0]]) ** 2).sum(axis=1))
        near = reach <= radius / 2
        near[0] = True
        groups.append(left[near])
        left = left[~near]
        if len(groups) > 16 and sum(map(len, groups)) < leaf * len(groups) // 8:
            return _halved(points, node, own, leaf)
    if len(groups) == 1:
        return _halved(points, node, own, leaf)
    node.children = [cover_tree(points, rows[g], leaf) for g in groups]
    return node


def _halved(points: np.ndarray, node: Node, own: np.ndarray, leaf: int) -> Node:
    """Splits a node without clusters at the median distance from its farthest row."""
    far = own[((own - node.centre) ** 2).sum(axis=1).argmax()]
    order = np.argsort(((own - far) ** 2).sum(axis=1), kind="stable")
    half = len(order) // 2
    node.children = [cover_tree(points, node.rows[part], leaf) for part in (order[:half], order[half:])]
    return node


class Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes a score matrix of the query ``rows`` against candidates ``ids``."""
        hit, column = np.nonzero(scores >= self.scores[rows, -1][:, None])
        if not len(hit):
            return
        touched, hit = np.unique(hit, return_inverse=True)
        rows = rows[touched]
        owner = np.concatenate([np.repeat(np.arange(len(rows)), self.k), hit])
        value = np.concatenate([self.scores[rows].ravel(), scores[touched[hit], column]])
        name = np.concatenate([self.ids[rows].ravel(), ids[column]])
        order = np.lexsort((name, -value, owner))
        counts = np.bincount(owner)
        first = np.cumsum(counts) - counts
        chosen = order[(first[:, None] + np.arange(self.k)).ravel()]
        self.scores[rows] = value[chosen].reshape(-1, self.k)
        self.ids[rows] = name[chosen].reshape(-1, self.k)


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int = K) -> Best:
    """The best k of ``points`` for each query by inner product, never a row of the query's own id."""
    best = Best(len(queries), k)
    if not len(queries) or not len(points):
        return best
    stack = [(cover_tree(queries), cover_tree(points))]
    while stack:
        q, p = stack.pop()
        worst = best.scores[q.rows, -1].min()
        bound = (q.centre @ p.centre + q.radius * np.linalg.norm(p.centre) + p.radius * np.linalg.norm(q.centre)
                 + q.radius * p.radius)
        if bound + abs(bound) * 1e-9 + 1e-6 < worst:
            continue
        if q.children and (not p.children or q.radius >= p.radius):
            stack += [(child, p) for child in q.children]
        elif p.children:
            near = sorted(p.children, key=lambda child: float(q.centre @ child.centre))
            stack += [(q, child) for child in near]  # the nearest is searched first
        else:
            scores = queries[q.rows] @ points[p.rows].T
            scores[query_ids[q.rows][:, None] == ids[p.rows][None]] = -np.inf
            best.offer(q.rows, scores, ids[p.rows])
    return best


def packed_blocks(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Vectors (``vec_id``, ``vector``) as blocks of at most ``rows``: ids and 64-bit floats in binary."""
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype("<f8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_numpy().astype("<i8").tobytes()], pa.binary()),
                     pa.array([values.tobytes()], pa.binary())], ["ids", "vectors"])

    return vectors.mapInArrow(pack, "ids binary, vectors binary")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both have ``vec_id`` and ``vector``, without nulls and of one width. Ties go to
    the smaller id. Repeated ids count as separate candidates, but a repeated query
    id is asked once, with its least vector. Each query block meets each block of
    candidates once.
    """
    ship_package(vectors.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    pairs = packed_blocks(vectors).crossJoin(packed_blocks(queries).toDF("query_ids", "queries"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], "<i8") for c in ("ids", "query_ids"))
                points = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                asked = np.frombuffer(row["queries"], "<f8").reshape(len(query_ids), -1)
                best = search(query_ids, asked, ids, points, k)
                found = np.isfinite(best.scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, found.sum(axis=1))), pa.array(best.ids[found]),
                     pa.array(best.scores[found])], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(table: DataFrame) -> DataFrame:
    """Vectors scaled to whole numbers, without null ids, null vectors and those
    that hold a null or a component that is not finite."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest integer inner product."""
    vectors = usable_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    found = nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))
