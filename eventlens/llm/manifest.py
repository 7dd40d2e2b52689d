"""A Merkle manifest of a table: one digest for the whole, a short proof for each row.

The rows of a group (a document's source) are the leaves of a tree in which every
three consecutive nodes have a parent; the groups' roots are the leaves of one more
tree. Each node is labelled with the interval of leaf ranks it covers. Nodes are kept
in blocks of `BLOCK` leaves: a block covers an interval too and holds the nodes of
`LEVELS` levels. An ancestor of a node is the one that covers the node's interval, so a
join on the bucket of that interval's start attaches it. The siblings are what lies in the
parent's interval outside the node's own.

A block has a fixed size and ranks are counted by ranges, so a group that holds a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import scratch_path

FANOUT = 3
LEVELS = 4
BLOCK = FANOUT ** LEVELS
PATH = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows give the same text."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``rank``, from 0, of each row in its group, and ``size``, the rows of the group.

    Rows are dealt to ranges of (group, order), sorted and numbered there and stored; ranks
    follow from the counts of earlier ranges. A null group is a group. Rows that tie in
    ``order`` get ranks in any order."""
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranges = stored(ranges.select("*", F.spark_partition_id().alias("range"),
                                  F.monotonically_increasing_id().alias("place")), "ranges")
    counts = ranges.groupBy(group, "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("own"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col(group).alias("of"), F.col("range").alias("in"), "first",
                           F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"),
                           F.sum("own").over(whole).alias("size"))
    same = F.col(group).eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    return ranges.join(counts, same).withColumn("rank", F.col("before") + F.col("place") - F.col("first")).drop(
        "range", "place", "of", "in", "first", "before")


def _parents(nodes: Column, goes_on: Column) -> Column:
    """The next level: each run of three nodes gives one that covers the run's interval."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))

    def parent(start: Column) -> Column:
        run = F.slice(nodes, start, F.lit(FANOUT))
        return F.struct(F.element_at(run, 1)["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"),
                        digest(F.array_join(F.transform(run, lambda x: x["digest"]), "")).alias("digest"))

    return F.when(goes_on, F.transform(starts, parent)).otherwise(nodes)


def _blocks(nodes: DataFrame, span: int) -> DataFrame:
    """Nodes of one level (tree, lo, hi, digest, size) in blocks that cover ``BLOCK * span`` leaves.

    ``levels`` holds the block's nodes level by level. A tree that fits into one block stops at its root."""
    covers = BLOCK * span
    blocks = nodes.groupBy("tree", F.floor(F.col("lo") / covers).alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("level0"), F.first("size").alias("size"))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        goes_on = (F.col("size") > covers) | (F.size(level) > 1)
        blocks = blocks.withColumn(f"level{k + 1}", _parents(level, goes_on)).withColumn(f"up{k}", goes_on)
    return blocks.select("tree", "bucket", "size",
                         F.array(*[f"level{k}" for k in range(LEVELS + 1)]).alias("levels"),
                         F.array(*[f"up{k}" for k in range(LEVELS)]).alias("ups"))


def _path_in_block(levels: Column, ups: Column, span: int, lo: Column) -> Column:
    """For each level of a block, the siblings left and right of the node that covers leaf rank ``lo``."""
    steps = []
    for k in range(LEVELS):
        nodes = levels[k]
        parent = span * FANOUT ** (k + 1)
        first = F.element_at(nodes, 1)["lo"]
        run = F.slice(nodes, (F.floor((lo - first) / parent) * FANOUT + 1).cast("int"), F.lit(FANOUT))

        def outside(test) -> Column:
            return F.array_join(F.transform(F.filter(run, test), lambda x: x["digest"]), "")

        left, right = outside(lambda x: x["hi"] < lo), outside(lambda x: x["lo"] > lo)
        steps.append(F.when(ups[k], F.array(F.struct(left.alias("left"), right.alias("right"))))
                     .otherwise(F.array().cast(PATH)))
    return F.concat(*steps)


def build(leaves: DataFrame) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Builds the trees of ``leaves`` (tree, rank, digest, size), read from a stored table.

    Returns the blocks of each band of levels, with the leaves that a node of its lowest
    level covers, and the roots (tree, root)."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("tree", F.col("rank").alias("lo"), F.col("rank").alias("hi"), "digest", "size")
    bands, span, roots = [], 1, None
    while not bands or most > span:
        blocks = stored(_blocks(nodes, span), "blocks")
        bands.append((span, blocks))
        span *= BLOCK
        tops = blocks.select("tree", "size", F.element_at("levels", -1)[0].alias("top"))
        done = tops.where(F.col("size") <= span).select("tree", F.col("top.digest").alias("root"))
        roots = done if roots is None else roots.unionByName(done)
        nodes = tops.where(F.col("size") > span).select("tree", "top.lo", "top.hi", "top.digest", "size")
    return bands, roots


def with_path(nodes: DataFrame, blocks: DataFrame, span: int) -> DataFrame:
    """Adds to nodes (tree, lo) the ``path`` from there to the root: for each level the joined
    digests of the siblings to the left and to the right.

    The block whose interval holds a node's is the one with the bucket of its start. ``blocks`` has its
    own way to the root in ``upper``. The root of a tree has no block above it and an empty path."""
    above = blocks.select(F.col("tree").alias("t"), F.col("bucket").alias("b"), "levels", "ups", "upper")
    inside = F.col("tree").eqNullSafe(F.col("t")) & (F.floor(F.col("lo") / (BLOCK * span)) == F.col("b"))
    path = F.concat(_path_in_block(F.col("levels"), F.col("ups"), span, F.col("lo")), "upper")
    return nodes.join(above, inside, "left").withColumn("path", F.coalesce(path, F.array().cast(PATH))).drop(
        "t", "b", "levels", "ups", "upper")


def lowest_blocks(bands: list[tuple[int, DataFrame]]) -> DataFrame:
    """The blocks that hold the leaves, with their way to the root in ``upper``."""
    blocks = bands[-1][1].withColumn("upper", F.array().cast(PATH))
    for (span, lower), (above, _) in zip(bands[-2::-1], bands[:0:-1]):
        lower = with_path(lower.withColumnsRenamed({"levels": "own", "ups": "goes"}).withColumn(
            "lo", F.col("bucket") * BLOCK * span), blocks, above)
        blocks = lower.withColumnsRenamed({"own": "levels", "goes": "ups", "path": "upper"}).drop("lo")
    return blocks


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, step: digest(F.concat(step["left"], below, step["right"])))


def proof_digest(path: Column) -> Column:
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def manifest(rows: DataFrame, group: str, key: str, leaf: Column, other_leaf: Column) -> DataFrame:
    """For every row its ``leaf``, ``subroot``, ``root``, ``path`` and ``other_leaf``.

    Leaves ascend by ``key`` in their group, groups by their bytes with null first. Equal keys are
    ordered by their digests. An empty table gives no rows. ``other_leaf`` is carried along for checks."""
    leaves = stored(rows.select(F.col(key).alias("key"), F.col(group).alias("tree"), leaf.alias("digest"),
                                other_leaf.alias("other_leaf")), "digests")
    leaves = stored(ranked(leaves, "tree", ["key", "digest"]), "leaves")
    bands, subroots = build(leaves)

    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    groups = stored(ranked(groups, "tree", ["group"]), "groups")
    group_bands, root = build(groups)
    tops = with_path(groups.withColumn("lo", F.col("rank")), lowest_blocks(group_bands), 1).join(root, "tree").select(
        "group", F.col("digest").alias("subroot"), "root", F.col("path").alias("last"))

    blocks = lowest_blocks(bands)
    found = with_path(leaves.withColumn("lo", F.col("rank")), blocks, 1)
    return (found.join(tops, F.col("tree").eqNullSafe(F.col("group")))
            .select("key", "group", F.col("digest").alias("leaf"), "other_leaf", "subroot", "root",
                    F.concat("path", "last").alias("path")))


def document_leaf(text: Column) -> Column:
    """The digest of a document whose text is ``text``."""
    return digest(F.concat(*[field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)]))


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's proof, and whether it still leads to the root after half of the documents lost their line feeds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.col("text")
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                      F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    found = manifest(docs, "source", "doc_id", document_leaf(text), document_leaf(tampered))
    return (found.withColumn("folded_root", folded(F.col("other_leaf"), F.col("path")))
            .select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
