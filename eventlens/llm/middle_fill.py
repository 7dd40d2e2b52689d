"""Fill-in-middle training texts, put together by a secondary sort.

A text is cut at two random places between units (a word with the white space
before it, or trailing white space) into prefix, middle and suffix. Its pieces are
keyed by document row and position in the output, shuffled once by row and sorted, so
that each output streams by in order and no text is held whole after the cut.
Sorted again within the same partitions, by the position in the original, the
pieces of the output give the original back.

Places and forms depend on the document's id alone, so every run gives the same
texts. Null texts count as empty, a null id as the text "null". Rows that repeat are
treated one by one; extra columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import slices, split_words
from eventlens.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The order of the parts in each form's output.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL_ORDER = (PREFIX, MIDDLE, SUFFIX)
SEED = 42
FILLED_PERCENT = 50  # of the texts; the others stay plain
SUFFIX_FIRST_PERCENT = 80  # of the filled ones
# A part of more units is cut into several pieces.
PIECE_UNITS = 1 << 16

FACTS = "n bigint, form string, prefix_chars bigint, middle_chars bigint"
PIECES = f"row bigint, at int, body binary, doc_id bigint, {FACTS}"


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four random 32-bit numbers of a document."""
    digest = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def cut_texts(ids: list, texts: pa.Array, seed: int = SEED,
              piece_units: int = PIECE_UNITS) -> Iterator[tuple[tuple, list[bytes]]]:
    """For each text its facts (n, form, prefix_chars, middle_chars) and the pieces of its output."""
    words = split_words(texts)
    data = words.data
    sizes = np.asarray(texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False))
    stop = 0
    for i, (doc_id, text) in enumerate(zip(ids, sizes)):
        start, stop = stop, stop + len(text)
        ends = words.end[words.first[i]:words.first[i + 1]]
        if stop > (ends[-1] if len(ends) else start):  # trailing white space is a unit of its own
            ends = np.append(ends, stop)
        n = len(ends)
        edges = np.insert(ends, 0, start)

        def pieces(first: int, last: int) -> list[bytes]:
            return [data[edges[k]:edges[min(k + piece_units, last)]].tobytes()
                    for k in range(first, last, piece_units)] or [b""]

        one, two, fills, order = draws(doc_id, seed)
        if not n or fills % 100 >= FILLED_PERCENT or any(m in text for m in ORIGINAL_ORDER):
            yield (n, "plain", None, None), pieces(0, n)
            continue
        form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
        a, b = sorted((one % (n + 1), two % (n + 1)))
        parts = {PREFIX: pieces(0, a), MIDDLE: pieces(a, b), SUFFIX: pieces(b, n)}
        facts = (n, form, _characters(data[start:edges[a]]), _characters(data[edges[a]:edges[b]]))
        yield facts, [marker * (k == 0) + body for marker in FORMS[form] for k, body in enumerate(parts[marker])]


def output_pieces(docs: DataFrame, seed: int = SEED, piece_units: int = PIECE_UNITS) -> DataFrame:
    """The pieces of all outputs, each document row's in one partition and in order.

    ``row`` numbers the rows of ``docs``, which should come from a stored table: the
    numbers are then the same when a lost task runs again. The first piece of a row
    (``at`` 0) carries its facts."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                some = batch.slice(a, b - a)
                rows, ids = some.column("row").to_pylist(), some.column("doc_id").to_pylist()
                out = [(row, at, body, doc_id, *(facts if at == 0 else (None,) * 4))
                       for row, doc_id, (facts, bodies) in zip(
                           rows, ids, cut_texts(ids, some.column("text"), seed, piece_units))
                       for at, body in enumerate(bodies)]
                yield _batch(out, PIECES)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(cut, PIECES).repartition("row").sortWithinPartitions("row", "at")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.large_binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _in_batches(rows: Iterable[tuple], schema: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of about ``limit`` bytes; a row counts as its third value, if that is bytes, and a little more."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 100 + (len(row[2]) if isinstance(row[2], (bytes, str)) else 0)
        if size >= limit:
            yield _batch(some, schema)
            some, size = [], 0
    yield _batch(some, schema)


def filled_texts(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The training texts: ``doc_id``, ``form`` and ``text`` of every row."""
    schema = "doc_id bigint, form string, text string"

    def join(rows: Iterable[tuple]) -> Iterator[tuple]:
        head, parts = None, []
        for _, at, body, doc_id, _, form, _, _ in rows:
            if at == 0 and head:
                yield *head, b"".join(parts).decode("utf-8", "replace")
                parts = []
            head = (doc_id, form) if at == 0 else head
            parts.append(body)
        if head:
            yield *head, b"".join(parts).decode("utf-8", "replace")

    return output_pieces(docs, seed).mapInArrow(lambda batches: _in_batches(join(_rows(batches)), schema), schema)


def original_text(output: str, form: str) -> str:
    """The text that gave ``output``."""
    if form == "plain":
        return output
    parts, at = {}, len(output)
    for marker in reversed(FORMS[form]):
        start = output.rindex(marker.decode(), 0, at)
        parts[marker], at = output[start + len(marker):at], start
    return "".join(parts[m] for m in ORIGINAL_ORDER)


def round_trip(docs: DataFrame, seed: int = SEED, piece_units: int = PIECE_UNITS) -> DataFrame:
    """Facts and digests of each row's output and of the text restored from it.

    Digests grow piece by piece. The second sort needs no shuffle, as all pieces of a
    row are in one partition already."""
    between = f"row bigint, part int, body binary, at int, doc_id bigint, {FACTS}, output_sha256 string"
    schema = f"doc_id bigint, {FACTS}, output_sha256 string, restored_sha256 string"

    def assemble(rows: Iterable[tuple]) -> Iterator[tuple]:
        """Passes the pieces on, each with its part in the original; part 0 tells a row's facts."""
        head, digest = None, None
        for row, at, body, *facts in rows:
            if at == 0:
                if head:
                    yield *head, digest.hexdigest()
                head, digest, part = (row, 0, None, 0, *facts), hashlib.sha256(), 1
                plain = facts[2] == "plain"
            digest.update(body)
            # A piece within a part starts with white space, so a marker can only open a part.
            if not plain and body[:3] in ORIGINAL_ORDER:
                part, body = 1 + ORIGINAL_ORDER.index(body[:3]), body[3:]
            yield row, part, body, at, *[None] * 6
        if head:
            yield *head, digest.hexdigest()

    def restore(rows: Iterable[tuple]) -> Iterator[tuple]:
        head, digest = None, None
        for _, part, body, _, *facts in rows:
            if part == 0:
                if head:
                    yield *head, digest.hexdigest()
                head, digest = facts, hashlib.sha256()
            else:
                digest.update(body)
        if head:
            yield *head, digest.hexdigest()

    return (output_pieces(docs, seed, piece_units)
            .mapInArrow(lambda batches: _in_batches(assemble(_rows(batches)), between), between)
            .sortWithinPartitions("row", "part", "at")
            .mapInArrow(lambda batches: _in_batches(restore(_rows(batches)), schema), schema))


def document_fills(spark: SparkSession, tables: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-middle text of every document."""
    return round_trip(spark.read.parquet(f"{tables}/documents.parquet"))
