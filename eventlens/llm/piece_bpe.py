"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A model's pieces become flat tables. Texts are cut where no piece of the model
spans the boundary, so a unit is usually a word with the space before it. The
distinct units of a batch lie in one flat symbol array; each round finds the
best-ranked pair of every unit, merges its occurrences from the left, and
closes the gaps, until no pair remains. The result equals the sentencepiece
library's for models of type BPE with byte fallback, an added leading space
and no other normalisation.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.unit_ids import UnitTable, gather
from eventlens.llm.words import slices, text_bytes
from eventlens.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_NONE = np.int64(1) << 40
_workers: dict[str, "PieceModel"] = {}


class PieceModel:
    """The pieces, scores and special ids of a model, and the tables made from them."""

    def __init__(self, pieces: list[str], scores: list[float], kinds: list[int], bos: int, eos: int):
        self.pieces, self.scores, self.kinds, self.bos, self.eos = pieces, scores, kinds, bos, eos
        self.key = hashlib.sha256(repr((pieces, scores, kinds, bos, eos)).encode()).hexdigest()

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.decode(model.encode("ﬁ Å  b ")) != "ﬁ Å  b ":
            raise ValueError(f"{path} normalises texts, which is not supported")
        size = range(model.get_piece_size())
        kinds = [1 if model.is_byte(i) else 2 if model.is_control(i) else 3 if model.is_unknown(i) else 0 for i in size]
        return cls([model.id_to_piece(i) for i in size], [model.get_score(i) for i in size], kinds,
                   model.bos_id(), model.eos_id())

    def __getstate__(self):
        return self.pieces, self.scores, self.kinds, self.bos, self.eos, self.key

    def __setstate__(self, state):
        self.pieces, self.scores, self.kinds, self.bos, self.eos, self.key = state

    def ready(self) -> "PieceModel":
        """This model with its tables, which a worker builds once."""
        if self.key not in _workers:
            self._build()
            _workers.clear()
            _workers[self.key] = self
        return _workers[self.key]

    def _build(self) -> None:
        size = len(self.pieces)
        normal = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == 0}
        self.bytes_at = np.zeros(256, dtype=np.int64)
        surfaces = []
        for i, p in enumerate(self.pieces):
            if self.kinds[i] == 1:
                value = int(p[3:5], 16)
                self.bytes_at[value] = i
                surfaces.append(bytes([value]))
            else:
                surfaces.append({2: b"", 3: " ⁇ ".encode()}.get(self.kinds[i]) if self.kinds[i]
                                else p.replace(SPACE, " ").encode())
        self.surface = np.frombuffer(b"".join(surfaces), dtype=np.uint8)
        self.surface_length = np.array([len(s) for s in surfaces])
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        rank = np.zeros(size, dtype=np.int64)
        order = {s: r for r, s in enumerate(sorted({self.scores[i] for i in normal.values()}, reverse=True))}
        pairs = []
        self.joined = np.zeros((256, 256), dtype=bool)
        self.joined[:, 0x80:0xC0] = True  # inside a character
        for p, i in normal.items():
            rank[i] = order[self.scores[i]]
            raw = p.replace(SPACE, " ").encode()
            self.joined[list(raw[:-1]), list(raw[1:])] = True
            pairs += [(normal[p[:k]] * size + normal[p[k:]], rank[i], i) for k in range(1, len(p))
                      if p[:k] in normal and p[k:] in normal]
        pairs.sort()
        self.pair_keys, self.pair_ranks, self.pair_ids = (np.array(c, dtype=np.int64) for c in zip(*pairs))
        # Where a merged piece may at once merge again, and better, its occurrences go one at a time.
        self.careful = np.zeros(size, dtype=bool)
        for part in (self.pair_keys // size, self.pair_keys % size):
            self.careful[part[self.pair_ranks <= rank[part]]] = True
        codes = sorted((ord(p), i) for p, i in normal.items() if len(p) == 1)
        self.char_codes, self.char_ids = (np.array(c, dtype=np.int64) for c in zip(*codes))
        self.table = UnitTable(self.merge)

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and merged id of each pair of symbols; `_NONE` if it is no piece."""
        keys = np.where((left >= 0) & (right >= 0), left * len(self.pieces) + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], _NONE), self.pair_ids[at]

    def merge(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each unit, end to end, and how many it has."""
        texts = [u.decode() for u in units]
        codes = np.frombuffer("".join(texts).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.char_codes, codes), len(self.char_codes) - 1)
        # A character that is no piece is kept as a negative number and never merges.
        symbols = np.where(self.char_codes[at] == codes, self.char_ids[at], -codes - 1)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        done_symbols, done_owners = [], []
        rank, merged = self._ranked(symbols, np.append(symbols[1:], -1))
        rank[np.flatnonzero(np.append(owner[1:] != owner[:-1], True))] = _NONE
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            counts = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), counts)
            over = best == _NONE
            if over.any():
                done_symbols.append(symbols[over])
                done_owners.append(owner[over])
                symbols, owner, rank, merged, best = (x[~over] for x in (symbols, owner, rank, merged, best))
                continue
            hits = np.flatnonzero(rank == best)
            fresh = np.append(True, owner[hits[1:]] != owner[hits[:-1]])
            # In a run of overlapping pairs every second one merges, counted from the left.
            run = np.flatnonzero(np.append(True, hits[1:] != hits[:-1] + 1))
            place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            hits = hits[fresh | (place % 2 == 0) & ~self.careful[merged[hits]] & ~self._tied(hits, merged, fresh)]
            symbols[hits] = merged[hits]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            rank[hits] = rank[hits + 1]
            moved = np.cumsum(keep) - 1
            symbols, owner, rank, merged = (x[keep] for x in (symbols, owner, rank, merged))
            hits = moved[hits]
            near = np.zeros(len(symbols) + 1, dtype=bool)
            near[hits] = near[hits - 1] = True  # the last place is spare
            touched = np.flatnonzero(near[:len(symbols) - 1])
            touched = touched[owner[touched] == owner[touched + 1]]
            rank[touched], merged[touched] = self._ranked(symbols[touched], symbols[touched + 1])
            last = np.append(owner[1:] != owner[:-1], True)
            rank[last] = _NONE
        if not done_symbols:
            return np.zeros(0, dtype=np.int64), np.zeros(len(units), dtype=np.int64)
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        symbols, owner = symbols[order], owner[order]
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            raw = [chr(-s - 1).encode() for s in symbols[unknown].tolist()]
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[unknown] = [len(r) for r in raw]
            places = np.repeat(symbols < 0, sizes)
            symbols, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
            symbols[places] = self.bytes_at[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return symbols, np.bincount(owner, minlength=len(units))

    @staticmethod
    def _tied(hits: np.ndarray, merged: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Marks hits that make another piece than their unit's first hit; equal scores are rare."""
        first = np.flatnonzero(fresh)
        return merged[hits] != np.repeat(merged[hits[first]], np.diff(np.append(first, len(hits))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, without begin and end ids, and the n + 1 offsets."""
        data, offsets = text_bytes(texts)
        if (data == 0xE2).any():
            marked = [t.replace(SPACE, " ") if t else t for t in texts.to_pylist()]
            data, offsets = text_bytes(pa.array(marked, pa.large_string()))
        filled = np.diff(offsets) > 0
        shift = np.concatenate([[0], np.cumsum(filled)])
        padded = np.full(len(data) + shift[-1], 0x20, dtype=np.uint8)
        heads = (offsets[:-1] + shift[:-1])[filled]
        body = np.ones(len(padded), dtype=bool)
        body[heads] = False
        padded[body] = data
        cut = np.ones(len(padded), dtype=bool)
        cut[1:] = ~self.joined[padded[:-1], padded[1:]]
        cut[heads] = True
        start = np.flatnonzero(cut)
        ids, lengths = self.table.ids(padded, start, np.append(start[1:], len(padded)))
        total = np.concatenate([[0], np.cumsum(lengths)])
        return ids, total[np.searchsorted(start, offsets + shift)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids. Bytes that are no UTF-8 become U+FFFD each."""
        raw = gather(self.surface, self.surface_start[ids], self.surface_length[ids]).tobytes()
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))
        shown = ids[self.surface_length[ids] > 0][:1]
        return text[1:] if len(shown) and self.pieces[shown[0]].startswith(SPACE) else text


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def with_piece_ids(docs: DataFrame, model: PieceModel, source: str = "text", name: str = "ids") -> DataFrame:
    """Adds the ids of each text, with begin and end ids, as an array column; a null text is empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ready, parts = model.ready(), []
        for a, b in slices(texts):
            ids, offsets = ready.encode(texts.slice(a, b - a))
            n = np.arange(len(offsets) - 1)
            ids = np.insert(ids, np.stack([offsets[:-1], offsets[1:]], 1).ravel(), np.tile([ready.bos, ready.eos], len(n)))
            offsets = offsets + 2 * np.arange(len(offsets))
            parts.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(name, encode(source))


def with_piece_text(docs: DataFrame, model: PieceModel, source: str = "ids", name: str = "decoded") -> DataFrame:
    """Adds the text that an array column of ids stands for; null ids give a null text."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        ready = model.ready()
        return pa.array((None if row.values is None else ready.decode(row.values.to_numpy(zero_copy_only=False))
                         for row in ids), pa.string())

    return docs.withColumn(name, decode(source))


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes every document, decodes it again, and returns digests of both."""
    model = PieceModel.load(model_path())
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    coded = with_piece_text(with_piece_ids(docs, model), model)

    @F.arrow_udf("string")
    def id_digest(ids: pa.Array) -> pa.Array:
        return pa.array(hashlib.sha256(row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()).hexdigest()
                        for row in ids)

    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), id_digest("ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
