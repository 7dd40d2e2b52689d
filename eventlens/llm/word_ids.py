"""Token ids by the ``tokenizers`` library, each distinct word encoded once.

The tokenizer drops white space and never merges across it, nor between ASCII
letters or digits and the marks ``. , ; : ! ?``, so texts are cut there and the
ids of the units are put together again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from eventlens.llm.unit_ids import UnitTable
from eventlens.llm.words import slices, split_words

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
_workers: dict[str, "WordTokenizer"] = {}


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """The tokenizer of a definition (the text of its JSON file)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.last = np.array([(self.tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(size)])
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[0x41:0x5B] += 32
        kinds = np.zeros(256, dtype=np.uint8)
        kinds[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
        kinds[list(b".,;:!?")] = 2
        self.kinds = kinds
        self.table = UnitTable(self._encode)

    @classmethod
    def ready(cls, definition: str) -> "WordTokenizer":
        """One tokenizer for each worker process, kept between batches."""
        if definition not in _workers:
            _workers.clear()
            _workers[definition] = cls(definition)
        return _workers[definition]

    def _encode(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each unit, end to end, and how many it has."""
        texts = [u.decode() for u in units]
        lengths = np.zeros(len(texts), dtype=np.int64)
        ids: list[np.ndarray | None] = [None] * len(texts)
        plain = [i for i, t in enumerate(texts) if t.isalpha()]
        other = [i for i, t in enumerate(texts) if not t.isalpha()]
        for k in range(0, len(plain), 200):
            some = plain[k:k + 200]
            found = np.array(self.tokenizer.encode(" ".join([texts[i] for i in some]), add_special_tokens=False).ids)
            stops = np.flatnonzero(self.last[found]) + 1
            if len(stops) != len(some):  # lower case of a letter can hold a mark that is none
                other += some
                continue
            for i, part in zip(some, np.split(found, stops[:-1])):
                ids[i] = part
        for i, found in zip(other, self.tokenizer.encode_batch([texts[i] for i in other], add_special_tokens=False)):
            ids[i] = np.array(found.ids, dtype=np.int64)
        lengths[:] = [len(part) for part in ids]
        return np.concatenate(ids), lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the n + 1 offsets; a null text has none."""
        words = split_words(texts)
        if not len(words.start):
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts) + 1, dtype=np.int64)
        data = words.data
        if b"<|" not in data.tobytes():  # no special token, so case does not matter
            data = self.lower[data]
        kinds = self.kinds[data]
        heads = np.zeros(len(data) + 1, dtype=np.int8)
        heads[1:-1] = (kinds[1:] ^ kinds[:-1]) == 3
        # A text that ends in a letter and one that starts with a mark meet at a word start anyway.
        heads[words.start] = 2
        start = np.flatnonzero(heads)
        own = np.cumsum(heads[start] == 2) - 1
        end = np.append(start[1:], len(data))
        ids, lengths = self.table.ids(data, start, np.minimum(end, words.end[own]))
        total = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.append(words.start, len(data))[words.first]
        return ids, total[np.searchsorted(start, bounds)]

    def encoded(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        for a, b in slices(texts):
            ids, offsets = self.encode(texts.slice(a, b - a))
            yield from np.split(ids, offsets[1:-1])
