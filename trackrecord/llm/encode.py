"""Token ids of whole text batches, with each distinct word encoded once.

The tokenizer lower-cases, drops white space and never joins a word with white space or
with the punctuation after it. So a text is split there, each distinct part is encoded by
the tokenizer once, and the ids are put together in order. Natural text repeats its words,
which makes this several times faster than encoding text by text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackrecord.llm.words import LOWER, Texts, text_blocks

#: Distinct parts whose ids a task remembers before it starts afresh.
REMEMBERED = 1_500_000
BLOCK_BYTES = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 13, 32]] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[97:123] = True
#: ASCII punctuation that always begins a new part after a letter; an apostrophe may not.
ENDS_WORD = np.zeros(256, dtype=bool)
ENDS_WORD[33:48] = ENDS_WORD[58:65] = ENDS_WORD[91:97] = ENDS_WORD[123:127] = True
ENDS_WORD[39] = False
#: The tokenizer's special tokens in any case; texts with them are encoded as they are.
SPECIAL = r"(?i)<\|(start|end)oftext\|>"


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass
class Encoded:
    """Ids of some rows, one after another; ``offsets`` has where each row begins."""

    ids: np.ndarray
    offsets: np.ndarray


def split_parts(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased parts of all rows, without white space, and where each row's parts begin."""
    data = LOWER[texts.data]
    solid, letter = ~SPACE[data], LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[1:] >= 0x80)
    first = np.zeros(len(data), dtype=bool)
    first[1:] = ~solid[:-1] | (letter[:-1] & ENDS_WORD[data[1:]])
    first[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    first &= solid
    start = np.flatnonzero(first)
    kept = data[solid]
    ends = np.append(np.flatnonzero(first[solid]), len(kept)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return parts, np.searchsorted(start, texts.offsets)


class BatchEncoder:
    """Encodes batches and remembers the ids of each distinct part."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.size = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int32)

    def _learn(self, parts: list[bytes]) -> None:
        for k in range(0, len(parts), 20_000):
            some = parts[k : k + 20_000]
            for part, coded in zip(some, self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False), strict=True):
                ids, at = coded.ids, len(self.known)
                while self.size + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                if at == len(self.starts):
                    self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
                self.ids[self.size : self.size + len(ids)] = ids
                self.starts[at], self.lengths[at] = self.size, len(ids)
                self.size += len(ids)
                self.known[part] = at

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where each part is remembered."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self._forget()
        if new := [part for part in distinct if part not in self.known]:
            self._learn(new)
        return np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def _ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[at].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], lengths)].astype(np.uint32), ends

    def encode(self, column: pa.Array) -> Iterator[Encoded]:
        """Ids of all texts in order, a block of rows at a time; null is empty."""
        special = set(np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, SPECIAL), False).to_numpy(zero_copy_only=False)).tolist())
        for texts in text_blocks(column, BLOCK_BYTES):
            parts, offsets = split_parts(texts)
            ids, ends = self._ids(self._places(parts))
            rows = range(len(offsets) - 1)
            if special.isdisjoint(texts.first_row + k for k in rows):
                yield Encoded(ids, ends[offsets])
                continue
            whole = [
                np.array(self.tokenizer.encode(column[k + texts.first_row].as_py(), add_special_tokens=False).ids, np.uint32)
                if k + texts.first_row in special else ids[ends[offsets[k]] : ends[offsets[k + 1]]] for k in rows
            ]
            yield Encoded(np.concatenate(whole), np.cumsum([0, *map(len, whole)]))

    def lengths_of(self, column: pa.Array) -> np.ndarray:
        """Number of ids of each text; null is empty."""
        return np.concatenate([np.zeros(0, np.int64), *(np.diff(coded.offsets) for coded in self.encode(column))])


_encoders: dict[str, BatchEncoder] = {}


def encoder(path: str) -> BatchEncoder:
    """This process's encoder of the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = BatchEncoder(path)
    return _encoders[path]
