"""Words, word hashes and word n-gram hashes of whole text batches in numpy.

A word is a run of letters and digits: ``a-z`` (after lower-casing ``A-Z``), ``0-9``
and every character beyond ASCII. Hashes are polynomials modulo 2**64 over
random byte values, so any run of bytes or words is hashed from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass works on; a longer text is one pass by itself.
BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True

_random = np.random.default_rng(20_240_917)
BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
BASE = int(_random.integers(1, 2**62)) * 2 + 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for i from 0 to at least n."""
    up, down = _powers.get(0, (np.ones(1, np.uint64), np.ones(1, np.uint64)))
    if len(up) <= n:
        size = 1 << int(n).bit_length()
        inverse = pow(BASE, -1, 1 << 64)
        steps = np.full((2, size), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = BASE, inverse
        up, down = np.multiply.accumulate(steps, axis=1)
        _powers[0] = up, down
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Texts:
    """Some consecutive rows of a batch: their bytes and where each row begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The rows of a text column in order, about ``limit`` bytes at a time; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of some rows: byte range and hash of each, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray
    prefix: np.ndarray

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes, or of the whole word if it is shorter."""
        end = np.minimum(self.start + length, self.end)
        return mix((self.prefix[end] - self.prefix[self.start]) * powers(len(self.prefix))[1][self.start] + np.uint64(length))

    def suffix_hash(self, length: int) -> np.ndarray:
        """Hash of each word's last ``length`` bytes, or of the whole word if it is shorter."""
        start = np.maximum(self.end - length, self.start)
        return mix((self.prefix[self.end] - self.prefix[start]) * powers(len(self.prefix))[1][start] + np.uint64(100 + length))


def find_words(texts: Texts) -> Words:
    """All words of all rows; none spans two rows."""
    data, offsets = texts.data, texts.offsets
    inside = IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[filled] = inside[filled]
    ends = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[: len(data)], out=prefix[1:])
    return Words(start, end, mix((prefix[end] - prefix[start]) * down[start]), np.searchsorted(start, offsets), prefix)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive word hashes; one for each start that has n words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    up, down = powers(len(words) + 1)
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=prefix[1:])
    return mix((prefix[n:] - prefix[:-n]) * down[: len(words) - n + 1])


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row of each item, from the items' offsets by row."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
