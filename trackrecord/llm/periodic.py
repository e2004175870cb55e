"""Find stretches of text that repeat one period of words over and over, and collapse them to one period.

A run is a stretch of at least ``LEAST`` words and ``TIMES`` periods that no neighbouring word prolongs. If its period
has between L and 2L words, the run holds an aligned block of L words that occurs again one period later. So it is enough
to look for each aligned block of L = 8, 16, 32, ... words in the window of 2L starts after it:

* Sorting all blocks of a length gives a suffix array in which a block's occurrences stand side by side.
* A wavelet tree over that array finds the next occurrence from any place on.
* Occurrences that overlap by half follow each other at one distance, the block's own period. Such a progression is
  passed over in one step; its ends, compared with those around the block, give the one period to try.

Every candidate is then prolonged to both sides as far as it holds. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.words import mix, ngram_hashes, powers

#: Words and periods of the shortest run.
LEAST = 24
TIMES = 3
#: Words of the shortest block.
BLOCK = 8
#: Words of short documents that are searched together.
TOGETHER = 500_000

FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, strongest struct<start:long,length:long,period:long>, collapsed string"


class WaveletTree:
    """An array of numbers below ``2**bits`` that answers range queries, many at a time."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(8 * (len(values) // 64 + 1), np.uint8)
            packed[: -(-len(values) // 8)] = np.packbits(ones, bitorder="little")
            packed = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Ones among the first ``end`` bits."""
        word, rest = end >> 6, (end & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def below(self, first: np.ndarray, last: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the values in ``[first, last)`` are smaller than ``limit``."""
        count = np.zeros(len(first), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = (limit >> bit & 1).astype(bool)
            a, b = self._ones(packed, before, first), self._ones(packed, before, last)
            count += np.where(one, last - first - (b - a), 0)
            first, last = np.where(one, zeros + a, first - a), np.where(one, zeros + b, last - b)
        return count

    def smallest(self, first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value in ``[first, last)`` that has ``rank`` smaller ones there."""
        value = np.zeros(len(first), np.int64)
        for bit, packed, before, zeros in self.levels:
            a, b = self._ones(packed, before, first), self._ones(packed, before, last)
            low = last - first - (b - a)
            one = rank >= low
            rank = np.where(one, rank - low, rank)
            value |= one.astype(np.int64) << bit
            first, last = np.where(one, zeros + a, first - a), np.where(one, zeros + b, last - b)
        return value

    def successor(self, first: np.ndarray, last: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of at least ``least`` in ``[first, last)``, or ``none``."""
        rank = self.below(first, last, least)
        there = rank < last - first
        found = np.full(len(first), none)
        found[there] = self.smallest(first[there], last[there], rank[there])
        return found


class Sequence:
    """A sequence of word hashes, in which equal blocks and equal stretches can be found."""

    def __init__(self, values: np.ndarray, longest: int):
        self.n = len(values)
        self.values = values
        self.longest = longest

    @cached_property
    def prefix(self) -> np.ndarray:
        return np.concatenate([[np.uint64(0)], np.cumsum(mix(self.values) * powers(self.n)[0][: self.n])])

    def stretch(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``at`` in which words ``period`` apart are equal."""
        up, right, left = powers(self.n)[0], at.copy(), at.copy()
        for step in (1 << k for k in range(int(self.longest).bit_length(), -1, -1)):
            end = np.minimum(right + step, self.n - period)
            same = (self.prefix[end] - self.prefix[right]) * up[period] == self.prefix[end + period] - self.prefix[right + period]
            right = np.where(same & (end == right + step), end, right)
            begin = np.maximum(left - step, 0)
            same = (self.prefix[left] - self.prefix[begin]) * up[period] == self.prefix[left + period] - self.prefix[begin + period]
            left = np.where(same & (begin == left - step), begin, left)
        return left, right + period

    def blocks(self) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """The suffix array, and for each block length the aligned blocks that occur again: length, start and range in the array."""
        grams = np.unique(ngram_hashes(self.values, BLOCK), return_inverse=True)[1]
        rank = np.concatenate([grams, len(grams) + np.arange(self.n - len(grams))])  # what runs over the end equals nothing
        length, found = BLOCK, []
        while True:
            count = np.bincount(rank)
            first = np.cumsum(count) - count
            start = np.arange(0, self.n - length + 1, length)
            start = start[count[rank[start]] > 1]
            found.append((np.full(len(start), length), start, first[rank[start]], first[rank[start]] + count[rank[start]]))
            if 2 * length * TIMES > self.longest or count.max() == 1:
                return np.argsort(rank, kind="stable"), found
            after = np.zeros(self.n, np.int64)
            after[: self.n - length] = rank[length:] + 1
            rank = np.unique(rank * (self.n + 1) + after, return_inverse=True)[1]
            length *= 2

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and the periods that may hold around them."""
        order, found = self.blocks()
        length, start, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
        tree = WaveletTree(order, self.n.bit_length())
        least = start
        while len(start):
            at = tree.successor(first, last, least, 3 * self.n)
            near = at < start + 2 * length
            length, start, first, last, at = (x[near] for x in (length, start, first, last, at))
            step = tree.successor(first, last, at + 1, 3 * self.n) - at
            least = at + 1
            close = 2 * step <= length
            yield start[~close], (at - start)[~close]
            if close.any():
                begin, end = self.stretch(at[close], step[close])
                begin_0, end_0 = self.stretch(start[close], step[close])
                yield at[close], step[close]
                yield start[close], end - end_0
                yield start[close], begin - begin_0
                least[close] = end - length[close] + 1

    def runs(self) -> np.ndarray:
        """``start, end, period`` of every run, sorted."""
        out = [np.zeros((0, 3), np.int64)]
        for at, period in self.candidates():
            fits = (period > 0) & (at + period < self.n)
            at, period = at[fits], period[fits]
            begin, end = self.stretch(at, period)
            long = end - begin >= np.maximum(LEAST, TIMES * period)
            out.append(np.stack([begin, end, period], axis=1)[long])
        runs = np.unique(np.concatenate(out), axis=0)
        new = np.ones(len(runs), bool)  # of several periods of a stretch, the smallest
        new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
        return runs[new]


def periodic(documents: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each document, given as lists of words."""
    sizes = np.array([len(words) for words in documents])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    own = mix(np.arange(1, len(sizes) + 1, dtype=np.uint64))  # equal words of two documents differ
    values = mix(np.fromiter((hash(w) for words in documents for w in words), np.int64, offsets[-1]).view(np.uint64) ^ np.repeat(own, sizes))
    grams = ngram_hashes(values, BLOCK)
    order = np.argsort(grams)
    again = order[1:][grams[order[1:]] == grams[order[:-1]]]  # without a block that occurs twice there is no run
    repeats = np.zeros(len(sizes), bool)
    repeats[np.searchsorted(offsets, again, "right") - 1] = True
    out = [np.zeros((0, 3), np.int64)] * len(sizes)
    if repeats.any():
        kept = np.flatnonzero(repeats)
        runs = Sequence(values[np.repeat(repeats, sizes)], int(sizes[kept].max())).runs()
        starts = np.concatenate([[0], np.cumsum(sizes[kept])])
        row = np.searchsorted(starts, runs[:, 0], "right") - 1
        runs[:, :2] -= starts[row, None]
        edges = np.searchsorted(row, np.arange(len(kept) + 1))
        for k, which in enumerate(kept.tolist()):
            found = runs[edges[k] : edges[k + 1]]
            out[which] = found[np.lexsort((found[:, 2], found[:, 0]))]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that stand in a run after its first period."""
    if not len(runs):
        return b" ".join(words)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 1], -1)
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist())


def _search(texts: pa.Array) -> pa.Array:
    rows, held, size = [], [], 0

    def flush() -> None:
        for words, runs in zip(held, periodic(held), strict=True):
            spans = [{"start": a, "length": b - a, "period": p} for a, b, p in runs.tolist()]
            strongest = None
            for run in spans:
                if strongest is None or run["length"] * strongest["period"] > strongest["length"] * run["period"]:
                    strongest = run
            rows.append((len(words), spans, strongest, collapse(words, runs).decode()))
        held.clear()

    for text in texts:
        held.append((text.as_py() or "").encode().split())
        size += len(held[-1])
        if size > TOGETHER:
            flush()
            size = 0
    if held:
        flush()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kinds = (pa.int64(), pa.list_(run), run, pa.string())
    columns = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_words", "runs", "strongest", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, runs, strongest, collapsed``.

    ``runs`` has ``start, length, period`` in words, by start and period, and ``strongest`` the one with most periods.
    ``collapsed`` is the text with one period left of each run and single spaces between words. Null texts are
    empty. Rows are independent, so repeated and null ids are as good as others.
    """
    return docs.select("doc_id", F.arrow_udf(_search, FOUND)("text").alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    best = F.col("strongest")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words",
    )
