"""Find phrases whose words stand together more often than their parts suggest.

Counts are exact, and nearly all phrases are rare, so rare ones are left out early: a phrase can only reach ``LEAST``
occurrences if its parts do. Passes over the text count words, pairs and triples by hash. The hashes that reach the bound
set bits in a table of fixed size, and later passes skip what has no bit. A hash that shares a bit only costs time.

The last pass counts what is left, up to ``LONGEST`` words:

1. Each batch of documents sorts its phrases and builds from them, one after another, an acyclic automaton whose arcs
   are words with counts. States with equal futures are one. The automaton is cut into ranges of first words.
2. The automata of a range are united and their counts summed, some at a time.
3. The parts of all phrases make an automaton of their own; composed with that of their range, it gives the parts' counts.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.llm.shared import map_batches, stage
from trackrecord.llm.words import BYTE_VALUE, LOWER, Texts, mix, ngram_hashes, powers, text_blocks
from trackrecord.runtime import shuffle_partitions

#: Occurrences and words of a phrase; phrases reported per language.
LEAST = 100
LONGEST = 5
REPORTED = 2000
#: Bits of the table that tells which hashes may be frequent (8 MB), and the longest phrases that have one.
BITS = 1 << 26
FILTERED = 3
#: Automata that one task unites.
AT_ONCE = 64

SPACE, END = np.zeros(256, bool), np.zeros(256, bool)
SPACE[[9, 32]] = True
END[list(b".,;:!?\n\v\f\r")] = True

Phrase = tuple[bytes, ...]


class PhraseCounts:
    """A weighted acyclic automaton: the last arc of a path has the count of the path's words.

    Phrases are added in order. What no later phrase can change is frozen, and a frozen state is shared by all
    paths that go on alike.
    """

    def __init__(self) -> None:
        self.states: list[tuple] = []
        self.known: dict[tuple, int] = {}
        self.open: list[list] = [[]]  # arcs of the states along the last phrase; the last arc of each is not closed
        self.last: Phrase = ()

    def add(self, phrase: Phrase, count: int) -> None:
        shared = next((k for k, (a, b) in enumerate(zip(phrase, self.last)) if a != b), min(len(phrase), len(self.last)))
        self._close(shared)
        for word in phrase[shared:]:
            self.open[-1].append([word, 0, None])
            self.open.append([])
        self.open[len(phrase) - 1][-1][1] += count
        self.last = phrase

    def _close(self, depth: int) -> None:
        while len(self.open) > depth + 1:
            arcs = tuple(map(tuple, self.open.pop()))
            if arcs not in self.known:
                self.known[arcs] = len(self.states)
                self.states.append(arcs)
            self.open[-1][-1][2] = self.known[arcs]

    def finish(self) -> list[tuple]:
        """All states, each a tuple of arcs ``(word, count, next state)``; the last one is where paths begin."""
        self._close(0)
        return [*self.states, tuple(map(tuple, self.open[0]))]


def paths(states: list[tuple], at: int = -1, before: Phrase = ()) -> Iterator[tuple[Phrase, int]]:
    """All counted phrases of an automaton, in order."""
    for word, count, after in states[at]:
        if count:
            yield (*before, word), count
        yield from paths(states, after, (*before, word))


def united(automata: Iterable[list[tuple]]) -> list[tuple]:
    """One automaton with the summed counts of several."""
    out = PhraseCounts()
    for phrase, same in groupby(heapq.merge(*map(paths, automata)), key=lambda item: item[0]):
        out.add(phrase, sum(count for _, count in same))
    return out.finish()


def composed(asked: list[tuple], counts: list[tuple], at: int = -1, to: int = -1, before: Phrase = ()) -> Iterator[tuple[Phrase, int]]:
    """The phrases of ``asked`` with their counts in ``counts``: both automata are walked side by side."""
    there = {word: (count, after) for word, count, after in counts[to]}
    for word, wanted, after in asked[at]:
        if word in there:
            if wanted and there[word][0]:
                yield (*before, word), there[word][0]
            yield from composed(asked, counts, after, there[word][1], (*before, word))


class Words:
    """The words of some rows: byte range, hash (of word and language) and piece of text of each."""

    def __init__(self, texts: Texts, languages: list[str]):
        data, offsets = texts.data, texts.offsets
        inside = ~(SPACE | END)[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        first[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
        last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
        self.data, self.start, self.end = data, np.flatnonzero(first), np.flatnonzero(last) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.piece = np.cumsum(END[data])[self.start] + self.row
        up, down = powers(len(data) + 1)
        prefix = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUE[data] * up[: len(data)])])
        salt = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(languages)}
        own = np.array([salt[name] for name in languages], np.uint64)
        self.key = mix((prefix[self.end] - prefix[self.start]) * down[self.start] + own[self.row])
        self.languages = languages

    def phrases(self, size: int, filters: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the phrases of ``size`` words whose parts, and they themselves, pass the filters."""
        keys, kept = self.key, np.ones(len(self.key), bool)
        for n in range(1, size + 1):
            m = max(0, len(self.key) - n + 1)
            if n > 1:
                kept = kept[:m] & kept[1 : m + 1] & (self.piece[:m] == self.piece[n - 1 :])
            if n in filters or n == size:
                keys = ngram_hashes(self.key, n) if n > 1 else self.key
            if n in filters:
                bit = keys[kept] & np.uint64(BITS - 1)
                kept[kept] = filters[n][bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
        start = np.flatnonzero(kept)
        return start, keys[start]

    def path(self, start: int, size: int) -> Phrase:
        """The language and the words of a phrase."""
        words = (LOWER[self.data[a:b]].tobytes() for a, b in zip(self.start[start : start + size], self.end[start : start + size], strict=True))
        return (self.languages[self.row[start]].encode(), *words)


def read_words(batch: pa.RecordBatch) -> Iterator[Words]:
    languages = batch.column("lang").to_pylist()
    for texts in text_blocks(batch.column("text")):
        yield Words(texts, languages[texts.first_row : texts.first_row + len(texts.offsets) - 1])


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, key, count`` of every word; ``key`` is its hash."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        names: dict[int, Phrase] = {}
        counts: dict[int, int] = {}
        for words in read_words(batch):
            keys, first, count = np.unique(words.key, return_index=True, return_counts=True)
            for key, at, n in zip(keys.tolist(), first.tolist(), count.tolist(), strict=True):
                if key not in names:
                    names[key] = words.path(at, 1)
                counts[key] = counts.get(key, 0) + n
        if not names:
            return None
        lang, word = (pa.array(x).cast(pa.string()) for x in zip(*names.values(), strict=True))
        return pa.record_batch([lang, word, pa.array(np.array(list(names), np.uint64).view(np.int64)), pa.array(list(counts.values()))], ["lang", "word", "key", "count"])

    counts = map_batches(docs, count, "lang string, word string, key long, count long")
    return counts.groupBy("lang", "word", "key").agg(F.sum("count").alias("count"))


def phrase_keys(docs: DataFrame, size: int, filters: dict[int, np.ndarray]) -> DataFrame:
    """``key, count`` of the phrases of ``size`` words whose parts pass the filters."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.concatenate([np.zeros(0, np.uint64), *(words.phrases(size, shared.value)[1] for words in read_words(batch))])
        keys, counts = np.unique(keys, return_counts=True)
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

    return map_batches(docs, count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def frequent_bits(counts: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits, in which those of the keys that reach ``LEAST`` are set."""
    bit = F.col("key").bitwiseAND(F.lit(BITS - 1)) + 1  # Spark's bitmaps number bits from 1
    often = counts.where(F.col("count") >= LEAST).groupBy(F.bitmap_bucket_number(bit).alias("part"))
    table = np.zeros(BITS // 8, np.uint8)
    for part, bits in often.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def range_bounds(words: DataFrame) -> list[Phrase]:
    """First words that cut all frequent phrases into ranges, about one for each shuffle partition."""
    often = words.where(F.col("count") >= LEAST).select("lang", "word")
    ranged = often.repartitionByRange(shuffle_partitions(words.sparkSession), "lang", "word")
    firsts = ranged.groupBy(F.spark_partition_id().alias("part")).agg(F.min(F.struct("lang", "word")).alias("first")).collect()
    return sorted((row.first.lang.encode(), row.first.word.encode()) for row in firsts)


def shard_automata(docs: DataFrame, filters: dict[int, np.ndarray], bounds: list[Phrase]) -> DataFrame:
    """``range, shard, automaton``: the counted phrases of each batch of documents, cut at ``bounds``."""
    shared = docs.sparkSession.sparkContext.broadcast((filters, bounds))

    def build(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        known, bounds = shared.value
        names: dict[tuple[int, int], Phrase] = {}
        counts: dict[tuple[int, int], int] = {}
        for words in read_words(batch):
            for size in range(1, LONGEST + 1):
                start, keys = words.phrases(size, known)
                keys, first, count = np.unique(keys, return_index=True, return_counts=True)
                for key, at, n in zip(keys.tolist(), start[first].tolist(), count.tolist(), strict=True):
                    if (size, key) not in names:
                        names[size, key] = words.path(at, size)
                    counts[size, key] = counts.get((size, key), 0) + n
        found = sorted((phrase, counts[key]) for key, phrase in names.items())
        rows = []
        for place, phrases in groupby(found, key=lambda item: bisect_right(bounds, item[0][:2])):
            automaton = PhraseCounts()
            for phrase, n in phrases:
                automaton.add(phrase, n)
            rows.append((place, int.from_bytes(hashlib.blake2b(repr(found[0]).encode(), digest_size=7).digest()), pickle.dumps(automaton.finish())))
        if not rows:
            return None
        return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["range", "shard", "automaton"])

    return map_batches(docs, build, AUTOMATA)


AUTOMATA = "range long, shard long, automaton binary"


def _unite(table: pa.Table) -> pa.Table:
    whole = united(pickle.loads(x) for x in table["automaton"].to_pylist())
    return pa.table({"range": table["range"][:1], "shard": table["shard"][:1], "automaton": [pickle.dumps(whole)]})


def unite(shards: DataFrame) -> DataFrame:
    """One automaton for each range. Tasks unite about ``AT_ONCE`` at a time, however many shards a range has."""
    most = lambda: shards.groupBy("range").count().agg(F.max("count")).first()[0] or 0
    while (count := most()) > 1:
        groups = -(-count // AT_ONCE) if count > AT_ONCE else 1
        near = shards.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(groups)))
        shards = stage(near.groupBy("range", "shard").applyInArrow(_unite, AUTOMATA), "automata")
    return shards


def counted_phrases(automata: DataFrame) -> DataFrame:
    """``lang, phrase, size, count`` of all phrases that reach ``LEAST``."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows = [(p[0], b" ".join(p[1:]), len(p) - 1, n) for x in batch.column("automaton").to_pylist() for p, n in paths(pickle.loads(x)) if n >= LEAST]
        if not rows:
            return None
        lang, phrase, size, count = zip(*rows, strict=True)
        return pa.record_batch([pa.array(lang).cast(pa.string()), pa.array(phrase).cast(pa.string()), pa.array(size, pa.int32()), pa.array(count)], ["lang", "phrase", "size", "count"])

    return map_batches(automata, read, "lang string, phrase string, size int, count long")


def part_counts(parts: DataFrame, automata: DataFrame, bounds: list[Phrase]) -> DataFrame:
    """``lang, part, count`` of distinct ``parts`` (``lang, part``), looked up by composing automata range by range."""

    def place(lang: pa.Array, part: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, (a.encode(), b.encode().split(b" ")[0])) for a, b in zip(lang.to_pylist(), part.to_pylist(), strict=True)], pa.int64())

    def look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
        query = PhraseCounts()
        for phrase in sorted((a.encode(), *b.encode().split(b" ")) for a, b in zip(asked["lang"].to_pylist(), asked["part"].to_pylist(), strict=True)):
            query.add(phrase, 1)
        states = query.finish()
        found = [(p[0], b" ".join(p[1:]), n) for x in counts["automaton"].to_pylist() for p, n in composed(states, pickle.loads(x))]
        lang, part, count = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"lang": pa.array(lang, pa.binary()).cast(pa.string()), "part": pa.array(part, pa.binary()).cast(pa.string()), "count": pa.array(count, pa.int64())})

    asked = parts.withColumn("range", F.arrow_udf(place, "long")("lang", "part"))
    return asked.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(look_up, "lang string, part string, count long")


def phrase_scores(phrases: DataFrame, counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for the cut of each phrase that scores lowest.

    ``counts`` has the ``count`` of each ``part``, ``sizes`` the words ``n`` of each language. A cut with the counts
    l and r scores ``1000 * a * n / (l * r)``, in exact decimals and rounded down.
    """
    exact = lambda *factors: " * ".join(f"cast({f} as decimal(19, 0))" for f in factors)
    cuts = phrases.join(F.broadcast(sizes), "lang").select("lang", "phrase", F.col("count").alias("a"), "n", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    words = F.split("phrase", " ")
    cuts = cuts.withColumns({"first": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "), "rest": F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ")})
    count = lambda part, name: counts.select("lang", F.col("part").alias(part), F.col("count").alias(name))
    cuts = cuts.join(count("first", "l"), ["lang", "first"]).join(count("rest", "r"), ["lang", "rest"])
    score = F.expr(f"({exact('1000 * a', 'n')}) div ({exact('l', 'r')})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that never stand outside one longer phrase.

    If a phrase is as frequent as a longer one around it, it is as frequent as one that has one word more.
    """
    words = F.split("phrase", " ")
    inner = F.explode(F.array(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1)))
    longer = phrases.where("size > 2").select("lang", "count", inner.alias("inner"))
    longest = longer.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("count").alias("around"))
    return phrases.join(longest, ["lang", "phrase"], "left").where(F.col("around").isNull() | (F.col("around") < F.col("count"))).drop("around")


def collocations(docs: DataFrame) -> DataFrame:
    """The best ``REPORTED`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``LONGEST`` words inside one piece of text between punctuation or line ends, A-Z lower-cased, and
    occurs ``a >= LEAST`` times. Its score compares ``a`` with what the counts ``l`` and ``r`` of its two parts let expect, for
    the cut where that is lowest. Null texts are empty, a null language is ``und``, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")
    words = stage(word_counts(texts), "word-counts")
    filters = {1: frequent_bits(words)}
    for size in range(2, FILTERED + 1):
        filters[size] = frequent_bits(phrase_keys(texts, size, filters))
    bounds = range_bounds(words)
    automata = unite(stage(shard_automata(texts, filters, bounds), "automata"))
    phrases = stage(counted_phrases(automata), "phrases")
    longer = phrases.where("size > 1")
    part = lambda start, end: F.array_join(F.slice(F.split("phrase", " "), start, end), " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = longer.select("lang", "phrase", "size", cut)
    parts = cuts.select("lang", part(F.lit(1), F.col("cut")).alias("part")).unionByName(cuts.select("lang", part(F.col("cut") + 1, F.col("size")).alias("part"))).distinct()
    counts = stage(part_counts(parts, automata, bounds), "part-counts")
    scores = phrase_scores(without_parts(longer), counts, words.groupBy("lang").agg(F.sum("count").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= REPORTED)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
