"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning of candidates.

1. Documents with the same set of shingles are one *node*, so copies cost nothing further on.
2. Nodes whose MinHash values agree in a whole band meet in a bucket. There, pairs are
   compared a few MinHash values at a time and dropped as soon as the posterior probability of
   reaching the threshold is below a tolerance.
3. The pairs left make candidate groups. Every pair inside a group is then verified on the
   exact shingle sets.

Buckets and groups above a block's size are split into pairs of blocks, each a task's work by itself,
and no step writes a row per pair: a block pair reports a root and a number of links per node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.shared import join_groups, map_batches, stage
from trackrecord.llm.words import Texts, find_words, mix, ngram_hashes, text_blocks

SHINGLE = 5
THRESHOLD = 0.8
#: MinHash values in a band, and bands. A pair at the threshold misses every band once in 300,000.
BAND = 5
BANDS = 32
#: MinHash values compared at a time, and the posterior probability below which a pair is dropped.
STEP = 32
TOLERANCE = 1e-5
#: Nodes in a block.
BLOCK = 512
#: Stands for a missing id.
NO_ID = -(2**63)

_random = np.random.default_rng(77)
FACTORS = _random.integers(1, 2**31, BAND * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, and where each row begins; a shorter text is one shingle."""
    words = find_words(texts)
    counts = np.diff(words.offsets)
    grams = ngram_hashes(words.hash, SHINGLE)
    row = np.searchsorted(words.offsets, np.arange(len(grams)), "right") - 1
    inside = np.arange(len(grams)) + SHINGLE <= words.offsets[row + 1]
    short = [(k, ngram_hashes(words.hash[words.offsets[k] : words.offsets[k + 1]], int(counts[k]))[0]) for k in np.flatnonzero((counts > 0) & (counts < SHINGLE)).tolist()]
    row = np.concatenate([row[inside], np.array([k for k, _ in short], row.dtype)])
    grams = np.concatenate([grams[inside], np.array([h for _, h in short], np.uint64)])
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def signatures(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit pair that identifies each row's set, and its MinHash values (32 bits, rows x values)."""
    grams, offsets = shingle_sets(texts)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(salt)))]) for salt in (1, 2)]
    keys = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], axis=1)
    values = np.zeros((len(FACTORS), len(offsets) - 1), np.uint32)
    filled = np.diff(offsets) > 0
    if filled.any():
        low = (grams >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(FACTORS):
            h = low * factor
            h ^= h >> np.uint32(15)
            values[k, filled] = np.minimum.reduceat(h, offsets[:-1][filled])
    return keys[:, 0].view(np.int64), keys[:, 1].view(np.int64), np.ascontiguousarray(values.T)


def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    parts = [signatures(texts) for texts in text_blocks(batch.column("text"))]
    values = [row.tobytes() for _, _, v in parts for row in v]
    sets = (pa.array(np.concatenate([p[k] for p in parts])) for k in (0, 1))
    return pa.record_batch([batch.column("doc_id"), batch.column("digest"), *sets, pa.array(values, pa.binary())], ["doc_id", "digest", "set_a", "set_b", "minhash"])


def _bands(batch: pa.RecordBatch) -> pa.RecordBatch:
    values = np.frombuffer(b"".join(batch.column("minhash").to_pylist()), np.uint32).reshape(-1, BANDS, BAND).astype(np.uint64)
    bucket = np.full(values.shape[:2], np.arange(BANDS, dtype=np.uint64) + np.uint64(1))
    for k in range(BAND):
        bucket = mix(bucket ^ values[:, :, k])
    return pa.record_batch([pa.array(bucket.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column("node").to_numpy(), BANDS))], ["bucket", "node"])


@cache
def least_matches(compared: int) -> int:
    """Fewest equal MinHash values of ``compared`` that keep a pair.

    With every similarity equally likely beforehand, the posterior is a beta distribution, and its
    tail above the threshold is a binomial sum.
    """
    n = compared + 1
    tail = lambda m: sum(comb(n, k) * THRESHOLD**k * (1 - THRESHOLD) ** (n - k) for k in range(m + 1))
    return next(m for m in range(compared + 1) if tail(m) >= TOLERANCE)


def surviving_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows of ``values`` may reach the threshold."""
    left, same = np.arange(len(a)), np.zeros(len(a), int)
    for k in range(0, values.shape[1], STEP):
        same = same + (values[a[left], k : k + STEP] == values[b[left], k : k + STEP]).sum(1)
        keep = same >= least_matches(min(k + STEP, values.shape[1]))
        left, same = left[keep], same[keep]
    return left


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, for links between ``a`` and ``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def block_pairs(members: DataFrame, group: str, node: str, size: str) -> DataFrame:
    """``members`` with ``part, side``: each block pair of a group, to which each node is sent.

    A group of one block is one part. Of more blocks, each node goes to the parts that pair its
    block with every block, itself included. ``side`` is 0 or 1 for the first or second block, 2 for both.
    """
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(node), blocks.cast("long")).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = members.withColumn("_own", own).withColumn("_other", other)
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") == low, 0).otherwise(1)
    return dealt.withColumn("part", F.xxhash64(group, low, high)).withColumn("side", side).drop("_own", "_other")


def by_part(rows: DataFrame, run: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str, at_once: int = 50_000) -> DataFrame:
    """Call ``run`` with whole parts, many small ones at a time, and where each begins."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= at_once or sum(b.nbytes for b in held) > 32 << 20:
                table = pa.Table.from_batches(held)
                part = table["part"].to_numpy()
                last = int(np.searchsorted(part, part[-1]))  # the last part may go on
                if last:
                    yield from call(table.slice(0, last))
                held = table.slice(last).to_batches()
        if held:
            yield from call(pa.Table.from_batches(held))

    def call(table: pa.Table) -> Iterator[pa.RecordBatch]:
        part = table["part"].to_numpy()
        return run(table, np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])))

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(stream, schema)


def _pairs(begin: int, end: int, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs to compare in a part: all within one block, or those across two."""
    if side[begin] == 2:
        a, b = np.triu_indices(end - begin, 1)
        return a + begin, b + begin
    first, second = (begin + np.flatnonzero(side[begin:end] == k) for k in (0, 1))
    return np.repeat(first, len(second)), np.tile(second, len(first))


def _candidates(table: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
    values = np.frombuffer(b"".join(table["minhash"].to_pylist()), np.uint32).reshape(table.num_rows, -1)
    node, side = table["node"].to_numpy(), table["side"].to_numpy()
    held: list[tuple[np.ndarray, np.ndarray]] = []
    links: list[tuple[np.ndarray, np.ndarray]] = []
    count = 0
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        held.append(_pairs(begin, end, side))
        count += len(held[-1][0])
        if count > 100_000 or end == begins[-1]:
            a, b = (np.concatenate(x) for x in zip(*held, strict=True))
            kept = surviving_pairs(values, a, b)
            links.append((a[kept], b[kept]))
            held, count = [], 0
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    root = roots(len(node), a, b)
    linked = np.flatnonzero(root != np.arange(len(node)))
    yield pa.record_batch([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])


def path_ends(steps: DataFrame) -> DataFrame:
    """``root, lower`` with each path of steps followed to its end; every pass doubles the steps taken."""
    while True:
        reached = steps.select(F.col("lower").alias("root")).distinct()
        onward = stage(steps.join(reached, "root").select(F.col("root").alias("lower"), F.col("lower").alias("end")), "onward")
        if onward.isEmpty():
            return steps
        steps = stage(steps.join(onward, "lower", "left").select("root", F.coalesce("end", "lower").alias("lower")), "steps")


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each linked node (columns ``a``, ``b``) is connected to.

    Each round joins every group to the lowest of its neighbours, and to whatever that one joins in turn,
    so only groups without a lower neighbour are left, and long chains take few rounds.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    moved = path_ends(stage(links.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("lower")), "moved"))
    nodes = links.select(F.col("a").alias("root")).unionByName(links.select(F.col("b").alias("root"))).distinct()
    labels = stage(nodes.join(moved, "root", "left").select(F.col("root").alias("node"), F.coalesce("lower", "root").alias("root")), "labels")
    while True:
        of = lambda name, root: labels.select(F.col("node").alias(name), F.col("root").alias(root))
        seen = links.join(of("a", "root_a"), "a").join(of("b", "root_b"), "b").where("root_a <> root_b")
        low, high = F.least("root_a", "root_b"), F.greatest("root_a", "root_b")
        moved = stage(seen.groupBy(high.alias("root")).agg(F.min(low).alias("lower")), "moved")
        if moved.isEmpty():
            return labels
        labels = stage(labels.join(path_ends(moved), "root", "left").select("node", F.coalesce("lower", "root").alias("root")), "labels")


def _verify(table: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
    node, side = table["node"].to_numpy(), table["side"].to_numpy()
    sets: list[np.ndarray] = []
    for texts in text_blocks(table["text"].combine_chunks()):
        grams, offsets = shingle_sets(texts)
        sets += [grams[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    links, found = np.zeros(len(node), np.int64), []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        size = np.array([len(s) for s in sets[begin:end]])
        values, index = np.unique(np.concatenate(sets[begin:end]), return_inverse=True)
        row = np.repeat(np.arange(end - begin), size)
        shared = np.bincount(index, minlength=len(values)) > 1
        place = np.cumsum(shared) - 1
        row, index = row[shared[index]], place[index[shared[index]]]
        common = np.zeros((end - begin, end - begin), np.float32)
        order = np.argsort(index, kind="stable")
        row, index = row[order], index[order]
        for k in range(0, int(shared.sum()), 8192):
            a, b = np.searchsorted(index, (k, k + 8192))
            has = np.zeros((end - begin, 8192), np.float32)
            has[row[a:b], index[a:b] - k] = 1
            common += has @ has.T
        close = common >= THRESHOLD * (size[:, None] + size - common) - 1e-3
        np.fill_diagonal(close, False)
        if side[begin] != 2:
            close &= side[begin:end, None] != side[begin:end]
        links[begin:end] = close.sum(1)
        a, b = np.nonzero(np.triu(close))
        found.append((a + begin, b + begin))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    yield pa.record_batch([pa.array(node), pa.array(node[roots(len(node), a, b)]), pa.array(links)], ["a", "b", "links"])


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, text``: together the first two tell different documents apart; a null id is the smallest number."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("digest"), "text")


def classes_of(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, copies, links, first`` of each row; ``first`` has the smallest ``doc_id, digest`` of its class."""
    texts = keyed(docs)
    signed = stage(map_batches(texts, _sign, "doc_id long, digest long, set_a long, set_b long, minhash binary"), "minhash")
    sets = signed.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "digest")).alias("first"), F.count("*").alias("copies"))
    sets = stage(sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    firsts = sets.select("node", "first.*")
    nodes = stage(signed.select("doc_id", "digest", "minhash").join(firsts, ["doc_id", "digest"]).select("minhash", "node").dropDuplicates(["node"]), "nodes")
    buckets = stage(map_batches(nodes, _bands, "bucket long, node long"), "buckets")
    crowded = stage(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "crowded")
    members = join_groups(buckets, crowded, "bucket", "size", buckets.count())
    dealt = block_pairs(members, "bucket", "node", "size").join(nodes, "node").select("part", "side", "node", "minhash")
    groups = components(by_part(dealt, _candidates, "a long, b long"))
    sizes = stage(groups.groupBy("root").agg(F.count("*").alias("size")), "group-sizes")
    grouped = join_groups(groups, sizes, "root", "size", groups.count()).join(firsts, "node")
    found = grouped.join(texts, ["doc_id", "digest"]).dropDuplicates(["node"])
    verified = stage(by_part(block_pairs(found, "root", "node", "size").select("part", "side", "node", "text"), _verify, "a long, b long, links long", 20_000), "verified")
    linked = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = stage(sets.join(components(verified.select("a", "b")), "node", "left").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node")), "known-sets")
    heads = stage(known.groupBy("root").agg(F.min("first").alias("head"), F.count("*").alias("size")), "class-heads")
    classes = join_groups(known, heads, "root", "size", known.count())
    key = F.struct("set_a", "set_b").alias("set")
    classes = stage(classes.select(key, "copies", F.coalesce("links", F.lit(0)).alias("links"), F.col("head").alias("first")), "classes")
    return join_groups(signed.select("doc_id", "digest", key), classes, "set", "copies", signed.count()).drop("set")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, class_id, copies, links``.

    ``class_id`` is the smallest id among all documents connected by similarities of at least
    ``THRESHOLD``, ``copies`` the number of documents with the same shingles, and ``links`` the number
    of other shingle sets that similar. Texts without words are copies of each other. Rows with the
    same id, or without one, are separate documents; a null id is smaller than any other.
    """
    number = lambda name: F.nullif(F.col(name), F.lit(NO_ID))
    return classes_of(docs).select(number("doc_id").alias("doc_id"), number("first.doc_id").alias("class_id"), "copies", "links")


def first_of_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one with the smallest id.

    Of different texts with that id, the one with the smallest hash stays; of repeated rows, one.
    """
    stays = classes_of(docs).select("first.*").distinct().select(F.col("doc_id").alias("_near_id"), F.col("digest").alias("_near_digest"))
    own = {"_near_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_near_digest": F.xxhash64("text")}
    return docs.withColumns(own).join(stays, ["_near_id", "_near_digest"], "left_semi").dropDuplicates(["_near_id", "_near_digest"]).drop(*own)
