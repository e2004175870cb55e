"""Remove passages that stand earlier in the corpus, found with enhanced suffix arrays.

A suffix array of a whole corpus fits no task, so it is cut into buckets that can be searched one
by one. Each string of ``LENGTH`` bytes has an *anchor*, the k-gram inside it with the smallest hash.
Equal strings have equal anchors, so all occurrences of a string meet in its anchor's bucket.
Consecutive strings with the same anchor travel as one *window* of text:

1. Windows are first sent as hashes. Where a whole window has occurred before, all of it is a repeat,
   and a window whose anchor occurs once has none.
2. The distinct windows that are left, mostly edges of repeats, are sent as text. Each task builds
   their suffix array and common-prefix intervals, which give every maximal repeat with all its
   occurrences. All but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.near_dup import by_part
from trackrecord.llm.shared import map_batches, stage
from trackrecord.llm.words import Texts, mix, ngram_hashes, powers, text_blocks

LENGTH = 100
ANCHOR = 24

BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
WINDOWS = "part long, window long, doc_id long, start int, count int, known boolean"


def anchored_windows(texts: Texts) -> tuple[np.ndarray, ...]:
    """``row, start, count, anchor, window`` of each run of strings that share an anchor.

    ``start`` is the first string's place in its row, ``count`` the number of strings, ``anchor`` the
    hash of the k-gram and ``window`` that of all bytes of the run.
    """
    data, offsets = texts.data, texts.offsets
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    values = BYTES[data]
    grams = ngram_hashes(values, ANCHOR)
    bits = np.uint64(int(len(grams)).bit_length())
    low = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    begins = np.ones(len(anchor), bool)
    begins[1:] = anchor[1:] != anchor[:-1]
    begins[offsets[:-1][offsets[:-1] < len(anchor)]] = True
    valid = np.zeros(len(anchor) + 1, np.int8)  # strings that end in the row they begin in
    size = np.diff(offsets)
    long = size >= LENGTH
    np.add.at(valid, offsets[:-1][long], 1)
    np.add.at(valid, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(valid[:-1]) > 0
    begins[1:] |= inside[1:] != inside[:-1]
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(anchor))
    start, end = start[inside[start]], end[inside[start]]
    up, down = powers(len(data) + 1)
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(data)])])
    stop = end + LENGTH - 1
    window = mix((prefix[stop] - prefix[start]) * down[start] + (stop - start).astype(np.uint64))
    row = np.searchsorted(offsets, start, "right") - 1
    return row, start - offsets[row], end - start, grams[anchor[start]], window


def _hash_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Windows of a batch. Of equal ones all but the earliest are known repeats, which go to any task."""
    ids, parts = batch.column("doc_id").to_numpy(), []
    for texts in text_blocks(batch.column("text")):
        row, start, count, anchor, window = anchored_windows(texts)
        parts.append((anchor, window, ids[row + texts.first_row], start, count))
    anchor, window, doc, start, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((start, doc, window))
    known = np.zeros(len(order), bool)
    known[order[1:]] = window[order[1:]] == window[order[:-1]]
    part = np.where(known, mix(doc.astype(np.uint64) * np.uint64(LENGTH) + start.astype(np.uint64)), anchor)
    columns = [part.view(np.int64), window.view(np.int64), doc, start.astype(np.int32), count.astype(np.int32), known]
    return pa.record_batch([pa.array(c) for c in columns], ["part", "window", "doc_id", "start", "count", "known"])


def _meet(table: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Known repeats, and the first of each distinct window whose anchor has several."""
    part, window, doc, start, count = (table[c].to_numpy() for c in ("part", "window", "doc_id", "start", "count"))
    known = table["known"].to_numpy()
    order = np.lexsort((start, doc, window, known, part))
    part, window, doc, start, count, known = (x[order] for x in (part, window, doc, start, count, known))
    same = np.zeros(len(part), bool)
    same[1:] = (part[1:] == part[:-1]) & (window[1:] == window[:-1]) & ~known[1:]
    first = ~same & ~known
    group = np.cumsum(np.concatenate([[True], part[1:] != part[:-1]])) - 1
    several = np.bincount(group, first) > 1
    kept = ~first | several[group]
    columns = [part, doc, start, count, ~first]
    yield pa.record_batch([pa.array(c[kept]) for c in columns], ["part", "doc_id", "start", "count", "known"])


def suffix_array(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted starts of all suffixes with at least ``LENGTH`` bytes in their row, and their common prefixes.

    ``rows`` has where each row begins in ``data``, and the end. Returned are the symbols
    (bytes plus one, with a zero after each row), the starts in them and the length that each shares with the next.
    """
    size = np.diff(rows)
    row = np.repeat(np.arange(len(size)), size)
    symbols = np.zeros(len(data) + len(size) + 8, np.uint64)
    at = np.arange(len(data)) + row
    symbols[at] = data.astype(np.uint64) + np.uint64(1)
    n = len(data) + len(size)
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key << np.uint64(9) | symbols[k : k + n]
    ranks, length = [np.unique(key, return_inverse=True)[1].astype(np.int64)], 7
    longest = int(size.max())
    while length < longest:
        last = ranks[-1]
        after = np.zeros(n, np.int64)
        after[: n - length] = last[length:] + 1
        ranks.append(np.unique(last * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        length *= 2
    left = np.repeat(rows[1:], size) - np.arange(len(data))
    starts = at[left >= LENGTH]
    left = left[left >= LENGTH]
    order = np.argsort(ranks[-1][starts], kind="stable")
    starts, left = starts[order], left[order]
    a, b = starts[:-1].copy(), starts[1:].copy()
    for rank in reversed(ranks):
        length = 7 * 2 ** (len(ranks) - 1)
        ranks = ranks[:-1]
        same = (a < n) & (b < n)
        same[same] = rank[a[same]] == rank[b[same]]
        a[same] += length
        b[same] += length
    for _ in range(6):
        same = symbols[np.minimum(a, n)] == symbols[np.minimum(b, n)]
        same &= (a < n) & (b < n)
        a[same] += 1
        b[same] += 1
        if not same.any():
            break
    return symbols, starts, np.minimum(a - starts[:-1], np.minimum(left[:-1], left[1:]))


def maximal_repeats(symbols: np.ndarray, starts: np.ndarray, common: np.ndarray, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """``first, last, size``: each maximal repeat's interval of the suffix array and its number of bytes.

    A stack holds the open common-prefix intervals. An interval is closed when the common prefix
    gets shorter. It is a maximal repeat if its occurrences have different bytes before them;
    otherwise the repeat that begins one byte earlier covers it.
    """
    before = np.where(starts > 0, symbols[starts - 1], 0).astype(np.int64)
    before = np.where(before == 0, -1 - np.arange(len(starts)), before)  # a row's first byte extends nothing
    differs = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    runs = np.flatnonzero(np.diff(np.concatenate([[0], common >= length, [0]]).astype(np.int8)))
    for begin, end in runs.reshape(-1, 2).tolist():
        if differs[end] == differs[begin]:
            continue
        stack: list[tuple[int, int]] = []
        for k, now in enumerate([*common[begin:end].tolist(), 0], begin):
            left = k
            while stack and stack[-1][1] > now:
                left, size = stack.pop()
                if differs[k] > differs[left]:
                    yield left, k, size
            if now and (not stack or stack[-1][1] < now):
                stack.append((left, now))


def with_repeats(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which rows have a string of ``LENGTH`` bytes whose hash stands elsewhere too; others have no repeat."""
    size = np.diff(rows)
    row = np.repeat(np.arange(len(size)), size)[: len(data) - LENGTH + 1]
    inside = np.arange(len(row)) + LENGTH <= rows[1:][row]
    strings, row = ngram_hashes(BYTES[data], LENGTH)[inside], row[inside]
    order = np.argsort(strings)
    same = strings[order[1:]] == strings[order[:-1]]
    found = np.zeros(len(size), bool)
    found[row[order[1:][same]]] = found[row[order[:-1][same]]] = True
    return found


def _search(table: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All occurrences of maximal repeats but the earliest."""
    ends = np.cumsum(table["count"].to_numpy().astype(np.int64) + LENGTH - 1)
    table = table.filter(pa.array(with_repeats(np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8), np.concatenate([[0], ends]))))
    if not table.num_rows:
        return
    blob = b"".join(table["bytes"].to_pylist())
    doc, begin, count = (table[c].to_numpy().astype(np.int64) for c in ("doc_id", "start", "count"))
    rows = np.concatenate([[0], np.cumsum(count + LENGTH - 1)])
    symbols, starts, common = suffix_array(np.frombuffer(blob, np.uint8), rows)
    row = np.searchsorted(rows + np.arange(len(rows)), starts, "right") - 1
    place = begin[row] + starts - rows[row] - row
    order = np.empty(len(starts), np.int64)
    order[np.lexsort((place, doc[row]))] = np.arange(len(starts))
    reach = np.zeros(len(starts), np.int64)
    for first, last, size in maximal_repeats(symbols, starts, common):
        inside = slice(first, last + 1)
        longer = np.maximum(reach[inside], size)
        longer[np.argmin(order[inside])] = reach[first + int(np.argmin(order[inside]))]
        reach[inside] = longer
    hit = np.flatnonzero(reach)
    yield pa.record_batch([pa.array(doc[row[hit]]), pa.array(place[hit].astype(np.int32)), pa.array((place + reach)[hit].astype(np.int32))], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte ranges that together cover every repeat of ``LENGTH`` bytes or more.

    The earliest occurrence of a string, by document id and place, is no repeat. Ranges may overlap.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    met = stage(by_part(map_batches(texts, _hash_windows, WINDOWS), _meet, "part long, doc_id long, start int, count int, known boolean", 200_000), "windows")
    edges = met.where(~F.col("known")).groupBy("doc_id").agg(F.collect_list(F.struct("part", "start", "count")).alias("windows"))
    raw = texts.join(edges, "doc_id").select("doc_id", F.col("text").cast("binary").alias("raw"), F.explode("windows").alias("w"))
    cut = F.substring("raw", F.col("w.start") + 1, F.col("w.count") + LENGTH - 1)
    found = by_part(raw.select("w.part", "doc_id", "w.start", "w.count", cut.alias("bytes")), _search, "doc_id long, start int, end int", 4_000)
    return found.unionByName(met.where("known").select("doc_id", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end")))


REMOVED = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _remove(text: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for value, ranges in zip(text, spans, strict=True):
        raw = (value.as_py() or "").encode()
        parts, at, removed, runs = [], 0, 0, 0
        edges = ranges.values.flatten() if ranges.is_valid and len(ranges.values) else ()
        end = -1
        for a, b in sorted(zip(*(e.to_pylist() for e in edges), strict=True)) if edges else ():
            if a > end:
                runs += 1
                parts.append(raw[at:a])
                at = end = a
            if b > end:
                removed += b - end
                at = end = b
        kept = b"".join([*parts, raw[at:]])
        out.append((len(raw), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], [x.split()[0] for x in REMOVED.split(", ")])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    ``kept`` has the UTF-8 bytes left once every repeated passage is removed; a cut may fall inside a
    character. Null texts are empty. Rows with the same id, or without one, are separate documents: null ids come
    first, and equal ids follow each other by a hash of their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if docs.where("doc_id is null").isEmpty() and docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without_repeats(docs)
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order).select(F.monotonically_increasing_id().alias("number"), "doc_id", "text")
    rows = stage(rows, "numbered-texts")
    ids = rows.select("number", F.col("doc_id").alias("own_id"))
    found = _without_repeats(rows.select(F.col("number").alias("doc_id"), "text"))
    return found.join(ids, found.doc_id == ids.number).select(F.col("own_id").alias("doc_id"), *found.columns[1:])


def _without_repeats(docs: DataFrame) -> DataFrame:
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    result = F.arrow_udf(_remove, REMOVED)("text", "spans")
    return docs.join(spans, "doc_id", "left").select("doc_id", result.alias("r")).select("doc_id", "r.*")
