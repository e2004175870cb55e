"""Find benchmark passages in training documents by shared word windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.shared import stage
from trackrecord.llm.words import find_words, ngram_hashes, text_blocks

#: Consecutive words that count as a copied passage.
WINDOW = 13
#: Bytes of benchmark text that one broadcast set is built from; more text takes more passes, one set at a time.
BENCHMARK_BYTES = 16 << 20

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


@dataclass
class WindowSet:
    """Windows of benchmark items, by number of words: sorted hashes, the words, and the items they are from."""

    hashes: dict[int, np.ndarray]
    words: dict[int, list[bytes]]
    items: dict[int, list[frozenset[str]]]


def window_set(items: list[tuple[str, str]], window: int = WINDOW) -> WindowSet:
    """Windows of ``(item, text)`` pairs: each ``window`` consecutive words, or all words of a shorter item."""
    found: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
    names = [name for name, _ in items]
    for texts in text_blocks(pa.array([text for _, text in items], pa.large_string())):
        words = find_words(texts)
        for row in range(len(texts.offsets) - 1):
            a, b = words.offsets[row], words.offsets[row + 1]
            size = min(window, b - a)
            if not size:
                continue
            for k, value in enumerate(ngram_hashes(words.hash[a:b], size).tolist()):
                at = slice(a + k, a + k + size)
                text = b" ".join(texts.data[i:j].tobytes().lower() for i, j in zip(words.start[at], words.end[at], strict=True))
                found.setdefault(int(size), {}).setdefault(value, (text, set()))[1].add(names[texts.first_row + row])
    hashes, kept, owners = {}, {}, {}
    for size, windows in found.items():
        order = sorted(windows)
        hashes[size] = np.array(order, np.uint64)
        kept[size] = [windows[h][0] for h in order]
        owners[size] = [frozenset(windows[h][1]) for h in order]
    return WindowSet(hashes, kept, owners)


def scan(column: pa.Array, windows: WindowSet) -> pa.Array:
    """For each text its words, the words inside any window, the items found and the word spans hit."""
    n_words, n_hit, items, spans = [], [], [], []
    for texts in text_blocks(column):
        words = find_words(texts)
        cover = np.zeros(len(words.start) + 1, np.int32)
        owners: dict[int, set[str]] = {}
        for size, hashes in windows.hashes.items():
            grams = ngram_hashes(words.hash, size)
            near = np.searchsorted(hashes, grams)
            near[near == len(hashes)] = 0
            at = np.flatnonzero(hashes[near] == grams)
            rows = np.searchsorted(words.offsets, at, "right") - 1
            inside = at + size <= words.offsets[rows + 1]
            for k, row, which in zip(at[inside].tolist(), rows[inside].tolist(), near[at[inside]].tolist(), strict=True):
                text = b" ".join(texts.data[i:j].tobytes().lower() for i, j in zip(words.start[k : k + size], words.end[k : k + size], strict=True))
                if text == windows.words[size][which]:
                    cover[k] += 1
                    cover[k + size] -= 1
                    owners.setdefault(row, set()).update(windows.items[size][which])
        hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
        n_words += np.diff(words.offsets).tolist()
        n_hit += (hit[words.offsets[1:]] - hit[words.offsets[:-1]]).tolist()
        for row in range(len(texts.offsets) - 1):
            items.append(sorted(owners.get(row, ())))
            if row in owners:
                a, b = words.offsets[row], words.offsets[row + 1]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.diff(hit[a : b + 1]), [0]])))
                spans.append([{"start": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
            else:
                spans.append([])
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
        ["n_words", "n_hit", "items", "spans"],
    )


def _scanner(windows: Broadcast):
    @F.arrow_udf(FOUND)
    def found(text: pa.Array) -> pa.Array:
        return scan(text, windows.value)

    return found


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> tuple[int, Iterator[WindowSet]]:
    """Window sets of the whole benchmark and their number, each from about ``BENCHMARK_BYTES`` of text or one item.

    A set is built when it is asked for.
    """
    rows = benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).cast("string").alias("item"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = 1 + size // BENCHMARK_BYTES
    part = F.pmod(F.xxhash64("item"), F.lit(count))
    return count, (window_set([tuple(row) for row in rows.where(part == k).collect()]) for k in range(count))


def with_matches(docs: DataFrame, benchmark: DataFrame, column: str, text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the struct ``column``: ``n_words, n_hit, items, spans`` (word ranges that are copied).

    The benchmark's windows are broadcast as a hash set built from about ``BENCHMARK_BYTES`` of text. A
    larger benchmark takes several sets, one after another: the texts that a set hits are stored, the set
    is freed, and at the end the word ranges of equal texts are merged and joined to ``docs``.
    Null texts have no words; items without an id are ignored.
    """
    context = docs.sparkSession.sparkContext
    count, blocks = _blocks(benchmark, item_column, item_text)
    if count == 1:
        return docs.withColumn(column, _scanner(context.broadcast(next(blocks)))(F.col(text_column)))
    digest, hits = F.sha2(F.col(text_column).cast("binary"), 256), []
    for _ in range(count):
        shared = context.broadcast(next(blocks))
        found = docs.select(digest.alias("digest"), _scanner(shared)(F.col(text_column)).alias("found"))
        hits.append(stage(found.where("found.n_hit > 0").dropDuplicates(["digest"]), "benchmark-hits"))
        shared.destroy()
    merged = reduce(DataFrame.unionByName, hits).groupBy("digest").agg(F.collect_list("found").alias("found"))
    merged = merged.select(F.col("digest").alias(f"{column}_digest"), F.arrow_udf(_merge, FOUND)("found").alias(f"{column}_hit"))
    unhit = _scanner(context.broadcast(WindowSet({}, {}, {})))(F.col(text_column))
    joined = docs.withColumn(column, unhit).join(merged, digest == F.col(f"{column}_digest"), "left")
    return joined.withColumn(column, F.coalesce(f"{column}_hit", column)).drop(f"{column}_digest", f"{column}_hit")


def _merge(found: pa.Array) -> pa.Array:
    rows = []
    for parts in found.to_pylist():
        words = sorted({k for part in parts for span in part["spans"] for k in range(span["start"], span["end"])})
        breaks = [k for k in range(len(words)) if k == 0 or words[k] != words[k - 1] + 1]
        spans = [{"start": words[a], "end": words[b - 1] + 1} for a, b in zip(breaks, [*breaks[1:], len(words)], strict=False)]
        rows.append({"n_words": parts[0]["n_words"], "n_hit": len(words), "items": sorted({i for part in parts for i in part["items"]}), "spans": spans})
    return pa.array(rows, found.type.value_type)


def is_contaminated(found: Column) -> Column:
    """True if at least a twentieth of the document's words are copied."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans``."""
    found = F.col("_found")
    return with_matches(docs.select("doc_id", "text"), benchmark, "_found").select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"), F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"), is_contaminated(found).alias("contaminated"), found["spans"].alias("spans"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated documents; all columns stay as they are."""
    name = next(name for k in range(len(docs.columns) + 1) if (name := f"_found{k}") not in docs.columns)
    return with_matches(docs, benchmark, name).where(~is_contaminated(F.col(name))).drop(name)

