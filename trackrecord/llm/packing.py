"""Pack tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.encode import encoder, tokenizer_file
from trackrecord.llm.shared import stage

#: Tokens of a sequence, and the id that ends each document.
CONTEXT = 4096
END_ID = 1
#: Pieces that one task packs. Each task leaves a sequence or two unfilled.
PIECES_PER_TASK = 20_000
#: Weights of tokens, documents and attention cost in the choice of a sequence.
WEIGHTS = (1.0, 1e-3, 1e-3)

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, context: int = CONTEXT, end_id: int = END_ID, with_ids: bool = False, path: str | None = None) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``context`` ids; the last may be shorter.

    ``with_ids`` adds ``ids``, the piece's ids as little-endian unsigned 32-bit numbers. A
    null or empty text is the end id alone.
    """
    path = path or tokenizer_file()
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, row = batch.column(0).to_pylist(), 0
            for coded in encoder(path).encode(batch.column(1)):
                out = []
                for a, b in zip(coded.offsets[:-1].tolist(), coded.offsets[1:].tolist(), strict=True):
                    ids = np.append(coded.ids[a:b], end_id).astype("<u4").tobytes()
                    for piece, start in enumerate(range(0, b - a + 1, context)):
                        part = ids[4 * start : 4 * (start + context)]
                        out.append((doc_ids[row], piece, start, len(part) // 4, zlib.crc32(part), part)[: 5 + with_ids])
                    row += 1
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, context: int = CONTEXT, most_documents: int | None = None, most_cost: float | None = None, by: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its place there.

    A bin has room for ``context`` tokens, ``most_documents`` pieces and ``most_cost`` of
    attention cost (the sum of squared lengths); by default only the tokens can bind. Longest
    first, each piece goes to an open bin where it fits in all three: to that with the smallest
    weighted norm of what would be left (``by="norm"``), or with the largest weighted dot product
    of the piece and what is left (``by="dot"``). If it fits nowhere, it opens a bin.
    """
    room = np.array([context, most_documents or context, most_cost or float(context) ** 2])
    weights = np.array(WEIGHTS)
    left = np.zeros((3, 64))
    number = np.zeros(64, np.int64)
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = count = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([lengths[k], 1.0, float(lengths[k]) ** 2])
        now = left[:, :count]
        fits = np.flatnonzero((now[0] >= need[0]) & (now[1] >= need[1]) & (now[2] >= need[2]))
        if len(fits):
            here = now[:, fits]
            score = -weights @ ((here - need[:, None]) / room[:, None]) ** 2 if by == "norm" else weights @ (here * need[:, None] / room[:, None] ** 2)
            at = int(fits[np.argmax(score)])
        else:
            if count == left.shape[1]:
                left, number = np.concatenate([left, np.zeros_like(left)], axis=1), np.concatenate([number, np.zeros_like(number)])
            at, count = count, count + 1
            left[:, at], number[at] = room, made
            made += 1
        bins[k], places[k] = number[at], context - left[0, at]
        left[:, at] -= need
        if left[0, at] < 1 or left[1, at] < 1 or left[2, at] < 1:  # full: the last open bin takes its place
            count -= 1
            left[:, at], number[at] = left[:, count], number[count]
    return bins, places


def pack(pieces: DataFrame, context: int = CONTEXT, **limits) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of at most ``context`` ids.

    Pieces are dealt evenly to tasks by a hash, so every task sees the same mix of lengths
    and none depends on a document or source. Token ids stay if ``pieces`` has them. ``limits`` go to ``best_fit``.
    """
    with_ids = "ids" in pieces.columns  # they are joined back afterwards, so no task holds those of all its pieces
    stored = stage(pieces.withColumn("row", F.monotonically_increasing_id()) if with_ids else pieces, "pieces")
    parts = 1 + stored.count() // PIECES_PER_TASK

    def pack_part(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, places = best_fit(table["length"].to_numpy(), context, **limits)
        first = table["part"][0].as_py() << 40
        return table.drop_columns("part").append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(places))

    dealt = stored.drop("ids").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    packed = dealt.groupBy("part").applyInArrow(pack_part, PIECES + ", row long" * with_ids + ", sequence_id long, offset long")
    return packed.join(stored.select("row", "ids"), "row").drop("row") if with_ids else packed


def sequences(docs: DataFrame, packed: DataFrame, **pieces) -> DataFrame:
    """``sequence_id, doc_ids, ids``: the token ids of each packed sequence and the documents in it.

    Rows of ``docs`` that share an id must share their text. ``pieces`` go to ``token_pieces``.
    """
    ids = token_pieces(docs.dropDuplicates(["doc_id"]), with_ids=True, **pieces).select("doc_id", "piece", "ids")
    part = F.struct("offset", "doc_id", "ids")
    parts = packed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))

    def joined(column: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(b"".join(row), "<u4").astype(np.int64) for row in column.to_pylist()], pa.list_(pa.int64()))

    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.arrow_udf(joined, "array<long>")("parts.ids").alias("ids"))
