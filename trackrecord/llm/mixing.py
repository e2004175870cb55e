"""Mix sources to target weights, block by block, with DataFrame functions alone.

1. The words of each source are packed into blocks of ``BLOCK`` words that run on across documents.
2. A source's target, in words, becomes a number of slots. A multinomial draw deals each source's slots over
   the output shards. The counts per shard and source are a small plan from which any shard can be made again.
3. A pseudorandom permutation of the source's block numbers maps slots to blocks, so a block comes up again only
   after all others have. The last slot is cut where the target is reached.
4. Slots and documents are joined by source and block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.llm.shared import join_groups, stage
from trackrecord.runtime import shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, and slots in an output shard on average.
BLOCK = 512
SHARD = 2048
#: Weights of the sources in the order of their names, repeating; the mix's words as a share of all; most uses of a word.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
#: Rounds of the permutation, and slots or documents that are numbered together.
ROUNDS = 24
TOGETHER = 1000


def permuted(index: Column, size: Column, key: Column, inverse: bool = False) -> Column:
    """The place of ``index`` in a pseudorandom permutation of ``0 .. size - 1`` that ``key`` selects.

    In each round, numbers pair up around a pivot, and a hash of the pair decides whether its two members
    change places. Such a round undoes itself, so the inverse applies the rounds backwards.
    """
    order = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)

    def swap(place: Column, step: Column) -> Column:
        other = F.pmod(F.xxhash64(key, step) - place, size)
        decides = F.xxhash64(key, step, F.greatest(place, other))
        return F.when(decides.bitwiseAND(F.lit(1)) == 1, other).otherwise(place)

    return F.aggregate(F.array(*(F.lit(k) for k in order)), index.cast("long"), swap)


def counted(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source, key, digest, size``: each document's number of words; null texts have none.

    ``key`` is the source as a text that is never null, and ``row`` tells repeated rows apart.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", key.alias("key"), F.xxhash64("text").alias("digest"), size.alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``key, rows, source_size, target``: the words that the mix should take from each source.

    All targets sum to ``share`` of all words and are in proportion to the weights, but for sources whose
    target would pass ``most`` times their size: those stay there, and the others share the excess.
    The table has a row per source and is small enough for one task.
    """
    sources = sizes.groupBy("key").agg(F.min("source").alias("source"), F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    most_words = most * F.col("source_size")
    # By words at most per weight: with all earlier sources at their most, the level is what the others get per weight.
    # It is highest where the first of them stays below its most.
    later = Window.orderBy(F.col("_most") / F.col("_weight"), "key").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.sum("_most").over(everything) + F.sum("_most").over(later)) / F.sum("_weight").over(later)
    levels = sources.withColumns({"_weight": weight, "_most": most_words}).withColumn("_level", level)
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.max("_level").over(everything))
    return levels.select("key", "rows", "source_size", target.alias("target"))


def drawn_counts(targets: DataFrame, seed: int = 0) -> DataFrame:
    """The plan: ``shard, key, first, count, source``, a row for each shard and source with slots in it.

    Each of a source's slots falls into a shard by a seeded hash, which is a multinomial draw of its counts with
    an exact total. ``first`` is the source's first slot in the shard; ``source`` has its blocks, the words of
    the last one, the whole passes over all blocks, the words of the last pass and where that has the last block.
    """
    size, words = F.nullif("source_size", F.lit(0)), F.round("target").cast("long")  # a source without words may be read before it is left out
    source = targets.where("source_size > 0").select(
        "key", F.ceil(size / BLOCK).alias("blocks"), (size - (F.ceil(size / BLOCK) - 1) * BLOCK).alias("last"),
        F.floor(words / size).alias("passes"), (words % size).alias("rest"))
    source = source.withColumn("last_at", permuted(F.col("blocks") - 1, F.col("blocks"), F.xxhash64(F.lit(seed), "key", "passes"), inverse=True))
    whole = F.ceil(F.col("rest") / BLOCK)
    part = F.when(whole <= F.col("last_at"), whole).otherwise(F.ceil((F.col("rest") + BLOCK - F.col("last")) / BLOCK))
    source = stage(source.withColumn("slots", F.col("passes") * F.col("blocks") + part).where("slots > 0"), "mix-sources")
    shards = 1 + (source.agg(F.sum("slots")).first()[0] or 0) // SHARD
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(TOGETHER).cast("long")))
    chunks = source.select("key", F.struct(*source.columns[1:]).alias("source"), chunk.alias("from")).repartition("key", "from")
    slots = chunks.select("key", "source", F.explode(F.sequence("from", F.least(F.col("from") + TOGETHER, "source.slots") - 1)).alias("slot"))
    counts = slots.groupBy(F.pmod(F.xxhash64(F.lit(seed), "key", "slot"), F.lit(shards)).alias("shard"), "key").agg(F.count("*").alias("count"), F.first("source").alias("source"))
    earlier = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("shard", "key", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"), "count", "source")


def drawn_blocks(counts: DataFrame, seed: int = 0) -> DataFrame:
    """``shard, key, slot, block, words``: the block in each slot, and how many of its words the slot takes."""
    spread = counts.repartition(shuffle_partitions(counts.sparkSession), "shard", "key")
    slots = spread.select("shard", "key", "source.*", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("slot"))
    done, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    block = permuted(place, F.col("blocks"), F.xxhash64(F.lit(seed), "key", done))
    slots = slots.select("*", done.alias("done"), place.alias("place"), block.alias("block"))
    words = F.when(F.col("block") == F.col("blocks") - 1, F.col("last")).otherwise(F.lit(BLOCK))
    before = F.col("place") * BLOCK - F.when(F.col("place") > F.col("last_at"), BLOCK - F.col("last")).otherwise(F.lit(0))
    return slots.select("shard", "key", "slot", "block", F.when(F.col("done") == F.col("passes"), F.least(words, F.col("rest") - before)).otherwise(words).alias("words"))


def packed(sizes: DataFrame) -> DataFrame:
    """``row, key, block, at, start, words``: the pieces of documents that make up each source's blocks.

    ``at`` is the piece's first word in the block and ``start`` that in the document. A source's documents
    stand in a hashed order that depends on them alone. They are numbered in groups, so that a large
    source is the work of many tasks.
    """
    groups = 1 + sizes.count() // TOGETHER
    grouped = sizes.where("size > 0").withColumn("group", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(groups)))
    totals = grouped.groupBy("key", "group").agg(F.sum("size").alias("words"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("key", "group", F.coalesce(F.sum("words").over(earlier("key").orderBy("group")), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("size").over(earlier("key", "group").orderBy("doc_id", "digest", "row")), F.lit(0))
    placed = grouped.withColumn("inside", inside).join(totals, ["key", "group"]).withColumn("begin", F.col("before") + F.col("inside"))
    end = F.col("begin") + F.col("size")
    pieces = placed.select("row", "key", "begin", end.alias("end"), F.explode(F.sequence(F.floor(F.col("begin") / BLOCK), F.floor((end - 1) / BLOCK))).alias("block"))
    first = F.greatest("begin", F.col("block") * BLOCK)
    return pieces.select("row", "key", "block", (first - F.col("block") * BLOCK).alias("at"), (first - F.col("begin")).alias("start"), (F.least("end", (F.col("block") + 1) * BLOCK) - first).alias("words"))


def mixed_spans(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``shard, key, slot, at, row, start, words``: the mix as word ranges of documents.

    Within a shard, a slot's ranges stand in the order of ``at``.
    """
    blocks = drawn_blocks(drawn_counts(targets, seed), seed).withColumnRenamed("words", "taken")
    spans = packed(sizes).join(blocks.hint("merge"), ["key", "block"])  # the plan is small, the slots made from it are not
    spans = spans.withColumn("words", F.least("words", F.col("taken") - F.col("at")))
    return spans.where("words > 0").select("shard", "key", "slot", "at", "row", "start", "words")


def mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken, source``.

    ``taken`` counts the words that the mix takes from the document, repeats included; those of a source sum to its
    target, rounded. Null texts and texts of white space have size 0 and are in no block. A null source is a
    source of its own, the last one. Repeated rows are separate documents. An empty table gives no rows.
    """
    sizes = stage(counted(docs), "mix-sizes")
    targets = stage(source_targets(sizes), "mix-targets")
    taken = mixed_spans(sizes, targets, seed).groupBy("row").agg(F.sum("words").alias("taken"))
    rows = join_groups(sizes, targets, "key", "rows", sizes.count())
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def mixed_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``shard, source, slot, text``: the mix itself, a row of up to ``BLOCK`` words for each slot.

    Words are joined by single spaces.
    """
    numbered = stage(docs.select("doc_id", "source", "text"), "mix-texts")
    sizes = stage(counted(numbered), "mix-sizes")
    spans = mixed_spans(sizes, source_targets(sizes), seed).join(sizes.select("row", "doc_id", "source", "digest"), "row")
    texts = numbered.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_digest"), "text").dropDuplicates(["_id", "_digest"])
    found = spans.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), (F.col("start") + 1).cast("int"), F.col("words").cast("int")), " ")
    parts = found.select("shard", "source", "slot", F.struct("at", part.alias("part")).alias("part")).groupBy("shard", "source", "slot").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return parts.select("shard", "source", "slot", F.array_join("parts.part", " ").alias("text"))
