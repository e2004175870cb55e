"""License texts and phrases in documents, found by diagonal voting.

Whole license texts: every run of ``GRAM`` words of a document is hashed and joined to the places of
the same run in the texts of ``license_texts/``. A match at word ``p`` of a document and word ``q`` of
a license votes for the diagonal ``p - q``, where the license would begin. Words put in or left out
shift what follows to a neighbouring diagonal, so those are merged, and a span counts if its matches
cover enough of the license's words.

Phrases that name a license are too short for that, and word pairs vote for them instead.

Every pair of neighbouring words is joined to the positions of the same pair in a small set of
phrases. A match at word ``p`` of a document and word ``q`` of a phrase votes for the diagonal
``p - q``, where the phrase would begin. All votes on one diagonal are a literal quotation.
Pairs also match over one word put in or left out, and neighbouring diagonals are merged, so such
a phrase is still found. A word that tells licenses apart cannot be left out, nor can any
of a phrase of three words. Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Label and whether only literal quotations count, by phrase. No phrase has two very common words in a row.
PHRASES = {
    "gnu general public license": ("gpl", True),
    "apache license": ("apache", True),
    "cc by": ("cc-by", True),
    "mit license": ("mit", True),
    "gnu lesser general public license": ("lgpl", False),
    "gnu affero general public license": ("agpl", False),
    "mozilla public license": ("mpl", False),
    "creative commons attribution": ("cc-by", False),
    "permission is hereby granted free of charge": ("mit", False),
    "redistributions of source code must retain": ("bsd", False),
    "licensed under the apache license version": ("apache", False),
}
#: Words without which a phrase would name another license or none.
NAMES = frozenset({"lesser", "affero", "mozilla", "commons", "apache"})
#: Share of a phrase's words that a span must have, and how far apart merged diagonals may be.
LEAST_SHARE = 0.75
NEIGHBOURS = 2

#: Words hashed together for whole texts, the share of a text's words that a span must match, and how
#: many words may be put in or left out at one place.
GRAM = 4
LEAST_TEXT_SHARE = 0.6
LONGEST_GAP = 20

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column | str) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), NOT_A_WORD), "")


def phrase_pairs(docs: DataFrame, phrases: dict[str, tuple[str, bool]]) -> DataFrame:
    """``pair, apart, phrase, at, literal, covers``: where each word pair stands in each phrase.

    ``apart`` is the distance of the two words in a document: 2 if a word was put in. ``literal`` has the
    pair's bit if nothing was put in or left out, and ``covers`` the bits of both words.
    """
    rows = []
    for k, (phrase, (_, literal_only)) in enumerate(phrases.items()):
        words = phrase.split()
        for apart, step in [(1, 1)] if literal_only else [(1, 1), (2, 1), (1, 2)]:
            for at, (a, b) in enumerate(zip(words, words[step:], strict=False)):
                rows.append((f"{a} {b}", apart, k, at, (apart == step) << at, 1 << at | 1 << (at + step)))
    return docs.sparkSession.createDataFrame(rows, "pair string, apart int, phrase int, at int, literal long, covers long")


def license_spans(docs: DataFrame, phrases: dict[str, tuple[str, bool]] = PHRASES) -> DataFrame:
    """``doc_id, n_words, phrase, start, share, literal``: phrases found in each document.

    A document without any has one row with null ``phrase``. Rows that share an id are taken as
    copies of one document. ``phrase`` is a position in ``phrases``.
    """
    known = sorted({word for phrase in phrases for word in phrase.split()})
    pair = lambda apart: F.struct(F.lit(apart).alias("apart"), F.concat_ws(" ", "word", F.get("words", F.col("pos") + apart)).alias("pair"))
    pairs = (
        docs.select("doc_id", words_of("text").alias("words")).select("doc_id", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "word"))
        .where(F.col("word").isin(known) | F.coalesce(F.col("pos") == 0, F.lit(True)))
        .select("doc_id", "n_words", "pos", F.explode(F.array(pair(1), pair(2))).alias("p")).select("doc_id", "n_words", "pos", "p.*")
    )
    votes = (
        pairs.join(F.broadcast(phrase_pairs(docs, phrases)), ["pair", "apart"], "left")
        .where(F.col("phrase").isNotNull() | F.coalesce(F.col("pos") == 0, F.lit(True)))
        .select("doc_id", "n_words", "phrase", (F.col("pos") - F.col("at")).alias("diagonal"), "literal", "covers")
        .repartition("doc_id")
    )
    lines = votes.groupBy("doc_id", "phrase", "diagonal").agg(F.max("n_words").alias("n_words"), F.bit_or("literal").alias("literal"), F.bit_or("covers").alias("covers"))
    of_phrase = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("phrase") + 1)
    size = of_phrase([len(phrase.split()) for phrase in phrases])
    names = of_phrase([sum(1 << k for k, word in enumerate(phrase.split()) if word in NAMES) for phrase in phrases])
    literal_only = of_phrase([only for _, only in phrases.values()])
    by_phrase = Window.partitionBy("doc_id", "phrase").orderBy("diagonal")
    apart = F.col("literal") | F.lag("literal").over(by_phrase) | (F.col("diagonal") - F.lag("diagonal").over(by_phrase) > NEIGHBOURS)
    enough = (F.bit_count("covers") >= LEAST_SHARE * size) & (F.col("covers").bitwiseAND(names) == names)
    return (
        lines.withColumn("literal", F.bit_count("literal") == size - 1).withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(by_phrase))
        .groupBy("doc_id", "phrase", "span")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.min("diagonal").cast("long").alias("start"), F.bit_or("covers").alias("covers"), F.max("literal").alias("literal"))
        .withColumn("share", F.bit_count("covers") / size)
        .withColumn("found", F.coalesce(F.when(literal_only, F.col("literal")).otherwise(enough), F.lit(False)))
        .select("doc_id", "n_words", *(F.when(F.col("found"), F.col(c)).alias(c) for c in ("phrase", "start", "share", "literal")))
    )


def license_texts(docs: DataFrame) -> DataFrame:
    """``label, n_template, at, gram``: the word runs of each known license text, one row per place."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    texts = docs.sparkSession.createDataFrame([(f.stem, f.read_text("utf-8")) for f in files], "label string, template string")
    words = texts.select("label", words_of("template").alias("template")).withColumn("n_template", F.size("template"))
    places = words.select("*", F.explode(F.sequence(F.lit(0), F.col("n_template") - GRAM)).alias("at"))
    return places.select("label", "n_template", "at", F.slice("template", F.col("at") + 1, GRAM).alias("gram"))


def text_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, label, first_word, last_word, share``: near-literal copies of whole license texts.

    Words count from 0, and ``share`` is the part of the license's words found. A span begins
    and ends with ``GRAM`` unchanged words. Documents without a copy have no row; a text quoted twice has two. Rows that share an id are taken as copies of one document.
    """
    known = license_texts(docs).withColumn("hash", F.xxhash64(*(F.get("gram", F.lit(k)) for k in range(GRAM))))
    words = docs.select("doc_id", words_of("text").alias("words")).select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
    hashed = words.withColumn("hash", F.xxhash64("word", *(F.get("words", F.col("pos") + k) for k in range(1, GRAM))))
    votes = (
        hashed.join(F.broadcast(known), "hash")  # a row per word of the license texts
        .where(F.slice("words", F.col("pos") + 1, GRAM) == F.col("gram"))
        .select("doc_id", "label", "n_template", "at", "pos", (F.col("pos") - F.col("at")).alias("diagonal"))
    )
    lines = votes.groupBy("doc_id", "label", "diagonal").agg(
        F.first("n_template").alias("n_template"), F.collect_set("at").alias("places"), F.min("pos").alias("first_word"), F.max("pos").alias("last_word"))
    by_text = Window.partitionBy("doc_id", "label").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_text) > LONGEST_GAP, F.lit(True)).cast("int")
    matched = F.array_distinct(F.flatten(F.transform(F.array_distinct(F.flatten(F.collect_set("places"))), lambda at: F.sequence(at, at + GRAM - 1))))
    return (
        lines.withColumn("begins", begins).withColumn("span", F.sum("begins").over(by_text))
        .groupBy("doc_id", "label", "span")
        .agg(F.min("first_word").cast("long").alias("first_word"), (F.max("last_word") + GRAM - 1).cast("long").alias("last_word"), (F.size(matched) / F.first("n_template")).alias("share"))
        .where(F.col("share") >= LEAST_TEXT_SHARE).drop("span")
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    Base columns count literal places of the first four phrases. ``labels`` adds those of the longer
    phrases and of whole license texts, and ``score`` is the largest share of a phrase's or text's words
    found. A null text has no words.
    """
    # Spark takes an element at a null position for non-null, so the null is stated here.
    of_phrase = lambda values: F.when(F.col("phrase").isNotNull(), F.element_at(F.array(*map(F.lit, values)), F.col("phrase") + 1))
    label, base = of_phrase([name for name, _ in PHRASES.values()]), of_phrase([only for _, only in PHRASES.values()])
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(found)), ",")
    phrases = license_spans(docs).select("doc_id", "n_words", label.alias("label"), "share", F.when(base, label).alias("base"), F.when(base, F.col("start")).alias("start"))
    return phrases.unionByName(text_spans(docs).select("doc_id", "label", "share"), allowMissingColumns=True).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count("start").alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        joined("base").alias("base_labels"), joined("label").alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
