"""Toxic spans and document scores from a linear-chain conditional random field (CRF).

Only documents are labelled, so token labels come from a small set of words and word beginnings
that are far more common in toxic training documents than in clean ones. The CRF learns a
weight for each such feature and for staying in or leaving a span. Forward-backward marginals
of every word then add up to a document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.words import Words, find_words, text_blocks

#: Most labelled documents of each class that a fit uses, and their longest text.
TOXIC_SAMPLE = 2000
CLEAN_SAMPLE = 3000
SAMPLE_CHARS = 20_000
#: Words in a training sequence; shorter texts are padded.
SEQUENCE = 48
REJECT_AT = 0.7
#: Shorter texts count as this many words when the share of toxic words is taken.
SHORT = 20

FOUND = "score double, spans array<struct<start:int,end:int,p:double>>"
#: Smallest marginal of a word that counts as offending.
SPAN_P = 0.5


def token_features(words: Words) -> np.ndarray:
    """Hashes of each word and its first 4, 5, 6 and 7 bytes, one column each."""
    return np.stack([words.hash, *(words.prefix_hash(n) for n in (4, 5, 6, 7))], axis=1)


def _scan(weight: np.ndarray, begins: np.ndarray, first: float, stay: np.ndarray) -> np.ndarray:
    """Odds of the toxic state after each word, given the words up to it.

    The odds move by ``r -> w * (t01 + t11 r) / (t00 + t10 r)`` and start afresh at ``begins``. Such steps
    compose like 2x2 matrices, so the words are cut into rows that numpy handles side by
    side: first the product of each row, then the odds that enter it, then the odds inside.
    """
    (t00, t01), (t10, t11) = stay
    width = max(1, int(len(weight) ** 0.5))
    rows = -(-len(weight) // width)
    pad = lambda x, value: np.concatenate([x, np.full(rows * width - len(x), value, x.dtype)]).reshape(rows, width).T.copy()
    w, new = pad(weight, 1.0), pad(begins, True)
    a, b, c, d = (np.full(rows, x) for x in (1.0, 0.0, 0.0, 1.0))
    for k in range(width):
        fresh, wk = new[k], w[k]
        a, b, c, d = wk * (t11 * a + t01 * c), wk * (t11 * b + t01 * d), t10 * a + t00 * c, t10 * b + t00 * d
        if fresh.any():
            a, c, b, d = np.where(fresh, 0, a), np.where(fresh, 0, c), np.where(fresh, wk * first, b), np.where(fresh, 1, d)
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    enter, r = np.zeros(rows), 0.0
    for k, (ak, bk, ck, dk) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist(), strict=True)):
        enter[k] = r
        r = (ak * r + bk) / max(ck * r + dk, 1e-300)
    odds = np.empty_like(w)
    r = enter
    for k in range(width):
        r = np.where(new[k], w[k] * first, w[k] * (t01 + t11 * r) / (t00 + t10 * r))
        odds[k] = r
    return odds.T.reshape(-1)[: len(weight)]


def marginals(weight: np.ndarray, offsets: np.ndarray, first: float, stay: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, given all words of its document.

    ``weight`` has each word's own odds; ``stay[a, b]`` is the potential of state b after state a.
    """
    if not len(weight):
        return np.zeros(0)
    begins, ends = np.zeros(len(weight), bool), np.zeros(len(weight), bool)
    filled = np.diff(offsets) > 0
    begins[offsets[:-1][filled]] = ends[offsets[1:][filled] - 1] = True
    before = _scan(weight, begins, first, stay)
    after = _scan(weight[::-1], ends[::-1], 1.0, stay.T)[::-1]
    odds = before * after / weight
    return odds / (1 + odds)


@dataclass
class ToxicityModel:
    """Feature weights of words, the chain's potentials and the document score's coefficients."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    first: float
    stay: np.ndarray
    score: np.ndarray
    near: np.ndarray

    def word_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.bias)
        for column in features.T:
            at = np.flatnonzero(self.near[column & np.uint64(len(self.near) - 1)])
            place = np.minimum(np.searchsorted(self.features, column[at]), len(self.features) - 1)
            same = self.features[place] == column[at]
            total[at[same]] += self.weights[place[same]]
        return np.exp(np.clip(total, -30, 30))

    def document_features(self, p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Expected toxic words of each document and their number per hundred words, on log scales."""
        total = np.concatenate([[0], np.cumsum(np.where(p > 0.05, p, 0))])
        total = np.maximum(total[offsets[1:]] - total[offsets[:-1]], 0)
        share = total / np.maximum(np.diff(offsets), SHORT)
        return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * share)], axis=1)

    def tag(self, column: pa.Array) -> pa.Array:
        """Score and offending spans (byte offsets in the UTF-8 text) of each text."""
        scores, spans = [], []
        for texts in text_blocks(column):
            words = find_words(texts)
            p = marginals(self.word_odds(token_features(words)), words.offsets, self.first, self.stay)
            scores += (1 / (1 + np.exp(-self.document_features(p, words.offsets) @ self.score))).tolist()
            rows: list[list[dict]] = [[] for _ in range(len(words.offsets) - 1)]
            hot = np.flatnonzero(p >= SPAN_P)
            for k, row in zip(hot.tolist(), (np.searchsorted(words.offsets, hot, "right") - 1).tolist(), strict=True):
                start, end = (int(x - texts.offsets[row]) for x in (words.start[k], words.end[k]))
                if rows[row] and k and p[k - 1] >= SPAN_P and k > words.offsets[row]:
                    last = rows[row][-1]
                    last["end"], last["p"] = end, max(last["p"], float(p[k]))
                else:
                    rows[row].append({"start": start, "end": end, "p": float(p[k])})
            spans += rows
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "spans"])


def offending_features(rows: list[np.ndarray], toxic: np.ndarray, cover: int = 3, least: int = 3, times_as_common: int = 5) -> np.ndarray:
    """A few features that explain the toxic documents and are much rarer in clean ones.

    ``rows`` has each document's words x features. A feature gains the toxic documents that it is in, but no
    more than its occurrences there beyond ``times_as_common`` times those that its rate in clean text would give.
    The feature that gains most is taken again and again while it gains ``least``. The words that have it are then
    explained, and documents with ``cover`` features are done.
    """
    bad, good = ([row for row, is_toxic in zip(rows, toxic.tolist(), strict=True) if is_toxic == kind] for kind in (True, False))
    values, count = np.unique(np.concatenate([np.unique(row) for row in bad]), return_counts=True)
    values = values[count >= least]
    if not len(values):
        return values

    def known(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` of the row's features, and the word that has each."""
        place = np.minimum(np.searchsorted(values, row), len(values) - 1)
        same = values[place] == row
        return place[same], np.nonzero(same)[0]

    def occurrences(texts: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(values))
        for row in texts:
            total += np.bincount(known(row)[0], minlength=len(values))
        return total

    expected = occurrences(good) * times_as_common * sum(map(len, bad)) / max(1, sum(map(len, good)))
    common = occurrences(bad) - expected >= least
    values, expected = values[common], expected[common]
    if not len(values):
        return values
    places, words = zip(*map(known, bad), strict=True)
    begins = np.cumsum([0, *map(len, bad)])
    index, word = np.concatenate(places), np.concatenate([w + begin for w, begin in zip(words, begins, strict=False)])
    order = np.lexsort((word, index))
    index, word = index[order], word[order]
    doc, times, found = np.searchsorted(begins, word, "right") - 1, np.zeros(len(bad), int), []
    while len(index):
        new = np.ones(len(index), bool)
        new[1:] = (index[1:] != index[:-1]) | (doc[1:] != doc[:-1])
        gain = np.minimum(np.bincount(index[new], minlength=len(values)), np.bincount(index, minlength=len(values)) - expected)
        best = int(np.argmax(gain))
        if gain[best] < least:
            break
        found.append(best)
        explained = np.zeros(begins[-1], bool)
        explained[word[index == best]] = True
        times[np.unique(doc[index == best])] += 1
        left = ~explained[word] & (times[doc] < cover) & (gain[index] >= least)
        index, word, doc = index[left], word[left], doc[left]
    return values[found]


def fit_chain(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, weights: np.ndarray, size: int, steps: int = 150) -> tuple[np.ndarray, float, float, np.ndarray]:
    """Weights, bias, first odds and potentials that make ``labels`` likely, by gradient ascent.

    ``features`` has ``size`` where a word lacks one; sequences x words x features. Only the first
    ``lengths`` words of each sequence count, each as ``weights`` of its sequence; the rest is padding. The gradient of
    each parameter is its count in the labels less its expected count under the marginals.
    """
    n, length, _ = features.shape
    real = np.arange(length) < lengths[:, None]
    counts = real * weights[:, None]
    theta = np.zeros(size + 1 + 1 + 1 + 4)
    theta[size + 1] = -3.0
    moment, square = np.zeros_like(theta), np.zeros_like(theta)
    y = labels.astype(float)
    pairs = np.stack([(1 - y[:, :-1]) * (1 - y[:, 1:]), (1 - y[:, :-1]) * y[:, 1:], y[:, :-1] * (1 - y[:, 1:]), y[:, :-1] * y[:, 1:]])
    pairs = (pairs * counts[:, 1:]).sum((1, 2))
    for step in range(1, steps + 1):
        emit = np.exp(np.clip(theta[:size + 1][features].sum(2) + theta[size + 1], -30, 30))
        t = np.exp(theta[-4:]).reshape(2, 2)
        alpha, beta = np.empty((length, n, 2)), np.ones((length, n, 2))
        own = np.stack([np.ones_like(emit), emit], 2)
        now = own[:, 0] * [1.0, np.exp(theta[size + 2])]
        for k in range(length):
            now = now if k == 0 else own[:, k] * (now @ t)
            now = now / now.sum(1, keepdims=True)
            alpha[k] = now
        for k in range(length - 2, -1, -1):
            back = (own[:, k + 1] * beta[k + 1]) @ t.T
            beta[k] = np.where(real[:, k + 1, None], back / back.sum(1, keepdims=True), 1.0)
        p = alpha * beta
        p = (p / p.sum(2, keepdims=True))[:, :, 1].T
        joint = alpha[:-1, :, :, None] * t * (own[:, 1:] * beta[1:].transpose(1, 0, 2)).transpose(1, 0, 2)[:, :, None, :]
        joint = (joint / joint.sum((2, 3), keepdims=True) * counts.T[1:, :, None, None]).sum((0, 1)).reshape(4)
        off = (y - p) * counts
        slope = np.concatenate([np.bincount(features.ravel(), np.repeat(off.ravel(), features.shape[2]), size + 1), [off.sum(), off[:, 0].sum()], pairs - joint])
        slope -= 0.5 * theta
        slope[size] = 0
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.3 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:size], theta[size + 1], float(np.exp(theta[size + 2])), np.exp(theta[-4:]).reshape(2, 2)


def fit_model(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray | None = None) -> ToxicityModel:
    """Fit the chain and the document score to labelled texts, each counted as its weight (1 by default).

    Without both classes, or without words that tell them apart, every score is the same and at most 0.5, so
    that no text is rejected.
    """
    weights = np.ones(len(toxic)) if weights is None else weights
    parts = [(words.offsets, token_features(words)) for words in map(find_words, text_blocks(texts))]
    rows = [x[a:b] for offsets, x in parts for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    both = 0 < toxic.sum() < len(toxic)
    features = np.sort(offending_features(rows, toxic)) if both else np.zeros(0, np.uint64)
    near = np.zeros(1 << 20, bool)
    near[features & np.uint64(len(near) - 1)] = True
    rate = min(0.0, np.log((weights[toxic].sum() + 0.5) / (weights[~toxic].sum() + 0.5)))
    model = ToxicityModel(features, np.zeros(len(features)), -20.0, 1.0, np.ones((2, 2)), np.array([rate, 0.0, 0.0]), near)
    if not len(features):
        return model
    size = len(features)
    coded, labels, lengths = [], [], []
    for row, bad in zip(rows, toxic.tolist(), strict=True):
        place = np.minimum(np.searchsorted(features, row), size - 1)
        place = np.where(features[place] == row, place, size)
        hit = (place < size).any(1) & bad
        start = max(0, int(np.argmax(hit)) - SEQUENCE // 2) if hit.any() else 0
        start = max(0, min(start, len(row) - SEQUENCE))
        lengths.append(min(len(row), SEQUENCE))
        padding = SEQUENCE - lengths[-1]
        coded.append(np.pad(place[start : start + SEQUENCE], ((0, padding), (0, 0)), constant_values=size))
        labels.append(np.pad(hit[start : start + SEQUENCE], (0, padding)))
    model.weights, model.bias, model.first, model.stay = fit_chain(np.stack(coded), np.stack(labels), np.array(lengths), weights, size)
    x = np.concatenate([model.document_features(marginals(model.word_odds(f), offsets, model.first, model.stay), offsets) for offsets, f in parts])
    loss = lambda score: weights @ (np.logaddexp(0, x @ score) - toxic * (x @ score)) + 0.05 * score @ score
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge, halved where they overshoot
        p = 1 / (1 + np.exp(-np.clip(x @ model.score, -30, 30)))
        step = np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (weights * (toxic - p)) - 0.1 * model.score)
        while loss(model.score + step) > loss(model.score) and np.abs(step).max() > 1e-9:
            step = step / 2
        model.score = model.score + step
    return model


def held_out(doc_id: str = "doc_id"):
    """True for the third of the rows whose labels no fit sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents (``doc_id, toxic``) that are not held out.

    The sample has at most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` clean documents, picked by a hash of
    their id, without texts longer than ``SAMPLE_CHARS``; equal texts count once. Each class is weighted by
    how many labelled documents one of its sample stands for, so scores follow the ratio of all labels.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    count = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    by_hash = lambda toxic, most: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = by_hash(True, TOXIC_SAMPLE).unionByName(by_hash(False, CLEAN_SAMPLE))
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    sample = short.join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow().combine_chunks()
    table = sample.group_by("text").aggregate([("toxic", "max")]).sort_by("text")
    toxic = np.array(table["toxic_max"].to_pylist(), bool)
    weights = np.where(toxic, max(1, count.get(True, 0) / TOXIC_SAMPLE), max(1, count.get(False, 0) / CLEAN_SAMPLE))
    return fit_model(table["text"].combine_chunks(), toxic, weights * len(toxic) / max(1, weights.sum()))


def tag_column(docs: DataFrame, model: ToxicityModel, text_column: str = "text"):
    """The struct ``score, spans`` of a text; spans are byte ranges of offending words. Null is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return F.arrow_udf(lambda text: shared.value.tag(text), FOUND)(F.col(text_column))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted, spans``."""
    tagged = docs.select("doc_id", tag_column(docs, train(docs, labels)).alias("found"))
    score = F.col("found.score")
    return tagged.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= REJECT_AT).cast("int").alias("predicted"), F.col("found.spans").alias("spans"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score ``REJECT_AT`` or more; all columns stay as they are."""
    return docs.where(tag_column(docs, train(docs, labels))["score"] < REJECT_AT)
