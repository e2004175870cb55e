"""Personal data in documents: strict rules, and a character-level LSTM-CRF for what they miss.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers in their usual form.
Their spans in the corpus, and changed copies of them, train a small bidirectional LSTM whose
CRF layer tags each character, so that numbers written in other ways are found too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.shared import map_batches, stage

KINDS = ("email", "ip", "card", "phone")
#: Characters that the network sees at once, and how far windows move on. Each window decides its middle.
WINDOW = 48
STRIDE = 24
#: Most windows of each kind, and without any, that a fit uses.
SAMPLE = 300
#: Hidden units of each direction, and steps of the fit.
HIDDEN = 12
STEPS = 160
#: Shortest span that the network may add.
LEAST_CHARS = 7

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-@")
NUMBERS = re.compile(r"[+0-9][+0-9 ().-]*")
SYMBOLS = "abcdefghijklmnopqrstuvwxyz@.-+()_%/:=#, \n"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` (code points) of what the rules find, by kind and place."""
    found = []
    at = text.find("@")
    while at >= 0:
        start, end = at, at + 1
        while start and text[start - 1] in ADDRESS:
            start -= 1
        while end < len(text) and text[end] in ADDRESS:
            end += 1
        found += [(0, start + m.start(), start + m.end()) for m in EMAIL.finditer(text[start:end])]
        at = text.find("@", end)
    for run in NUMBERS.finditer(text):
        part, first = run[0], run.start()
        if len(part) < 7:
            continue
        found += [(1, first + m.start(), first + m.end()) for m in IP.finditer(part) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for kind, rule, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
            for m in rule.finditer(part):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((kind, first + m.start(), first + m.end()))
    return sorted(found)


def symbols(text: str) -> np.ndarray:
    """A small code for each character: digits are alike, letters lose case, the rest is 'other'."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CODES[np.minimum(codes, 128)]


CODES = np.full(129, len(SYMBOLS) + 1, np.uint8)
for _k, _c in enumerate(SYMBOLS):
    CODES[ord(_c)] = CODES[ord(_c.upper())] = _k
CODES[48:58] = len(SYMBOLS)
DIGIT, AT = len(SYMBOLS), SYMBOLS.index("@")


class Tagger:
    """A bidirectional LSTM over characters with a CRF layer; tag 0 is 'none', others are ``KINDS``."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        h, tags, size = HIDDEN, len(KINDS) + 1, len(SYMBOLS) + 2
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        bias = np.zeros((size, 4 * h), np.float32)
        bias[:, h : 2 * h] = 1  # remember at first
        self.p = {f"{name}{d}": value for d in "fb" for name, value in (("in", draw(size, 4 * h) + bias), ("re", draw(h, 4 * h)))}
        self.p |= {"out": draw(2 * h, tags), "bias": np.zeros(tags, np.float32), "move": np.eye(tags, dtype=np.float32)}

    def _run(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; x is characters x windows."""
        h, c = (np.zeros((x.shape[1], HIDDEN), np.float32) for _ in range(2))
        states, n = np.empty((*x.shape, HIDDEN), np.float32), HIDDEN
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            z = self.p[f"in{d}"][x[t]] + h @ self.p[f"re{d}"]
            gate = 1 / (1 + np.exp(-z[:, : 3 * n]))
            new = np.tanh(z[:, 3 * n :])
            before, c = c, gate[:, n : 2 * n] * c + gate[:, :n] * new
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((t, h, before, gate, new, squashed))
            h = gate[:, 2 * n :] * squashed
            states[t] = h
        return states

    def _emit(self, x: np.ndarray, kept: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self._run(x, d, k) for d, k in zip("fb", kept, strict=True)], axis=2)
        return states, states @ self.p["out"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (windows x characters)."""
        _, score = self._emit(x.T)
        best, back = score[0], np.empty(score.shape, np.int8)
        for t in range(1, len(score)):
            paths = best[:, :, None] + self.p["move"]
            back[t] = paths.argmax(1)
            best = paths.max(1) + score[t]
        tags = np.empty(x.T.shape, np.int8)
        tags[-1] = best.argmax(1)
        for t in range(len(score) - 1, 0, -1):
            tags[t - 1] = back[t][np.arange(len(x)), tags[t]]
        return tags.T

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log-likelihood of tags ``y`` (both characters x windows)."""
        kept: tuple[list, list] = ([], [])
        states, score = self._emit(x, kept)
        move, (length, n, tags) = np.exp(self.p["move"]), score.shape
        own = np.exp(score - score.max(2, keepdims=True))
        alpha, beta = np.empty_like(own), np.ones_like(own)
        alpha[0] = own[0] / own[0].sum(1, keepdims=True)
        for t in range(1, length):
            alpha[t] = own[t] * (alpha[t - 1] @ move)
            alpha[t] /= alpha[t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            beta[t] = (own[t + 1] * beta[t + 1]) @ move.T
            beta[t] /= beta[t].sum(1, keepdims=True)
        p = alpha * beta
        p /= p.sum(2, keepdims=True)
        truth = np.eye(tags, dtype=np.float32)[y]
        off = (truth - p) / n
        joint = alpha[:-1, :, :, None] * move * (own * beta)[1:, :, None, :]
        joint /= joint.sum((2, 3), keepdims=True)
        slope = {"out": np.einsum("tnh,tnk->hk", states, off), "bias": off.sum((0, 1)), "move": (np.einsum("tni,tnj->ij", truth[:-1], truth[1:]) - joint.sum((0, 1))) / n}
        into, h = off @ self.p["out"].T, HIDDEN
        for k, d in enumerate("fb"):
            weights, recurrent = np.zeros_like(self.p[f"in{d}"]), np.zeros_like(self.p[f"re{d}"])
            dh, dc = (np.zeros((n, h), np.float32) for _ in range(2))
            for t, h_before, c_before, gate, new, squashed in reversed(kept[k]):
                dh = dh + into[t][:, k * h : (k + 1) * h]
                dc = dc + dh * gate[:, 2 * h :] * (1 - squashed**2)
                dgate = np.concatenate([dc * new, dc * c_before, dh * squashed], axis=1) * gate * (1 - gate)
                dz = np.concatenate([dgate, dc * gate[:, :h] * (1 - new**2)], axis=1)
                weights += np.eye(len(weights), dtype=np.float32)[x[t]].T @ dz
                recurrent += h_before.T @ dz
                dh, dc = dz @ self.p[f"re{d}"].T, dc * gate[:, h : 2 * h]
            slope[f"in{d}"], slope[f"re{d}"] = weights, recurrent
        return slope

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, batch: int = 128) -> Tagger:
        """Adam steps on labelled windows (windows x characters)."""
        rng = np.random.default_rng(4)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(x), batch)
            for k, g in self._slopes(x[some].T, y[some].T).items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] = (self.p[k] + 0.03 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def tags(self, codes: np.ndarray, every: bool = False) -> np.ndarray:
        """The tag of each character of a text, from overlapping windows.

        Each window decides the characters in its middle, the first and last also those at the ends. An
        added span must have a digit or an at sign, so a window is left out if neither it nor a
        neighbour has one, unless ``every`` is set.
        """
        count = max(1, -(-(len(codes) - WINDOW) // STRIDE) + 1)
        padded = np.full((count - 1) * STRIDE + WINDOW, SYMBOLS.index("\n"), np.uint8)
        padded[: len(codes)] = codes
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]
        marked = ((windows == DIGIT) | (windows == AT)).any(1)
        near = marked.copy()
        near[1:] |= marked[:-1]
        near[:-1] |= marked[1:]
        chosen = np.arange(count) if every else np.flatnonzero(near)
        out = np.zeros(len(padded), np.int8)
        edge = (WINDOW - STRIDE) // 2
        for k in range(0, len(chosen), 4096):
            some = chosen[k : k + 4096]
            for at, tags in zip(some.tolist(), self.decode(windows[some]), strict=True):
                a, b = 0 if at == 0 else edge, WINDOW if at == count - 1 else WINDOW - edge
                out[at * STRIDE + a : at * STRIDE + b] = tags[a:b]
        return out[: len(codes)]


def all_spans(text: str, tagger: Tagger | None, every: bool = False) -> tuple[list, list]:
    """Spans of the rules, and all spans: those and what the network adds where no rule applies."""
    base = rule_spans(text)
    if tagger is None or not text:
        return base, base
    codes = symbols(text)
    if not every and not ((codes == DIGIT) | (codes == AT)).any():
        return base, base
    tags = tagger.tags(codes, every)
    taken = np.zeros(len(codes), bool)
    for _, start, end in base:
        taken[start:end] = True
    added = []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        part = codes[start:end]
        if tags[start] and end - start >= LEAST_CHARS and not taken[start:end].any() and ((part == DIGIT) | (part == AT)).any():
            added.append((int(tags[start]) - 1, start, end))
    return base, sorted(base + added)


def _labelled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Windows around what the rules find, and around short numbers, with each character's tag.

    Other long numbers may be personal data in a form that the rules don't know, so they aren't shown as 'none'.
    """
    rows = []
    for value in batch.column("text"):
        text = value.as_py() or ""
        spans, last = rule_spans(text), -WINDOW
        places = [(kind, start) for kind, start, _ in spans] + [(-1, m.start()) for m in NUMBERS.finditer(text) if sum(map(str.isdigit, m[0])) < LEAST_CHARS]
        for kind, at in places:
            if kind < 0 and at < last + WINDOW:
                continue
            last = at if kind < 0 else last
            begin = max(0, min(at - int(hashlib.md5(text[at : at + 9].encode("utf-8", "replace")).hexdigest()[:4], 16) % (WINDOW // 2), len(text) - WINDOW))
            tags = bytearray(WINDOW)
            for k, start, end in spans:
                for c in range(max(start, begin), min(end, begin + WINDOW)):
                    tags[c - begin] = k + 1
            rows.append((kind if kind >= 0 else -1, text[begin : begin + WINDOW].ljust(WINDOW), bytes(tags)))
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.string(), pa.binary()), strict=True)], ["kind", "window", "tags"])


def changed(window: str, tags: bytes) -> str:
    """A labelled window with its numbers written in another way: no plus sign, other separators."""
    swap = {"+": "0", " ": "-", "(": " ", ")": " "}
    return "".join(swap.get(c, c) if t == 4 else c for c, t in zip(window, tags, strict=True))


def train(docs: DataFrame) -> Tagger | None:
    """Fit on at most ``SAMPLE`` distinct windows of each kind and without any; None if there are no spans."""
    windows = stage(map_batches(docs.select("text"), _labelled, "kind int, window string, tags binary"), "labelled-windows")
    rows = [r for k in range(-1, len(KINDS)) for r in windows.where(F.col("kind") == k).distinct().orderBy(F.xxhash64("window"), "window").limit(SAMPLE).collect()]
    if not any(r.kind >= 0 for r in rows):
        return None
    pairs = [(r.window, r.tags) for r in rows] + [(changed(r.window, r.tags), r.tags) for r in rows if r.kind == 3]
    x = np.stack([symbols(w) for w, _ in pairs])
    return Tagger().fit(x, np.stack([np.frombuffer(t, np.uint8) for _, t in pairs]))


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


FOUND = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"


def personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, a count for each kind, ``base_sha256`` and ``spans``.

    Counts and the digest are of the rules' spans, written ``kind:start:end`` in code points. ``spans`` has
    these and the ones that the network adds. Null texts are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))

    def find(column: pa.Array) -> pa.Array:
        rows: Iterator = (all_spans(value.as_py() or "", shared.value) for value in column)
        out = [(*(sum(k == kind for k, _, _ in base) for kind in range(len(KINDS))), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)) for base, spans in rows]
        names = [part.split()[0] for part in FOUND.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)

    return docs.select("doc_id", F.arrow_udf(find, FOUND)("text").alias("found")).select("doc_id", "found.*")
