"""Logistic fits of many models at once: each pass over the data serves all of them.

A Newton step needs the gradient and the Hessian of the loss, which are sums over rows. One pass adds them up for
every model, whatever rows and predictors each has, and only these sums come back to the driver. So the number of
passes is that of the slowest model's steps, not of the models.

An unpenalised model may have no finite maximum, or more than one. ``has_maximum`` decides this from the data rather
than from the size of what a fit returns: a unique maximum exists exactly when every direction of the coefficients
makes some row less likely. A few rows that prove it are enough, and passes over the data add rows until they do, or
until a direction is found that no row speaks against.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squared distance to the optimum, in standard errors, at which one more step is exact.
CLOSE = 1e-14
#: Relative size below which a sum of rows or a margin counts as zero.
ZERO = 1e-10
#: Rows that a task reports against a direction.
ROWS = 5


@dataclass(frozen=True)
class Problem:
    """A model to fit: the name of its row set, and its predictors."""

    rows: str
    predictors: tuple[str, ...]


@dataclass(frozen=True)
class Optimum:
    """Where the penalised loss is smallest; the intercept, if there is one, is the first weight."""

    weights: np.ndarray
    hessian: np.ndarray
    loss: float
    n: int
    n_pos: int


class Rows:
    """The rows of a frame, as each model sees them."""

    def __init__(self, frame: DataFrame, row_sets: Mapping[str, Column], problems: Sequence[Problem], label: str, intercept: bool):
        self.problems, self.intercept = list(problems), intercept
        self.columns = list(dict.fromkeys(p for problem in problems for p in problem.predictors))
        self.sets = list(dict.fromkeys(problem.rows for problem in problems))
        self.frame = frame.select(
            F.col(label).cast("double").alias("label"), *(F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(self.columns)),
            *(F.coalesce(row_sets[name], F.lit(False)).alias(f"in{k}") for k, name in enumerate(self.sets)))

    def visit(self, which: Sequence[int], add: Callable, emit: Callable, schema: str) -> DataFrame:
        """One pass: in each task, ``add(model, x, y, state)`` takes in the rows of each model in ``which`` batch by batch.

        ``state`` is None at first and then what ``add`` returned; ``emit(model, state)`` gives rows of ``schema`` at the end.
        """
        problems, columns, sets, intercept = self.problems, self.columns, self.sets, self.intercept
        names = [part.split()[0] for part in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            states: dict[int, object] = {}
            for batch in batches:
                label = batch.column("label").to_numpy()
                wide = np.stack([np.ones(len(label)), *(batch.column(f"x{k}").to_numpy() for k in range(len(columns)))], axis=1)
                rows = {}
                for k, name in enumerate(sets):
                    inside = batch.column(f"in{k}").to_numpy(zero_copy_only=False)
                    rows[name] = wide[inside], label[inside]
                for k in which:
                    x, y = rows[problems[k].rows]
                    own = [0] * intercept + [1 + columns.index(p) for p in problems[k].predictors]
                    if len(y):
                        states[k] = add(k, x[:, own], y, states.get(k))
            if found := [row for k, state in states.items() for row in emit(k, state)]:
                yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], names)

        return self.frame.mapInArrow(run, schema)

    def sums(self, weights: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        """For each model at its weights: rows, positives, loss, gradient and Hessian, in one array."""

        def add(k: int, x: np.ndarray, y: np.ndarray, total: np.ndarray | None) -> np.ndarray:
            z = x @ weights[k]
            p = np.exp(-np.logaddexp(0, -z))
            hessian = (x * (p * np.exp(-np.logaddexp(0, z)))[:, None]).T @ x
            part = np.concatenate([[len(y), y.sum(), np.logaddexp(0, np.where(y > 0, -z, z)).sum()], x.T @ (p - y), hessian.ravel()])
            return part if total is None else total + part

        rows = self.visit(list(weights), add, lambda k, total: [(k, i, float(v)) for i, v in enumerate(total)], "model long, place long, value double")
        width = {k: 3 + len(w) + len(w) ** 2 for k, w in weights.items()}
        out = {k: np.zeros(width[k]) for k in weights}
        for k, place, value in rows.groupBy("model", "place").agg(F.sum("value")).collect():
            out[k][place] = value
        return out

    def against(self, directions: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Rows that each direction (a column) makes less likely, the worst of each task; signed so that likelier is positive."""

        def add(k: int, x: np.ndarray, y: np.ndarray, worst: list | None) -> list:
            signed = x * np.where(y > 0, 1.0, -1.0)[:, None]
            size = np.linalg.norm(signed, axis=1)
            signed = signed[size > 0] / size[size > 0, None]
            out = []
            for j, direction in enumerate(directions[k].T):
                rows = signed if worst is None else np.concatenate([worst[j], signed])
                margin = rows @ direction / np.linalg.norm(direction)
                order = np.argsort(margin)[:ROWS]
                out.append(rows[order[margin[order] < -ZERO]])
            return out

        def emit(k: int, worst: list) -> list[tuple]:
            return [(k, j, i, float(row @ directions[k][:, j]), row.tolist()) for j, rows in enumerate(worst) for i, row in enumerate(rows)]

        rows = self.visit(list(directions), add, emit, "model long, direction long, place long, margin double, row array<double>")
        found = rows.groupBy("model", "direction", "place").agg(F.min(F.struct("margin", "row")).alias("worst"))
        out: dict[int, list] = {k: [] for k in directions}
        for r in found.collect():
            out[r.model].append(r.worst.row)
        return {k: np.array(v).reshape(-1, len(directions[k])) for k, v in out.items()}


def solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """``matrix`` (positive definite) times what is ``vector``, whatever the scales of the predictors."""
    scale = 1 / np.sqrt(np.diag(matrix))
    return scale * np.linalg.solve(matrix * np.outer(scale, scale), scale * vector)


def fit(rows: Rows, penalty: float = 0.0, which: Sequence[int] | None = None) -> dict[int, Optimum | None]:
    """The optimum of each model, for a loss of the summed log-loss plus half the squared slopes times ``penalty``.

    A model without rows has none. One whose labels are all equal has slopes of 0 and an infinite intercept, if it
    has one. Without a penalty, only models that have a unique finite maximum may be given.
    """
    size = {k: rows.intercept + len(rows.problems[k].predictors) for k in (range(len(rows.problems)) if which is None else which)}
    now = {k: np.zeros(n) for k, n in size.items()}
    before: dict[int, tuple[np.ndarray, float]] = {}
    done: dict[int, Optimum | None] = {}
    while now:
        for k, total in rows.sums(now).items():
            n, n_pos, w = int(total[0]), int(total[1]), now[k]
            if not n:
                done[k] = None
                del now[k]
                continue
            if rows.intercept and n_pos in (0, n):  # nothing holds the intercept back
                done[k] = Optimum(np.array([np.inf if n_pos else -np.inf] + [0.0] * (len(w) - 1)), np.zeros((len(w), len(w))), 0.0, n, n_pos)
                del now[k]
                continue
            own = np.full(size[k], penalty)
            own[: rows.intercept] = 0
            loss = total[2] + 0.5 * float(own @ w**2)
            if k in before and loss > before[k][1] + 1e-9 * abs(before[k][1]):
                now[k] = (w + before[k][0]) / 2  # the step was too long
                continue
            gradient = total[3 : 3 + size[k]] + own * w
            hessian = total[3 + size[k] :].reshape(size[k], -1) + np.diag(own)
            step = solve(hessian, gradient)
            before[k], now[k] = (w, loss), w - step
            if gradient @ step < CLOSE:
                done[k] = Optimum(now.pop(k), hessian, float(total[2]), n, n_pos)
    return done


def positive_sum(rows: np.ndarray) -> np.ndarray:
    """The shortest sum of ``rows`` with every factor at least 1.

    If it is not zero, it is a direction in which no row is negative; if it is, no direction favours some rows and
    opposes none.
    """
    extra = np.zeros(len(rows))
    free = np.zeros(len(rows), bool)
    rest = -rows.sum(0)
    while True:
        gain = np.where(free, 0, rows @ rest)
        if free.all() or gain.max() <= ZERO * max(1.0, np.abs(rest).max()):
            return -rest
        free[np.argmax(gain)] = True
        while True:
            best = np.zeros(len(rows))
            best[free] = np.linalg.lstsq(rows[free].T, -rows.sum(0), rcond=None)[0]
            low = free & (best <= 0)
            if not low.any():
                break
            move = np.min(extra[low] / np.maximum(extra[low] - best[low], 1e-300))
            extra += move * (best - extra)
            free &= ~(low & (extra <= ZERO))
            extra[~free] = 0
            if not free.any():
                break
        extra = np.where(free, best, 0)
        rest = -rows.sum(0) - extra @ rows


def has_maximum(rows: Rows) -> dict[int, bool]:
    """Whether each unpenalised model has exactly one finite maximum."""
    out: dict[int, bool] = {}
    shape: dict[int, np.ndarray] = {}
    for k, total in rows.sums({k: np.zeros(rows.intercept + len(p.predictors)) for k, p in enumerate(rows.problems)}).items():
        d = rows.intercept + len(rows.problems[k].predictors)
        moments = total[3 + d :].reshape(d, d)
        scale = np.sqrt(np.diag(moments))
        if not scale.all():
            out[k] = False
            continue
        values, vectors = np.linalg.eigh(moments / np.outer(scale, scale))
        if values[0] <= 1e-14 * d * values[-1]:  # predictors that depend on each other
            out[k] = False
        else:
            shape[k] = vectors / np.sqrt(values) / scale[:, None]  # directions along which the rows spread evenly
    known = {k: np.zeros((0, len(s))) for k, s in shape.items()}
    ask = {k: np.concatenate([s, -s], axis=1) for k, s in shape.items()}
    while ask:
        found = rows.against(ask)
        ask = {}
        for k, new in found.items():
            if not len(new):
                out[k] = False
                continue
            more = np.unique(np.concatenate([known[k], new]), axis=0)
            if len(more) == len(known[k]):  # what speaks against the direction is as small as rounding
                out[k] = False
                continue
            known[k] = more
            even = known[k] @ shape[k]
            even /= np.linalg.norm(even, axis=1)[:, None]
            total = positive_sum(even)
            if np.linalg.norm(total) > 1e-9 * len(even):
                ask[k] = (shape[k] @ total)[:, None]
                continue
            _, sizes, directions = np.linalg.svd(even)
            missing = directions[np.concatenate([sizes, np.zeros(len(directions) - len(sizes))]) <= 1e-9]
            if len(missing):
                ask[k] = np.concatenate([shape[k] @ missing.T, -shape[k] @ missing.T], axis=1)
            else:
                out[k] = True
    return out
