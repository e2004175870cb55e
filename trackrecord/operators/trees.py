"""Gini decision trees that consider every possible split.

Trees of all thresholds grow together, one level a pass. For every open node and predictor, the rows are counted per
value, and running class counts over the sorted values give the impurity of each place to split. The sort is
partitioned by range, so the values of a large node are spread over many tasks. Only the best places come to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS
from trackrecord.operators.ordering import running_totals
from trackrecord.runtime import write_once

DECIMALS = 6
#: Relative difference within which two impurities are compared exactly.
NEAR = 1e-12


@dataclass(frozen=True)
class Node:
    """A node of the tree of ``threshold``; its children are ``2 * number`` (below the cut) and ``2 * number + 1``."""

    threshold: int
    number: int
    n: int
    n_pos: int
    predictor: str | None = None
    cut: float | None = None

    def row(self) -> tuple:
        p = self.n_pos / self.n
        return (self.threshold, self.number, self.predictor, self.cut, self.n, self.n_pos, 1 - p * p - (1 - p) * (1 - p), int(2 * self.n_pos > self.n))


def purity(n_left: int, pos_left: int, n: int, n_pos: int) -> Fraction:
    """Rows less the summed impurity of both children; the best split has most."""
    part = lambda size, pos: Fraction(pos * pos + (size - pos) ** 2, size)
    return part(n_left, pos_left) + part(n - n_left, n_pos - pos_left)


def place(splits: Sequence[Node]) -> Column:
    """The number of the node that a row falls into, after all ``splits`` (parents first)."""
    number = F.lit(1)
    for depth in sorted({s.number.bit_length() for s in splits}):
        step = None
        for s in (s for s in splits if s.number.bit_length() == depth):
            here = (F.col("roi_threshold") == s.threshold) & (number == s.number)
            child = F.when(F.col(s.predictor) < s.cut, 2 * s.number).otherwise(2 * s.number + 1)
            step = F.when(here, child) if step is None else step.when(here, child)
        number = step.otherwise(number)
    return number


def grow(frame: DataFrame, predictors: Sequence[str], depth: Mapping[int, int], label: str = SETTINGS.label) -> list[Node]:
    """The nodes of each threshold's tree on ``frame`` (``roi_threshold``, ``label`` and predictors, none NULL).

    Values are rounded to ``DECIMALS``. A node is a leaf at its tree's ``depth``, when it has one label only or when
    no predictor has two values in it. Otherwise it is split midway between two neighbouring values, where the
    children are purest. Equally good places go to the first predictor, then to the lowest value.
    """
    rows = frame.select("roi_threshold", F.col(label).alias("pos"), *(F.round(p, DECIMALS).alias(p) for p in predictors))
    splits: list[Node] = []
    leaves: list[Node] = []
    for level in range(max(depth.values()) + 1):
        parents = {(s.threshold, s.number) for s in splits if s.number.bit_length() == level}
        if level and not parents:
            break
        placed = rows.withColumn("node", place(splits)).where(F.col("node") >= 1 << level)
        sizes = placed.groupBy("roi_threshold", "node").agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("n_pos")).collect()
        nodes = [Node(r.roi_threshold, r.node, r.n, int(r.n_pos)) for r in sizes]
        open_nodes = [v for v in nodes if level < depth[v.threshold] and 0 < v.n_pos < v.n]
        found = best_splits(placed, predictors, open_nodes) if open_nodes else {}
        splits += [found[v.threshold, v.number] for v in open_nodes if (v.threshold, v.number) in found]
        leaves += [v for v in nodes if (v.threshold, v.number) not in found]
    return sorted([*splits, *leaves], key=lambda v: (v.threshold, v.number))


def best_splits(placed: DataFrame, predictors: Sequence[str], nodes: Sequence[Node]) -> dict[tuple[int, int], Node]:
    """The split of each of ``nodes`` that has two values in some predictor."""
    spark = placed.sparkSession
    sizes = F.broadcast(spark.createDataFrame([(v.threshold, v.number, v.n, v.n_pos) for v in nodes], "roi_threshold int, node int, _n long, _pos long"))
    values = F.explode(F.array(*(F.struct(F.lit(k).alias("predictor"), (F.col(p) + 0.0).alias("value")) for k, p in enumerate(predictors)))).alias("v")
    counts = placed.select("roi_threshold", "node", "pos", values).groupBy("roi_threshold", "node", "v.predictor", "v.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("pos").alias("p"))
    key = ["roi_threshold", "node", "predictor"]
    totals = write_once(running_totals(counts.join(sizes, ["roi_threshold", "node"]), key, "value", ["n", "p"]), "split-places")
    part = lambda n, p: (p * p + (n - p) * (n - p)) / n
    n, p = F.col("n_to").cast("double"), F.col("p_to").cast("double")
    score = part(n, p) + part(F.col("_n") - n, F.col("_pos") - p)
    places = totals.where("n_to < _n").withColumn("score", score)
    best = places.groupBy("roi_threshold", "node").agg(F.max("score").alias("best"))
    near = places.join(F.broadcast(best), ["roi_threshold", "node"]).where(F.col("score") >= F.col("best") * (1 - NEAR))
    near = near.groupBy("roi_threshold", "node", "n_to", "p_to").agg(F.min(F.struct("predictor", "value")).alias("first")).collect()
    size = {(v.threshold, v.number): v for v in nodes}
    chosen: dict[tuple[int, int], tuple] = {}
    for r in near:
        v = size[r.roi_threshold, r.node]
        rank = (-purity(r.n_to, int(r.p_to), v.n, v.n_pos), r.first.predictor, r.first.value)
        chosen[v.threshold, v.number] = min(rank, chosen.get((v.threshold, v.number), rank))
    if not chosen:
        return {}
    same = [(F.col("roi_threshold") == t) & (F.col("node") == k) & (F.col("predictor") == which) & (F.col("value") > value) for (t, k), (_, which, value) in chosen.items()]
    after = totals.where(reduce(Column.__or__, same)).groupBy("roi_threshold", "node").agg(F.min("value").alias("next")).collect()
    following = {(r.roi_threshold, r.node): r.next for r in after}
    return {at: Node(*at, size[at].n, size[at].n_pos, predictors[which], (value + following[at]) / 2) for at, (_, which, value) in chosen.items()}
