"""Gradient-boosted trees over small whole-number features, fitted on counts and applied as SQL.

Examples are grouped by their features first, so a fit sees one row per distinct combination
however many examples there are. The fitted trees become one column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Counts = list[tuple[tuple[int, ...], float, float]]      # features, examples, positives
Tree = tuple | float                                     # (feature, limit, at most, above) or a leaf


def _tree(rows: list[tuple[tuple[int, ...], float, float]], depth: int, ridge: float) -> Tree:
    """Best tree for rows of (features, gradient, curvature)."""
    g, h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (1e-6, None, None)
    if depth:
        for f in range(len(rows[0][0])):
            bins: dict[int, list[float]] = {}
            for x, gi, hi in rows:
                b = bins.setdefault(x[f], [0.0, 0.0])
                b[0] += gi
                b[1] += hi
            left_g = left_h = 0.0
            for value in sorted(bins)[:-1]:
                left_g += bins[value][0]
                left_h += bins[value][1]
                gain = (left_g ** 2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g ** 2 / (h + ridge))
                if gain > best[0]:
                    best = (gain, f, value)
    if best[1] is None:
        return g / (h + ridge)
    _, f, value = best
    return (f, value, _tree([r for r in rows if r[0][f] <= value], depth - 1, ridge),
            _tree([r for r in rows if r[0][f] > value], depth - 1, ridge))


def _leaf(tree: Tree, x: tuple[int, ...]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if x[tree[0]] <= tree[1] else tree[3]
    return tree


def fit(counts: Counts, rounds: int = 40, depth: int = 3, rate: float = 0.3, ridge: float = 1.0) -> list[Tree]:
    """Trees whose summed leaves, times ``rate``, are the log odds of a positive."""
    counts = [c for c in counts if c[1] > 0]
    if not counts:
        return []
    trees: list[Tree] = []
    score = [0.0] * len(counts)
    for _ in range(rounds):
        p = [1 / (1 + math.exp(-s)) for s in score]
        tree = _tree([(x, pos - n * q, n * q * (1 - q)) for (x, n, pos), q in zip(counts, p)], depth, ridge)
        trees.append(tree)
        score = [max(-30.0, min(30.0, s + rate * _leaf(tree, x))) for s, (x, _, _) in zip(score, counts)]
    return trees


def log_odds(trees: list[Tree], x: tuple[int, ...], rate: float = 0.3) -> float:
    return rate * sum(_leaf(t, x) for t in trees)


def log_odds_column(trees: list[Tree], feature: Callable[[int], Column], rate: float = 0.3) -> Column:
    """``log_odds`` as an expression over the columns that ``feature`` gives by position."""
    def column(tree: Tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(rate * tree)
        return F.when(feature(tree[0]) <= tree[1], column(tree[2])).otherwise(column(tree[3]))

    total = F.lit(0.0)
    for tree in trees:
        total = total + column(tree)
    return total


def precise_limit(scored: list[tuple[float, float, float]], precision: float, least: float = 5) -> float:
    """Lowest score from which on at least ``precision`` of the examples are positive, given (score,
    examples, positives). Infinite if ``least`` examples never reach it."""
    limit, n, pos = float("inf"), 0.0, 0.0
    for score in sorted({s for s, _, _ in scored}, reverse=True):
        n += sum(m for s, m, _ in scored if s == score)
        pos += sum(p for s, _, p in scored if s == score)
        if n >= least and pos >= precision * n:
            limit = score
    return limit
