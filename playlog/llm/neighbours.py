"""Nearest neighbours with one vantage-point tree per shard.

Rows are dealt to shards by a hash of their id, so neither a common vector nor a dense region
fills one shard. A tree halves its shard again and again by the distance to a vantage point. By
the triangle inequality, the distance of a query to the vantage points bounds its distance to
every leaf from below. A query starts with its most promising leaves and skips each leaf whose
bound, times ``factor``, is no better than its worst result so far. A factor of 1 makes the search
exact; larger factors skip more.

Queries come in blocks. A shard meets each block in a task of its own, which holds one shard and one
block, both of bounded size, however many rows and queries there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.common import table

SHARD_ROWS = 20_000
BLOCK_ROWS = 5_000
LEAF = 128
FIRST_LEAVES = 3          # leaves that each query searches before any is skipped


class VantagePointTree:
    """``vectors`` in leaves, with the bounds of each leaf around the vantage points above it."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors = vectors
        self.points: list[int] = []                       # rows that serve as vantage points
        self.leaves: list[np.ndarray] = []
        self.bounds: list[list[tuple[int, float, float]]] = []     # by leaf: point, nearest, farthest
        self._divide(np.arange(len(vectors)), leaf, [])

    def _divide(self, rows: np.ndarray, leaf: int, above: list[tuple[int, float, float]]) -> None:
        open_ = [(rows, above)]
        while open_:
            rows, above = open_.pop()
            if len(rows) > leaf:
                point = len(self.points)
                far = distances(self.vectors[rows[:1]], self.vectors[rows])[0]
                order = np.argsort(far, kind="stable")
                half = len(rows) // 2
                self.points.append(int(rows[0]))
                for part in (order[:half], order[half:]):
                    open_.append((rows[np.sort(part)], [*above, (point, far[part].min(), far[part].max())]))
            elif len(rows):
                self.leaves.append(rows)
                self.bounds.append(above)

    def lower_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf a distance that no vector of the leaf lies below."""
        out = np.zeros((len(queries), len(self.leaves)))
        if self.points:
            to = distances(queries, self.vectors[self.points])
            for i, bounds in enumerate(self.bounds):
                for point, near, far in bounds:
                    np.maximum(out[:, i], np.maximum(near - to[:, point], to[:, point] - far), out=out[:, i])
        return out

    def search(self, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
               factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found of each query, its own id left out; missing ones
        have distance infinity. ``ids`` belong to the vectors; ties go to the smaller."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(leaf, who):
            rows = self.leaves[leaf]
            d = distances(queries[who], self.vectors[rows])
            d[query_ids[who][:, None] == ids[rows][None, :]] = np.inf
            all_d = np.hstack((best[who], d))
            all_i = np.hstack((found[who], np.broadcast_to(ids[rows], d.shape)))
            order = np.lexsort((all_i, all_d))[:, :k]
            best[who] = np.take_along_axis(all_d, order, 1)
            found[who] = np.take_along_axis(all_i, order, 1)

        bounds = self.lower_bounds(queries)
        first = np.argsort(bounds, axis=1, kind="stable")[:, :FIRST_LEAVES]
        seen = np.zeros(bounds.shape, bool)
        np.put_along_axis(seen, first, True, axis=1)
        for leaf in range(len(self.leaves)):
            if len(who := np.flatnonzero(seen[:, leaf])):
                visit(leaf, who)
        for leaf in np.argsort(bounds.mean(axis=0), kind="stable"):
            # Rounding may put an equally near vector just beyond the bound.
            open_ = ~seen[:, leaf] & (factor * bounds[:, leaf] <= best[:, -1] * (1 + 1e-9))
            if len(who := np.flatnonzero(open_)):
                visit(leaf, who)
        return found, best


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, each from the difference of the two vectors."""
    out = np.empty((len(a), len(b)))
    step = max(1, 2_000_000 // max(1, b.size))
    for i in range(0, len(a), step):
        out[i:i + step] = np.sqrt(((a[i:i + step, None, :] - b[None, :, :]) ** 2).sum(axis=2))
    return out


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor zero and has finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0))


def nearest(candidates: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
            factor: float = 1.1) -> DataFrame:
    """The ``k`` nearest candidates found for each query: query_id, rank from 1, ``key``, score.

    The score is the Euclidean distance; ties go to the smaller id. A candidate with the query's own
    id is left out, and so are vectors that are null, zero or not finite, and those of another length.
    Repeated rows of an id count once. Fewer rows come back if there are fewer candidates.
    """
    both = [usable(df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")), "v")
            .dropDuplicates(["id"]) for df in (candidates, queries)]
    n, m = (df.count() for df in both)
    shards, blocks = max(1, -(-n // SHARD_ROWS), min(8, n // 1000)), max(1, -(-m // BLOCK_ROWS))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = both[0].withColumn("shard", part(shards)).withColumn("block", every(blocks))
    asked = both[1].withColumn("block", part(blocks)).withColumn("shard", every(shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, block in right.groupby(right["v"].map(len)):
            own = left[left["v"].map(len) == size]
            if len(own):
                ids, query_ids = own["id"].to_numpy(), block["id"].to_numpy()
                tree = VantagePointTree(np.stack(own["v"]))
                found, far = tree.search(ids, query_ids, np.stack(block["v"]), k, factor)
                out.append(pd.DataFrame({"query_id": np.repeat(query_ids, k), "id": found.ravel(), "score": far.ravel()}))
        out = pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})
        return out[np.isfinite(out["score"])].astype({"query_id": "int64", "id": "int64"})

    near = rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors of every vector whose id is divisible by 100, among all others."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
