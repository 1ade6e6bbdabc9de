"""Exact search for the highest inner products of sparse integer rows, by accumulation term at a time.

A row is a list of terms with weights. Candidates come in chunks with a posting list for each term. Every
query scatters its terms' weighted postings into a dense array of scores, one for each candidate of the
chunk, and skips none. The highest scores are then selected and merged with those of earlier chunks.

A task meets one block of queries, which it holds, with one stripe of the candidates, which streams past.
Its memory is thus bounded however long the stripe is. A candidate is copied once for each block of
queries and takes part in up to ``BLOCK_ROWS`` products there, so copying stays far below computing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.common import table

BLOCK_ROWS = 50_000       # queries that a task holds
STRIPE_ROWS = 2_000_000   # candidates that pass a task
CHUNK_ROWS = 4096         # candidates scored at once
BATCH_ROWS = 64           # queries scored at once


class SparseRows:
    """Rows of terms and weights, all in flat arrays. A term that a row repeats counts again."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.ids, self.sizes, self.terms, self.weights = ids, sizes, terms, weights
        self.ends = np.append(0, np.cumsum(sizes))

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SparseRows:
        terms, weights = batch.column("terms"), batch.column("weights")
        return cls(batch.column("id").to_numpy(), np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy(),
                   weights.flatten().to_numpy())

    @classmethod
    def joined(cls, parts: list[SparseRows]) -> SparseRows:
        return cls(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("ids", "sizes", "terms", "weights")))

    def parts(self, size: int) -> Iterator[SparseRows]:
        for start in range(0, len(self.ids), size):
            own = slice(self.ends[start], self.ends[min(start + size, len(self.ids))])
            yield SparseRows(self.ids[start:start + size], self.sizes[start:start + size], self.terms[own],
                             self.weights[own])

    def postings(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each term the positions of its rows and their weights."""
        order = np.argsort(self.terms, kind="stable")
        rows, weights = np.repeat(np.arange(len(self.ids)), self.sizes)[order], self.weights[order]
        terms, starts = np.unique(self.terms[order], return_index=True)
        return dict(zip(terms.tolist(), zip(np.split(rows, starts[1:]), np.split(weights, starts[1:]))))


class Best:
    """The ``k`` highest scores found for each of a block of queries."""

    def __init__(self, queries: SparseRows, k: int):
        self.k = k
        self.batches = [(b.ids, b.postings()) for b in queries.parts(BATCH_ROWS)]
        self.found = [(np.empty(0, np.int64),) * 3 for _ in self.batches]       # position of the query, score, id

    def meet(self, chunk: SparseRows) -> None:
        postings = chunk.postings()
        for term, (rows, weights) in postings.items():
            if 2 * len(rows) > len(chunk.ids):            # nearly every row has the term: keep a full column
                column = np.zeros(len(chunk.ids), np.int64)
                np.add.at(column, rows, weights)
                postings[term] = None, column
        for i, (ids, asked) in enumerate(self.batches):
            scores = np.zeros((len(ids), len(chunk.ids)), np.int64)
            for term in asked.keys() & postings.keys():
                rows, weights = postings[term]
                for query, factor in zip(*asked[term]):
                    if rows is None:
                        scores[query] += factor * weights
                    else:
                        np.add.at(scores[query], rows, factor * weights)
            self.found[i] = self._merged(self.found[i], scores, ids, chunk.ids)

    def _merged(self, before: tuple, scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray) -> tuple:
        fit = query_ids[:, None] != ids
        if len(ids) > self.k + 1:
            # One place more than asked for, as the query itself may be among the highest.
            place = len(ids) - self.k - 1
            fit &= scores >= np.partition(scores, place, axis=1)[:, [place]]
        query, at = np.nonzero(fit)
        query, score, found = (np.concatenate(pair) for pair in zip(before, (query, scores[query, at], ids[at])))
        order = np.lexsort((found, -score, query))
        query = query[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query[first], score[order][first], found[order][first]

    def rows(self) -> Iterator[pa.RecordBatch]:
        for (ids, _), (query, score, found) in zip(self.batches, self.found):
            yield pa.RecordBatch.from_arrays([*map(pa.array, (ids[query], found, score))], names=["query_id", "id", "score"])


def highest_products(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: query_id, rank from 1, id, score.

    Both tables have an ``id`` (long), ``terms`` (array of int) and ``weights`` (array of long, as long). Ties
    go to the smaller id. A candidate with the query's own id is left out. Of rows that share an id the least
    counts, and rows with a null in any of the three take no part. A row without terms scores 0. Scores are
    exact within 64 bits. Fewer rows come back if there are fewer candidates.
    """
    whole = F.col("id").isNotNull() & ~F.exists("terms", F.isnull) & ~F.exists("weights", F.isnull)
    rows, asked = (df.where(whole & (F.size("terms") == F.size("weights"))).groupBy("id")
                   .agg(F.min(F.struct("terms", "weights")).alias("row")).select("id", "row.terms", "row.weights")
                   for df in (candidates, queries))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    stripes = max(2 * candidates.sparkSession.sparkContext.defaultParallelism, -(-candidates.count() // STRIPE_ROWS))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = asked.select(part(blocks).alias("block"), every(stripes).alias("stripe"), F.lit(0).alias("passing"), "*")
    passing = rows.select(every(blocks).alias("block"), part(stripes).alias("stripe"), F.lit(1).alias("passing"), "*")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = [], None
        for batch in batches:
            split = int(np.searchsorted(batch.column("passing").to_numpy(), 1))
            if split:
                block.append(SparseRows.of(batch.slice(0, split)))
            if split < batch.num_rows and block:
                best = best or Best(SparseRows.joined(block), k)
                for chunk in SparseRows.of(batch.slice(split)).parts(CHUNK_ROWS):
                    best.meet(chunk)
        if best:
            yield from best.rows()

    # Each pair of a block and a stripe is a partition of its own.
    pairs = held.union(passing).repartitionById(blocks * stripes, F.col("block") * stripes + F.col("stripe"))
    found = pairs.sortWithinPartitions("passing").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def quantised(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Vectors as sparse rows: each component times ``scale``, rounded down, with zeros left out.

    Vectors that are null or hold null or non-finite components are left out.
    """
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    pairs = F.filter(F.transform(v, lambda x, i: F.struct(i.alias("term"), F.floor(x * scale).alias("weight"))),
                     lambda p: p["weight"] != 0)
    return (vectors.where(F.col(vector).isNotNull() & ~bad).select(F.col(key).cast("long").alias("id"), pairs.alias("pairs"))
            .select("id", F.col("pairs.term").alias("terms"), F.col("pairs.weight").alias("weights")))


def highest_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product, all in 64ths, for each vector whose id is divisible by 20:
    query_id, rank, vec_id, score."""
    rows = quantised(table(spark, root, "embeddings"))
    return highest_products(rows, rows.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
