"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint has a bit set where over half of its word shingles' 64-bit hashes have
it set. Documents whose fingerprints differ in at most three bits are linked, and linked
documents form a group.

Candidates come from an inverted index over byte positions. Three differing bits touch at most
three of the eight bytes, so linked fingerprints agree on five or more. Every fingerprint is
therefore posted under each choice of five positions with their bytes: two fingerprints meet in a
posting list exactly when their tally of shared positional bytes reaches that minimum, and the
bits that are left decide. A list holds distinct fingerprints that differ in three bytes only,
2^24 at most however large the corpus. It passes on one link per member to the first of its
linked group, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import table, written

SEED = 42
BYTES = 8
_SPREAD = 4_000_000       # distances computed at once


def _fingerprints(texts: list[str | None], shingle: int) -> np.ndarray:
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes, sizes = [], []
    out = np.zeros(len(texts), np.uint64)

    def reduce(upto):
        if hashes:
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, BYTES), axis=1)
            owners = np.array([i for i, _ in sizes])
            n = np.array([n for _, n in sizes])
            ones = np.add.reduceat(bits, np.cumsum(n) - n, axis=0, dtype=np.int64)
            np.add.at(counts, owners, ones)
            np.add.at(totals, owners, n)
            hashes.clear()
            sizes.clear()

    counts, totals = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            continue
        for start in range(0, max(1, len(words) - shingle + 1), 100_000):
            own = words[start:start + 100_000 + shingle - 1]
            new = [digest(join(w), SEED) for w in zip(*(own[k:] for k in range(shingle)))] or [digest(join(own), SEED)]
            hashes += new
            sizes.append((i, len(new)))
            if len(hashes) >= 100_000:
                reduce(i)
    reduce(len(texts))
    return np.packbits(2 * counts > totals[:, None], axis=1).view(np.uint64).ravel() if len(texts) else out


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and its 64-bit ``fingerprint`` (as a signed long) of every document.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words than
    a shingle is one shingle; null or wordless texts have fingerprint 0.
    """
    def of(batches):
        for b in batches:
            values = _fingerprints(b.column(1).to_pylist(), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values)], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(of, f"`{key}` {kind}, fingerprint long")


def _posting(fingerprint: Column) -> Column:
    """The keys of a fingerprint's posting lists: which five bytes, and their values."""
    keys = []
    for i, kept in enumerate(combinations(range(BYTES), 5)):
        value = F.lit(i).cast("long")
        for p in kept:
            value = F.shiftleft(value, 8).bitwiseOR(F.shiftrightunsigned(fingerprint, 8 * p).bitwiseAND(F.lit(255)))
        keys.append(value)
    return F.array(*keys)


def _stars(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the members of each linked group among distinct ``values`` to its first member."""
    members, roots = [], []
    left = values
    while len(left):
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            step = max(1, _SPREAD // len(left))
            now, frontier = frontier[:step], frontier[step:]
            near = (np.bitwise_count(now[:, None] ^ left[None, :]) <= distance).any(axis=0)
            if near.any():
                members.append(left[near])
                roots.append(np.full(int(near.sum()), root))
                frontier = np.concatenate((frontier, left[near]))
                left = left[~near]
    return (np.concatenate(members), np.concatenate(roots)) if members else (values[:0], values[:0])


def _linked(distance: int):
    """Links within the posting lists of a partition that is sorted by list."""
    def links(keys, values):
        ends = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.append(0, ends), np.append(ends, len(keys))
        n = ends - starts
        two = starts[n == 2]
        near = two[np.bitwise_count(values[two] ^ values[two + 1]) <= distance]
        found = [(values[near + 1], values[near])]
        found += [_stars(values[s:e], distance) for s, e in zip(starts[n > 2], ends[n > 2])]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches):
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for b in batches:
            if not b.num_rows:
                continue
            keys = np.concatenate((keys, b.column(0).to_numpy()))
            values = np.concatenate((values, b.column(1).to_numpy().view(np.uint64)))
            whole = np.searchsorted(keys, keys[-1])       # the last list may go on in the next batch
            if whole:
                yield links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield links(keys, values)
    return run


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within ``distance`` bits,
    3 at most, into their groups."""
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    posted = prints.select(F.explode(_posting(F.col("fingerprint"))).alias("list"), "fingerprint")
    lists = posted.repartition("list").sortWithinPartitions("list")
    return lists.mapInArrow(_linked(distance), "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with ``edges`` (a, b): each ``node`` and its ``root``, the
    smallest node that it reaches.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    one, then the smaller ones. Each round is written to the shared work folder.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")

    def mark(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(lower, "a")
        small = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            lower.select("a", F.col("m").alias("b")))
        edges = written(small.distinct(), "links")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b"), F.col("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document: the smallest key that it
    reaches over links between fingerprints that differ in at most ``distance`` bits.

    Repeated rows stay. Wordless documents share fingerprint 0 and are linked like any others.
    """
    prints = written(fingerprints(docs, key, text, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = components(links(first, distance))
    own = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = own.where("root IS NOT NULL").groupBy("root").agg(F.min("first").alias("component_id"))
    of = (own.join(joined, "root", "left")
          .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    return prints.join(of, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint as 16 hexadecimal digits, component_id."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
