"""Merkle manifest of a dataset: one digest for everything, and for each row the proof that it belongs.

Every row is a leaf. The leaves of a group, in order of their key, form a tree in which each run of
``arity`` neighbours becomes the digest of their joined digests, until one is left. The digests of the
groups form a tree of the same kind, whose root stands for the whole dataset.

Trees grow level by level. A node's place in its run is its slot. The nodes in slot 0 join their siblings
by index, with one equality join for each slot offset (for pairs that is the index XOR 1), and then each
of them emits the parent together with the run below it. A leaf's proof is the runs above it. All joins
are on tree and index, so a group that holds most of the rows spreads like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.common import written

ARITY = 8
DIGEST = 64               # characters of a SHA-256 digest in hexadecimal
ROW_BITS = 33             # monotonically_increasing_id counts the rows of a partition in these bits


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values as text, each after its length in bytes and a colon; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in ascending order, nulls first.

    No task orders more than its own range of rows; the places go on from the sizes of earlier ranges.
    """
    placed = written(rows.sort(*order).withColumn("place", F.monotonically_increasing_id()), "ranges")
    placed = placed.withColumn("range", F.shiftright("place", ROW_BITS))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    own = F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(starts, "range").withColumn("place", F.col("start") + own).drop("range", "start")


def _height(leaves: Column, arity: int) -> Column:
    """Levels above the leaves of a tree."""
    widths = [arity ** i for i in range(63) if arity ** i < 1 << 63]
    return F.size(F.filter(F.array(*(F.lit(w).cast("long") for w in widths)), lambda w: w < leaves))


def _parents(nodes: DataFrame, arity: int) -> DataFrame:
    """The level above ``nodes`` (tree, height, index, digest), each parent with the ``run`` of digests below it."""
    slot = F.col("index") % arity
    runs = nodes.where(slot == 0).select("tree", "height", "index", F.col("digest").alias("digest0"))
    for offset in range(1, arity):
        siblings = nodes.where(slot == offset).select("tree", (F.col("index") - offset).alias("index"),
                                                      F.col("digest").alias(f"digest{offset}"))
        runs = runs.join(siblings, ["tree", "index"], "left")
    run = F.concat_ws("", *(f"digest{offset}" for offset in range(arity)))
    return (runs.select("tree", "height", F.floor(F.col("index") / arity).alias("index"), run.alias("run"))
            .withColumn("digest", F.sha2("run", 256)))


def _grow(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the ``leaves`` (tree, height, index, digest), lowest first, and each tree's root."""
    levels = [leaves]
    for level in range(1, (leaves.agg(F.max("height")).first()[0] or 0) + 1):
        levels.append(written(_parents(levels[-1].where(F.col("height") >= level), arity), "level"))
    roots = [nodes.where(F.col("height") == level).select("tree", "digest") for level, nodes in enumerate(levels)]
    return levels[1:], reduce(DataFrame.union, roots)


def _with_paths(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The ``leaves`` with their ``path``: the (run, slot) pairs from their own run up to the tree's root, then
    the ``path`` in the root's row of ``roots`` (tree, path, ...), whose other columns come along."""
    carried = [c for c in roots.columns if c not in ("tree", "path")]
    above = None
    for level, nodes in reversed(list(enumerate([leaves, *levels]))):
        found = nodes.where(F.col("height") == level).join(roots, "tree")
        if above is not None:
            inner = nodes.where(F.col("height") > level).withColumn("parent", F.floor(F.col("index") / arity))
            step = F.struct(F.col("upper_run").alias("run"), (F.col("index") % arity).cast("int").alias("slot"))
            inner = inner.join(above, ["tree", "parent"]).withColumn("path", F.concat(F.array(step), "upper_path"))
            found = found.unionByName(inner.select(found.columns))
        if level:
            above = found.select("tree", F.col("index").alias("parent"), F.col("run").alias("upper_run"),
                                 F.col("path").alias("upper_path"), *carried)
    return found


def manifest(leaves: DataFrame, key: str, group: str, leaf: str = "leaf", arity: int = ARITY) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` of the dataset and their ``path`` to it.

    ``leaf`` holds each row's digest, as ``row_digest`` makes it. Groups follow each other in byte order, a
    null group first. Rows that share a key are in order of their digests, null keys first; repeated rows are
    leaves of their own. No rows give no rows. Columns named like the three new ones are replaced.
    """
    new = ("subroot", "root", "path")
    rows = leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                         F.struct(*(c for c in leaves.columns if c not in new)).alias("row"))
    placed = numbered(written(rows, "leaves"), "group", "key", "digest")
    trees = placed.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("n"))
    trees = trees.withColumn("height", _height(F.col("n"), arity)).withColumnRenamed("group", "g")
    nodes = written(placed.join(trees, F.col("group").eqNullSafe(F.col("g"))).select(
        "tree", "height", (F.col("place") - F.col("tree")).alias("index"), "digest", "row"), "leaves")
    levels, subroots = _grow(nodes, arity)

    # A group's tree is named after its first place, so these names keep the groups in order.
    tops = numbered(subroots.withColumnRenamed("tree", "group"), "group")
    tops = tops.crossJoin(tops.agg(_height(F.count("*"), arity).alias("height"))).select(
        F.lit(0).cast("long").alias("tree"), "height", F.col("place").alias("index"), "digest", "group")
    tops = written(tops, "subroots")
    upper, root = _grow(tops, arity)
    none = F.array().cast("array<struct<run:string,slot:int>>")
    groups = _with_paths(tops, upper, root.select("tree", none.alias("path"), F.col("digest").alias("root")), arity)
    groups = written(groups.select(F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "groups")
    return _with_paths(nodes, levels, groups, arity).select("row.*", *new)


def _siblings(step: Column) -> tuple[Column, Column]:
    """The digests before and after a step's own one."""
    at = step["slot"] * DIGEST
    return F.left(step["run"], at), F.substring(step["run"], at + DIGEST + 1, F.length(step["run"]))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to. It is the dataset's root only if the row is as it was."""
    def up(digest, step):
        before, after = _siblings(step)
        return F.sha2(F.concat(before, digest, after), 256)
    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests on the path, from the leaf's run up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(*_siblings(step))), ""), 256)
