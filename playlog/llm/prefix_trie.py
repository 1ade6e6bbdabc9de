"""Trie of conversation prefixes: which openings conversations share, and how often.

A node is a distinct sequence of first turns. Its name is a hash of them that does not depend on later
turns, so every task can build the trie of its own conversations and equal nodes meet by name afterwards.

The trie of a task is a z-fast trie. It keeps compacted nodes: an edge covers the depths from its parent's
to its own. A table finds each node by its handle, the prefix at the depth of the edge that is divisible by
the greatest power of two. A binary search over such depths leads a new conversation to its exit node in
logarithmic steps. Conversations go in batch by batch. At the end, or when the trie is full, its edges
expand to one row for each depth.

Sums over subtrees need compacted edges again, now of the whole trie: the nodes that share their number
of members and their smallest member are one edge. Pointer doubling adds up the edges in logarithmic steps.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.common import n_words, written

PIECE_TURNS = 4096        # turns of a conversation that one row holds
TRIE_TURNS = 1_000_000    # turns that a task's trie holds before it is emptied
KEY = ("depth", "high", "low")
NODES = "depth long, high long, low long, parent_high long, parent_low long, conv_id long, n_convs long, words long"


def fattest(above: int, upto: int) -> int:
    """The number in (above, upto] that is divisible by the greatest power of two."""
    return upto & -1 << (above ^ upto).bit_length() - 1


class ZFastTrie:
    """Compacted trie of paths. A path starts at a root, a (depth, name) pair, and lists the names of the
    deeper prefixes. Roots let a long path go in piece by piece."""

    def __init__(self):
        self.roots, self.handles, self.turns = {}, {}, 0
        # By node: parent, depths where its edge starts and ends, names and words along the edge, children by the
        # first name of their edges, members that end here, and the smallest of them.
        self.parent, self.start, self.end, self.names, self.words = [], [], [], [], []
        self.children, self.members, self.least = [], [], []

    def _add(self, parent: int, start: int, names: list, words: list) -> int:
        node = len(self.parent)
        for column, value in ((self.parent, parent), (self.start, start), (self.end, start + len(names)), (self.names, names),
                              (self.words, words), (self.children, {}), (self.members, 0), (self.least, None)):
            column.append(value)
        if names:
            self.handles[names[fattest(start, start + len(names)) - start - 1]] = node
            self.children[parent][names[0]] = node
        return node

    def locate(self, root: tuple[int, tuple], path: list) -> int:
        """A node whose prefix the path begins with: as a rule the deepest, else one close above it."""
        if root not in self.roots:
            self.roots[root] = self._add(-1, root[0], [], [])
            self.names[self.roots[root]] = [root[1]]
        node, base = self.roots[root], root[0]
        low, high = base, base + len(path)
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path[depth - base - 1])
            if found is None:
                high = depth - 1
            elif self.end[found] <= base + len(path) and path[self.end[found] - base - 1] == self.names[found][-1]:
                node, low = found, self.end[found]
            else:
                return self.parent[found]                 # the path leaves, or ends, within this edge
        return node

    def insert(self, node: int, base: int, path: list, words: list, member: int) -> None:
        """Add ``member``, whose path begins with the prefix of ``node``."""
        while (at := self.end[node] - base) < len(path):
            child = self.children[node].get(path[at])
            if child is None:
                self.turns += len(path) - at
                node = self._add(node, base + at, path[at:], words[at:])
                break
            names = self.names[child]
            common = bisect_left(range(min(len(names), len(path) - at)), True, key=lambda i: names[i] != path[at + i])
            node = child if common == len(names) else self._split(child, common)
        self.members[node] += 1
        self.least[node] = member if self.least[node] is None else min(member, self.least[node])

    def _split(self, node: int, length: int) -> int:
        """A new node after the first ``length`` depths of an edge, above the old one."""
        start, names, words = self.start[node], self.names[node], self.words[node]
        upper = self._add(self.parent[node], start, names[:length], words[:length])
        self.parent[node], self.start[node], self.names[node], self.words[node] = upper, start + length, names[length:], words[length:]
        self.children[upper][names[length]] = node
        self.handles[names[fattest(start + length, self.end[node]) - start - 1]] = node
        return upper

    def expanded(self) -> Iterator[tuple]:
        """One row for each depth of each edge, in the order of ``NODES``. Ends the use of the trie."""
        for node in sorted(range(len(self.parent)), key=self.start.__getitem__, reverse=True):
            above, n, least = self.parent[node], self.members[node], self.least[node]
            if above < 0:
                continue
            self.members[above] += n
            self.least[above] = least if self.least[above] is None else min(least, self.least[above])
            upper = self.names[above][-1]
            for i, (name, words) in enumerate(zip(self.names[node], self.words[node])):
                yield self.start[node] + i + 1, *name, *upper, least, n, words
                upper = name


def _shared(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the tries that a task needs for its pieces of conversations."""
    def emptied(trie):
        columns = list(zip(*trie.expanded()))
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[f.split()[0] for f in NODES.split(", ")])

    trie = ZFastTrie()
    for batch in pieces:
        rows = []
        for r in batch.to_pylist():
            path = [(t["high"], t["low"]) for t in r["turns"]]
            root = r["turns"][0]["depth"] - 1, (r["start"]["before_high"], r["start"]["before_low"])
            rows.append((trie.locate(root, path), root[0], path, [t["words"] for t in r["turns"]], r["conv_id"]))
        for row in rows:
            trie.insert(*row)
        if trie.turns > TRIE_TURNS:
            yield from emptied(trie)
            trie = ZFastTrie()
    yield from emptied(trie)


def _digests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows sorted by node and id."""
    node = digest = None
    for batch in rows:
        out = []
        for *key, member in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                digest.update(b",%d" % member)
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, sha256(b"%d" % member)
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names=[*KEY, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=[*KEY, "ends_sha256"])


def _named(conversations: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` from 1, the name (high, low) of the prefix that it ends, that of the
    prefix before it, and its words.

    A name is the exclusive or of 128-bit hashes of the turns, each taken with its depth.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(0), *said).alias("a"),
        F.xxhash64(F.lit(1), *said).alias("b"), n_words(F.col("text")).alias("words"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    for half, own in (("high", F.xxhash64("a", "depth")), ("low", F.xxhash64("b", "depth"))):
        turns = turns.withColumn("own", own).withColumn(half, F.bit_xor("own").over(upto)).withColumn(
            f"before_{half}", F.col(half).bitwiseXOR(F.col("own")))
    return turns.select("conv_id", *KEY, "before_high", "before_low", "words")


def _subtree_sums(edges: DataFrame) -> DataFrame:
    """``edges`` (edge, above, leaves, saved), with both numbers summed over the edges from each one down."""
    while edges.where("above IS NOT NULL").limit(1).count():
        linked = edges.where("above IS NOT NULL")
        lower = linked.groupBy(F.col("above").alias("edge")).agg(F.sum("leaves").alias("more"), F.sum("saved").alias("spare"))
        next_ = linked.select("edge", "above").join(
            edges.select(F.col("edge").alias("above"), F.col("above").alias("next")), "above").select("edge", "next")
        edges = written(edges.join(lower, "edge", "left").join(next_, "edge", "left").select(
            "edge", F.col("next").alias("above"), (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("spare", F.lit(0))).alias("saved")), "edges")
    return edges.drop("above")


def prefix_trie(conversations: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``conversations`` (conv_id, turn, role, text).

    Columns: ``conv_id``, the smallest member, which is a conversation that starts so; ``depth`` in turns;
    ``parent_conv_id``, that of the sequence without its last turn, null at the root; ``n_convs`` members;
    ``n_children``; ``n_leaves``, the childless nodes from here down; ``saved_tokens``, the words that
    caching this and all deeper nodes saves, as every member after the first finds a node's last turn there;
    ``ends_sha256``, the digest of the ascending ids of the members that end here, joined by commas.

    Null roles and texts are empty. Turns come in order of their number, null first, and in a fixed order
    where numbers are equal; repeated rows are turns of their own. Rows without a conv_id are left out.
    ``turnless`` (conv_id) adds conversations without any turn. Without conversations there is no root.
    A task streams the turns of a conversation and the ids that end at a node; it holds neither whole.
    """
    turns = written(_named(conversations), "turns")
    piece = F.floor((F.col("depth") - 1) / PIECE_TURNS)
    pieces = turns.groupBy("conv_id", piece.alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct(*KEY, "words"))).alias("turns"),
        F.min(F.struct("depth", "before_high", "before_low")).alias("start"))
    ends = turns.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    if turnless is not None:
        zero = [F.lit(0).cast("long").alias(c) for c in KEY]
        ends = ends.union(turnless.select(F.col("conv_id").cast("long"), *zero).distinct())
    ends = written(ends, "ends")

    shared = pieces.select("conv_id", "turns", "start").mapInArrow(_shared, NODES)
    firsts = [F.min(c).alias(c) for c in ("parent_high", "parent_low", "conv_id")]
    nodes = shared.groupBy(*KEY).agg(*firsts, F.sum("n_convs").alias("n_convs"), F.min("words").alias("words"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0L AS depth", "0L AS high", "0L AS low", "CAST(NULL AS long) AS parent_high", "CAST(NULL AS long) AS parent_low",
        "conv_id", "n_convs", "0L AS words")
    nodes = written(nodes.union(root).withColumn("edge", F.struct("conv_id", "n_convs"))
                    .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "nodes")

    edges = written(nodes.groupBy("edge").agg(
        F.min(F.struct("depth", "parent_high", "parent_low")).alias("top"), F.max(F.struct(*KEY)).alias("bottom"),
        F.sum("saved").alias("saved")), "edges")
    upper = edges.select(F.col("edge").alias("above"), "bottom")
    joint = F.struct((F.col("top.depth") - 1).alias("depth"), F.col("top.parent_high").alias("high"),
                     F.col("top.parent_low").alias("low"))
    links = edges.where("top.depth > 0").select("edge", joint.alias("bottom")).join(upper, "bottom").select("edge", "above")
    links = written(links, "links")
    branches = links.groupBy(F.col("above").alias("edge")).agg(F.count("*").alias("branches"))
    edges = edges.join(links, "edge", "left").join(branches, "edge", "left").na.fill(0, ["branches"])
    edges = written(edges.select("edge", "above", "saved", "branches", F.col("top.depth").alias("first"),
                                 F.col("bottom.depth").alias("last")), "edges")
    leaves = F.when(F.col("branches") == 0, 1).otherwise(0).cast("long")
    sums = _subtree_sums(edges.select("edge", "above", leaves.alias("leaves"), "saved"))
    edges = edges.drop("saved").join(sums.withColumnRenamed("saved", "total"), "edge")

    before = Window.partitionBy("edge").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    rows = nodes.withColumn("higher", F.coalesce(F.sum("saved").over(before), F.lit(0))).join(edges, "edge")
    digests = ends.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id").mapInArrow(
        _digests, "depth long, high long, low long, ends_sha256 string")
    parent = F.when(F.col("depth") > F.col("first"), F.col("conv_id")).otherwise(F.col("above.conv_id"))
    return rows.join(digests, list(KEY), "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs",
        F.when(F.col("depth") < F.col("last"), 1).otherwise(F.col("branches")).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("total") - F.col("higher")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
