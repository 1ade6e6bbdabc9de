"""Mixing sources to target weights with Pareto order sampling.

Each source gets a share of the mix by its weight, but at most ``max_copies`` times its own size;
what a source cannot take goes to the others by weight. Within a source every document first gets
its certain whole copies. The rest of the target is filled with single copies in Pareto order: by
the odds of a document's random number divided by the odds of its remaining inclusion
probability. The order needs no sort of a source: documents fall into bins by their rank, running
totals over the bins find the bin where the target is reached, and only that bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.common import n_words, table, written

WEIGHTS = (5.0, 2.0, 1.0)
BINS = 1 << 14


def source_targets(sizes: DataFrame, total_share: float = 1.5, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = 2) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: the size that the mix takes of each source.

    Sources, sorted by code point with null last, weigh ``weights`` in turn. A source is full when
    its share by weight reaches ``max_copies`` times its size. Full sources are those with the lowest
    size per weight, so one pass in that order finds the level at which the others share the rest.
    """
    goal = F.sum("source_size").over(Window.partitionBy()) * total_share
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    rows = sizes.withColumns({"goal": goal, "weight": weight})
    rows = rows.withColumn("room", F.col("source_size") * float(max_copies))
    fullness = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullness.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullness.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("goal") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level).withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
    rest = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), F.col("level")))).over(
        Window.partitionBy())["level"]
    target = F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _random(key: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that the key and the seed fix."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(1 << 52)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                total_share: float = 1.5, weights: tuple[float, ...] = WEIGHTS, max_copies: int = 2,
                preference: Column | None = None, seed: int = 17) -> DataFrame:
    """For each document ``key``, ``source``, its ``size`` in words, ``source_size``, ``target`` and
    the number of ``copies`` that the mix takes.

    ``preference`` (positive; null or missing: 1) makes a document's expected copies larger or
    smaller than those of its source. The copies of a source sum to its target, give or take one
    document. The key and seed fix the choice, so reruns agree. Null or wordless texts have size 0
    and are not taken. Rows that repeat a key are chosen alike, and ties count as one.
    """
    liked = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    docs = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"),
                               liked.alias("liked")), "sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size") * F.col("liked")).alias("liked_size"))
    targets = source_targets(sizes, total_share, weights, max_copies).join(
        sizes.select(F.col("source").alias("s"), "liked_size"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    targets = written(targets, "targets")

    expected = F.least(F.lit(float(max_copies)), F.try_divide(F.col("target") * F.col("liked"), F.col("liked_size")))
    expected = F.when(F.col("size") > 0, F.coalesce(expected, F.lit(0.0))).otherwise(0.0)
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("expected") - F.col("certain")))
    u = _random(F.col("key"), seed)
    odds = (u / (1 - u)) / (chance / (1 - chance))
    ranked = (docs.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
              .withColumn("expected", expected).withColumn("certain", F.floor("expected"))
              .withColumn("rank", odds / (1 + odds)).withColumn("bin", F.floor(F.col("rank") * BINS))
              .withColumn("open", (F.col("size") > 0) & (F.col("certain") < max_copies)))
    spare = F.when(F.col("open"), F.col("size")).otherwise(0)
    bins = ranked.groupBy("source", "bin").agg(F.sum(spare).alias("spare"),
                                               F.sum(F.col("certain") * F.col("size")).alias("sure"))
    by_source = Window.partitionBy("source")
    upto = by_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = bins.select(F.col("source").alias("s"), F.col("bin").alias("b"), F.sum("sure").over(by_source).alias("sure"),
                       (F.sum("spare").over(upto) - F.col("spare")).alias("before"), "spare")
    placed = ranked.join(bins, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b"))).drop("s", "b")
    # What is still to fill when the document's bin begins.
    lacking = F.col("target") - F.col("sure") - F.col("before")
    placed = placed.withColumn("lacking", lacking)
    edge = F.col("open") & (F.col("lacking") > 0) & (F.col("lacking") < F.col("spare"))
    in_bin = Window.partitionBy("source", "bin").orderBy(F.struct("rank", "key")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = placed.where(~edge).withColumn("extra", F.col("open") & (F.col("lacking") > 0))
    # A document that crosses the target is taken if that brings the sum nearer to it.
    cut = placed.where(edge).withColumn("extra", F.sum("size").over(in_bin) - F.col("size") / 2 <= F.col("lacking"))
    return whole.union(cut).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        (F.col("certain") + F.col("extra").cast("long")).alias("copies"))


def mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents takes of each: doc_id, size, source_size, target, taken (words,
    repeats counted), copies."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")
