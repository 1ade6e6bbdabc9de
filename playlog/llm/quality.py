"""Quality rules: repetition within a document, and lines that many documents of a source share.

Lines are compared by a hash of their normalised text: lower case, digits as 0, single blanks.
A line that stands in more than a given share of a source's documents is boilerplate there, however
large the source is. It counts as removed from all of these documents but the one with the smallest
key, so that no text is lost from the corpus altogether. A document that loses most of its words this
way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import NOT_SPACE, SPACE, let, n_words, table, written

WINDOW = 5
COMMON_SHARE = 0.05
LEAST_DOCUMENTS = 3       # a line in fewer documents is never common, however small their source is


def _repeat_words(words: Column) -> Column:
    """Number of words inside windows of five words that stand at least twice among ``words``."""
    n = F.size(words)

    def covered(windows):
        place = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(place, lambda p: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(p) - 1),
                     lambda k: F.coalesce(F.get(p, k)["h"] == F.get(p, k - 1)["h"], F.lit(False))
                     | F.coalesce(F.get(p, k)["h"] == F.get(p, k + 1)["h"], F.lit(False))),
            lambda k: F.get(p, k)["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        total = F.aggregate(F.array_sort(twice), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(0)

    windows = F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(n > WINDOW, let(windows, covered)).otherwise(0)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text;
    all 0 for null. Columns with these names are replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(NOT_SPACE + "++"), F.lit(0))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.rlike(x, F.lit(NOT_SPACE)))
    counted = let(words, lambda w: F.struct(F.size(w).alias("words"), _repeat_words(w).alias("repeats")))
    rows = docs.withColumn("_counted", counted)
    return rows.withColumns({
        "n_words": F.col("_counted.words").cast("long"),
        "word_chars": F.length(F.regexp_replace(whole, SPACE + "++", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]++", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counted.repeats").cast("long")}).drop("_counted")


def removed_words(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  share: float = COMMON_SHARE) -> DataFrame:
    """``key`` and ``removed``: how many words of each document stand in lines that more than ``share`` of
    its source's documents have. Documents without such lines are left out. A null source is a source
    of its own. Repeated rows of a key are one document, with the mean of their removed words."""
    plain = lambda x: F.lower(F.trim(F.regexp_replace(F.regexp_replace(x, "[0-9]++", "0"), SPACE + "++", " ")))
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.rlike(x, F.lit(NOT_SPACE)))
    marked = F.transform(lines, lambda x: F.struct(F.xxhash64(F.col(source), plain(x)).alias("line"),
                                                   n_words(x).alias("words")))
    repeats = docs.select(F.col(key).alias("key"), F.col(source).alias("owner"), F.explode(marked).alias("x"))
    rows = written(repeats.select("key", "owner", "x.*").groupBy("key", "owner", "line").agg(F.sum("words").alias("words")),
                   "lines")
    common = rows.groupBy("line").agg(F.count("*").alias("n"), F.min("key").alias("first"), F.min("owner").alias("owner"))
    sizes = docs.select(F.col(source).alias("of"), key).distinct().groupBy("of").agg(F.count("*").alias("size"))
    common = common.where(F.col("n") >= LEAST_DOCUMENTS).join(sizes, F.col("owner").eqNullSafe(F.col("of")))
    common = common.where(F.col("n") > share * F.col("size")).select("line", "first")
    lost = rows.join(common, "line").where("key != first")
    total = lost.groupBy("key").agg(F.sum("words").alias("words"))
    copies = docs.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("copies")).where("copies > 1")
    return total.join(copies, "key", "left").select(
        F.col("key").alias(key), (F.col("words") / F.coalesce("copies", F.lit(1))).cast("long").alias("removed"))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  share: float = COMMON_SHARE, least_left: float = 0.3) -> DataFrame:
    """The measures of each document, ``removed``, ``base_failed`` and ``kept``.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated windows. ``kept``: the
    base rules hold and at least ``least_left`` of the words are left after removing common lines.
    """
    measured = text_measures(docs.select(key, text)).drop(text)
    lost = removed_words(docs, key, text, source, share)
    rows = measured.join(lost, key, "left").withColumn("removed", F.coalesce("removed", F.lit(0)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed") >= least_left * F.col("n_words")
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & left)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed")
