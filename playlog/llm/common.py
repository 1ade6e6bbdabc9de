"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.session import fresh_folder

# ASCII white space, which separates words.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the shared work folder and read back, so that what follows neither
    computes it again nor depends on the executors that made it."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE + "++")), F.lit(0)).cast("long")


def pieces(texts: list[str | None], limit: int = 1 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """Whole texts in groups of about ``limit`` characters: for each group the positions of the
    texts and the strings. A longer text comes in several strings under the same position."""
    at, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), limit):
            part = text[start:start + limit]
            at.append(i)
            parts.append(part)
            size += len(part)
            if size >= limit:
                yield at, parts
                at, parts, size = [], [], 0
    if at:
        yield at, parts
