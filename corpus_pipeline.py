"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage works on what the one before it kept, and all but the last return the columns of
``documents``. Columns that a caller adds are dropped by the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import bpe, language_id, mixing, personal_data, simhash
from playlog.llm.common import table, written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the labelled languages, with ``lang`` as predicted. Texts that are null,
    have no letter or look like none of these languages go."""
    docs = docs.select(*COLUMNS)
    found = language_id.identify_languages(docs, language_id.train_language_models(docs))
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row repeats."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind and ``n_chars`` to match."""
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))
    clean = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    changed = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*COLUMNS)


def mixed_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes; those with none go."""
    copies = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    many = docs.join(copies, "doc_id")
    return many.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, source, token ids and their number of every document."""
    tokenizer = bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = bpe.encode_texts(docs.select("doc_id", "source", "text"), tokenizer)
    return ids.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("known languages", known_languages),
    ("one document of each near-duplicate group", one_of_each_group),
    ("personal data redacted", without_personal_data),
    ("sources mixed to target weights", mixed_by_source),
    ("token ids", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the prepared corpus, from the ``documents`` table of a folder."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
