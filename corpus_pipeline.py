"""Turn raw documents into token ids for training: clean, identify, de-duplicate, mix, encode.

``run(spark, folder)`` starts from ``<folder>/documents.parquet``.  Each stage
takes (spark, docs, folder), works on all that the one before it kept, and is
written to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from channelscope.llm import language_id, mixing, near_duplicates, pieces, toxicity
from channelscope.llm.jobs import piece_model
from channelscope.session import cut_lineage
from channelscope.sources.tables import load


def whole() -> Column:
    """A row as one value, so that its columns may have any name beside what a stage finds."""
    return F.struct("*").alias("document")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model of the labelled ones.

    Null and empty texts stay, as do all documents if none of them is labelled.
    """
    model = toxicity.fit(docs, load(spark, folder, "labels"))
    return docs.select(whole(), toxicity.severity_of(F.col("text"), model).alias("found")).where("not found.toxic").select("document.*")


def name_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that labelled ones have, with that language as ``lang``.

    Null texts and those without letters go; without labelled documents, all stay as they are.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = docs.select("text", whole(), language_id.language_of(F.col("text"), model).alias("found"))
    return (found.where(language_id.is_in_its_language(F.col("text"), F.col("found"), docs, model))
            .select([(F.col("found.lang_pred") if c == "lang" else F.col(f"document.`{c}`")).alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates.

    Rows are told apart by a key of their own, so a missing or repeated doc_id neither
    saves a copy nor costs a text.  Null texts and those without words all stay.
    """
    rows = cut_lineage(docs.select(whole(), F.monotonically_increasing_id().alias("key")), "corpus/rows")
    groups = near_duplicates.near_duplicates(rows.select("key", "document.text"), doc_id="key")
    return rows.join(groups.where("kept").select(F.col("doc_id").alias("key")), "key", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents drawn from all sources by weight, some of them twice; texts without words go."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and SentencePiece ``ids`` of every document."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", name_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), f"corpus/{name}")
    return docs
