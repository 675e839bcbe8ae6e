"""Jobs over the training-data tables: ``job(spark, folder) -> DataFrame``.

Each reads whole tables ``<folder>/<table>.parquet`` and returns the result for
every row.  Vocabulary files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from channelscope.llm import (
    language_id, lexical_search, licenses, mixing, near_duplicates, neighbours, pieces, source_divergence, token_counts, toxicity, warc,
)
from channelscope.sources.tables import load


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones (not ``held_out``)."""
    documents = load(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.draw(load(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    documents = load(spark, folder, "documents")
    model = toxicity.fit(documents, load(spark, folder, "labels"))
    return (documents.select("doc_id", toxicity.severity_of(F.col("text"), model).alias("found"))
            .select("doc_id", "found.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(load(spark, folder, "documents"), words_per_shingle=4)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the digest of the text that they decode to."""
    encoded = pieces.encode(load(spark, folder, "documents"), piece_model())
    return (encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", pieces.text_of("ids", piece_model()).alias("text"))
            .select("doc_id", "n_tokens", "ids", F.length("text").alias("decoded_chars"), F.sha2("text", 256).alias("decoded_sha256")))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, with their Dice coefficients."""
    return load(spark, folder, "documents").select("doc_id", licenses.licenses_of(F.col("text")).alias("licenses"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return neighbours.nearest(load(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    archives = warc.new_folder(spark)
    index = warc.write_archives(load(spark, folder, "pages"), archives)
    return warc.read_records(index, archives, with_payload=False)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    return lexical_search.best_documents(load(spark, folder, "benchmark"), load(spark, folder, "documents"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence.divergences(load(spark, folder, "documents"))


def counted_documents(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    documents = load(spark, folder, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               token_counts.token_count(documents, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
