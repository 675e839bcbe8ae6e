"""SimHash fingerprints of documents and search within a Hamming radius, in DataFrame operations only.

A text's terms are its pairs of neighbouring words.  Each term votes with its
weight, the length of its words, on the 64 bits of its hash; a fingerprint has
the bits with a majority.  Texts with much in common differ in few bits.

To find all fingerprints within a radius, the 64 bits are split into ``radius +
3`` blocks.  Two fingerprints within the radius agree on three whole blocks at
least, so there is one table for each choice of three blocks, keyed by these
bits, and every near pair meets in some table.

Odd input: a null text is empty.  Texts without terms have the fingerprint 0.
Repeated rows stay and have equal fingerprints; an empty table gives an empty
result, and only the named columns are read.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from channelscope.session import cut_lineage

BITS = 64
SPACES = r"[\x20\x09-\x0D]+"
#: Two counters share a long: bit i and bit i + 32 of a hash.
PAIR = (1 << 32) + 1
HEAVIEST = 16


def with_fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``texts`` but ``text``, and its ``fingerprint`` as a long."""
    keep = [c for c in texts.columns if c != text]
    words = texts.select(F.monotonically_increasing_id().alias("_row"), *keep,
                         F.split(F.coalesce(text, F.lit("")), SPACES).alias("_words"))
    term = F.transform("_words", lambda word, i: F.struct(
        F.xxhash64(word, F.get("_words", i + 1)).alias("hash"),
        F.least(F.length(word) + F.length(F.coalesce(F.get("_words", i + 1), F.lit(""))), F.lit(HEAVIEST)).cast("long").alias("weight")))
    terms = words.select("_row", *keep, F.explode(term).alias("_term")).select("_row", *keep, "_term.hash", "_term.weight")
    votes = [F.sum(F.col("weight") * F.shiftright("hash", i).bitwiseAND(F.lit(PAIR))).alias(f"_v{i}") for i in range(32)]
    counted = terms.groupBy("_row", *keep).agg(F.sum("weight").alias("_all"), *votes)

    def bit(i: int) -> Column:
        share = F.shiftrightunsigned(f"_v{i % 32}", 32) if i >= 32 else F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(share * 2 > F.col("_all"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0)).cast("long")

    return counted.select("_row", *keep, sum((bit(i) for i in range(1, BITS)), bit(0)).alias("fingerprint")).drop("_row")


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def written(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def within_radius(wanted: DataFrame, known: DataFrame, radius: int = 3) -> DataFrame:
    """The different pairs ``wanted, found`` of fingerprints that differ in 1 to ``radius`` bits.

    Both tables have a column ``fingerprint``; each value is looked up once.
    """
    edges = [BITS * i // (radius + 3) for i in range(radius + 4)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen) for chosen in combinations(range(radius + 3), 3)]
    signed = [m - (1 << BITS) if m >> 63 else m for m in masks]

    def tables(values: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
        return values.select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(keys).alias("key")).select(name, "key.*")

    apart = F.bit_count(F.col("wanted").bitwiseXOR(F.col("found")))
    return (tables(wanted, "wanted").join(tables(known, "found"), ["table", "bits"])
            .where(apart.between(1, radius)).select("wanted", "found").distinct())


def compare_versions(texts: DataFrame, is_query: Column) -> DataFrame:
    """Fingerprints of documents and of edited versions of them.

    ``texts`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, another
    document to compare with.  ``near_fingerprints`` counts the other
    fingerprints within three bits, for the documents where ``is_query`` holds.
    """
    texts = texts.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("edited", F.coalesce("edited", F.lit("")))
    both = texts.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        F.monotonically_increasing_id().alias("version_of"), F.array("text", "edited").alias("texts"))
    both = both.select("*", F.posexplode("texts").alias("version", "text")).drop("texts")
    one = lambda version: F.max(F.when(F.col("version") == version, F.col("fingerprint")))
    found = cut_lineage(with_fingerprints(both).groupBy("version_of", "doc_id", "next_id", "n_chars", "edited_sha256")
                        .agg(one(0).alias("fingerprint"), one(1).alias("edited_fingerprint")).drop("version_of"), "fingerprints")
    following = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    near = (within_radius(found.where(is_query), found).groupBy(F.col("wanted").alias("fingerprint"))
            .agg(F.count(F.lit(1)).alias("near")))
    return (found.join(following, "next_id", "left").join(near, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", written(F.col("fingerprint")).alias("fingerprint"),
                    written(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
                    F.when(is_query, F.coalesce("near", F.lit(0))).alias("near_fingerprints")))
