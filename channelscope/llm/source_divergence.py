"""How far the sources of each language differ in their words.

Arrow counts words inside the tasks that read the texts: lower-case, split, number
the distinct terms and group by source and term.  Only these partial counts are
shuffled.  Terms that enough documents of their language hold are kept.  Every
source gives each kept term a smoothed share in parts of a billion; all arithmetic
is exact.  The divergence of two sources is the sum of absolute differences of
their shares.  It is summed over shards of terms: a shard holds the shares of some
thousand terms as a matrix with one column per source, and blocks of sources are
compared with each other, so no task holds all terms or all sources.

Results per language and source: ``pair`` rows for every other source with their
divergence, and ``term`` rows for the kept terms that the source uses more than its
language does, with the difference.

Odd input: null texts, languages and sources are empty ones.  A group without
kept terms has equal shares for all terms.  Repeated rows count each, ties rank
by item, an empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from channelscope.llm.batches import in_small_batches
from channelscope.llm.terms import terms_of
from channelscope.session import cut_lineage

#: Everything but letters, where all characters beyond ASCII count as letters.
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
WHOLE, SMOOTHING = 1_000_000_000, 5
#: Partial counts that a task merges before it passes them on.
MERGED = 1 << 19
#: Terms of a shard, and sources of a block.
SHARD, BLOCK = 4096, 256
COUNTS = "lang string, source string, term string, count long, docs long"


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences and documents, merged over many batches."""
    keys = ["lang", "source", "term"]
    waiting, size = [], 0

    def merged() -> Iterator[pa.RecordBatch]:
        if waiting:
            found = pa.concat_tables(waiting).group_by(keys, use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
            yield from found.select([*keys, "count_sum", "docs_sum"]).rename_columns([*keys, "count", "docs"]).to_batches(1 << 16)

    for batch in batches:
        rows, terms = terms_of(batch["text"], NOT_LETTERS)
        terms, lang, source = (column.dictionary_encode() for column in (terms, batch["lang"], batch["source"]))
        per_row = pa.table({"row": rows, "term": terms.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
        found = pa.table({"lang": lang.indices.take(per_row["row"]), "source": source.indices.take(per_row["row"]),
                          "term": per_row["term"], "count": per_row["count_all"]})
        found = found.group_by(keys, use_threads=False).aggregate([("count", "sum"), ("count", "count")])
        waiting.append(pa.table({name: column.dictionary.take(found[name]) for name, column in zip(keys, (lang, source, terms))}
                                | {"count": found["count_sum"], "docs": found["count_count"]}))
        size += len(found)
        if size > MERGED:
            yield from merged()
            waiting, size = [], 0
    yield from merged()


def share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a term: 1 + floor(WHOLE * (count + SMOOTHING) / (total + SMOOTHING * terms))."""
    return F.expr(f"1 + (cast({count} as decimal(20,0)) + {SMOOTHING}) * {WHOLE}BD div nullif({total} + {SMOOTHING} * {terms}, 0)")


def kept_terms(texts: DataFrame, least_documents: int) -> DataFrame:
    """``lang, term, count`` and the ``sources`` with their own counts, of terms that enough documents of the language hold."""
    in_small_batches()
    counts = texts.mapInArrow(partial_counts, COUNTS).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    return (counts.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"),
                                               F.collect_list(F.struct("source", "count")).alias("sources"))
            .where(F.col("docs") >= least_documents).drop("docs"))


def compare_shard(shard: pa.Table) -> pa.Table:
    """Summed differences between the shares of each source of a block and each source of the same or a later block.

    Rows without a term hold the share that a source gives to any term it lacks.
    """
    shard = shard.combine_chunks().sort_by("number")
    lacking = shard.filter(shard["term"].is_null())
    used = shard.filter(shard["term"].is_valid())
    numbers, blocks, base = (lacking[name].to_numpy() for name in ("number", "block", "share"))
    terms = used["term"].combine_chunks().dictionary_encode()
    shares = np.tile(base, (len(terms.dictionary), 1))
    shares[terms.indices.to_numpy(), np.searchsorted(numbers, used["number"].to_numpy())] = used["share"].to_numpy()
    one, other = (np.flatnonzero(blocks == shard[name][0].as_py()) for name in ("first", "second"))
    sums = [np.abs(shares[:, other] - shares[:, [column]]).sum(axis=0) for column in one]
    one, other = np.repeat(one, len(other)), np.tile(other, len(one))
    return pa.table({"lang": lacking["lang"].take(one), "source": lacking["source"].take(one), "item": lacking["source"].take(other),
                     "value": np.concatenate(sums), "terms": np.full(len(one), len(terms.dictionary)), "apart": np.abs(base[one] - base[other])})


def divergences(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` of all pairs of sources and the telling terms of every source."""
    named = {"lang": lang, "source": source, "text": text}
    texts = documents.select([F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in named.items()])
    kept = cut_lineage(kept_terms(texts, least_documents), "divergence")
    used = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("sources"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    of_lang = Window.partitionBy("lang")
    groups = texts.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = (groups.fillna(0, ["terms", "lang_total", "total"])
              .withColumn("number", F.row_number().over(of_lang.orderBy("source")))
              .withColumn("block", F.floor(F.col("number") / BLOCK)).withColumn("last_block", F.max("block").over(of_lang)))
    groups = cut_lineage(groups, "divergence")
    used = used.join(groups, ["lang", "source"]).withColumn("share", share("count", "total", "terms"))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    telling = (used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                           (F.col("share") - share("lang_count", "lang_total", "terms")).alias("value"))
               .where("value > 0").withColumn("rank", ranked).where(F.col("rank") <= most_terms))

    own = ["lang", "source", "number", "block", "last_block", "terms"]
    shards = F.floor(F.col("terms") / SHARD)
    rows = used.select(*own, "term", "share", F.pmod(F.xxhash64("term"), shards + 1).alias("shard")).unionByName(
        groups.select(*own, F.lit(None).cast("string").alias("term"), F.coalesce(share("0", "total", "terms"), F.lit(0)).alias("share"),
                      F.explode(F.sequence(F.lit(0).cast("long"), shards)).alias("shard")))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), "last_block"))).select(
        "lang", "source", "number", "block", "term", "share", "shard",
        F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
    sums = (rows.groupBy("lang", "shard", "first", "second")
            .applyInArrow(compare_shard, "lang string, source string, item string, value long, terms long, apart long")
            .where("source < item").groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value"), F.sum("terms").alias("seen"), F.max("apart").alias("apart"))
            .join(languages, "lang", "left")  # terms that neither of the two blocks uses add the same each
            .select("lang", "source", "item", (F.col("value") + (F.coalesce("terms", F.lit(0)) - F.col("seen")) * F.col("apart")).alias("value")))
    both_ways = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = sums.select("lang", both_ways.alias("pair"), "value").select(
        "lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value").withColumn("rank", ranked)
    return pairs.unionByName(telling)
