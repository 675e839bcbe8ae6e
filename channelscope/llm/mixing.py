"""Mix document sources to target weights, in DataFrame operations only.

Every source gets a target number of words: a share of the whole mix by its
weight, but never more than ``most_repeats`` times its own size; what a source
cannot take goes to the others by weight.  A source's documents are dealt into
blocks by a hash.  Each pass over a source takes its blocks in a new random
order until the target is met, so the quota of blocks is exact, no block is used
twice in a pass, and only the last block, and in it one document, is used in
part.  The drawn blocks are then split among output shards by a tree: at every
node a random half of the blocks goes left, which draws the number of blocks of
each source from the multivariate hypergeometric distribution without changing
any total.  Blocks are ranked in ranges, so no task holds all blocks of a source or
a node.  Inside a shard, documents are in random order.

All draws are hashes of the seed and of keys, so reruns agree.

Odd input: a null text has size 0 and takes no words.  A null source is a source
of its own, last in order.  Repeated rows count each for themselves; rows that
tie in the random order are equal in all that the mix uses.  An empty table, or one
without words, gives targets of 0.  Further columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from channelscope.operators.ordering import sum_before_within
from channelscope.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
DOCS_PER_BLOCK = 1000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source, source_size``).

    Sources are sorted by how soon they reach their limit.  One is full if its
    limit is below its part of what the fuller ones before it have left; the
    first that is not full sets the words per unit of weight for the rest.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size").cast("double") * most_repeats
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * share - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit"))
    rate = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("rate", rate)
            .withColumn("level", F.first(F.when(F.col("limit") / F.col("weight") >= F.col("rate"), F.col("rate")), ignorenulls=True).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .drop("weight", "limit", "rate", "level"))


def _drawn_blocks(blocks: DataFrame, most_repeats: int, shards: int, seed: int) -> DataFrame:
    """One row per source, block and pass that the mix uses: ``take`` words of the block, for ``shard``."""
    passes = (blocks.withColumn("pass", F.explode(F.array(*[F.lit(p) for p in range(most_repeats)])))
              .withColumn("order", F.xxhash64(F.lit(seed), "pass", "block")))
    passes = sum_before_within(passes, ["source", "pass"], ["order", "block"], "block_size", "start")
    quota = F.round("target").cast("long") - F.col("pass") * F.col("source_size")
    drawn = (passes.withColumn("take", F.least(F.col("block_size"), quota - F.col("start")))
             .where("take > 0").select("source", "block", "pass", "take", F.lit(0).alias("shard"), F.lit(1).alias("one")))
    width = 1
    while width < shards:  # every node of the tree hands a random half of its blocks to a new node
        drawn = sum_before_within(drawn.withColumn("order", F.xxhash64(F.lit(seed + width), "source", "block", "pass")),
                                  ["shard"], ["order", "source", "block", "pass"], "one", "before")
        sizes = drawn.groupBy("shard").agg(F.count(F.lit(1)).alias("size"))
        goes = ((F.col("before") + 1) * 2 <= F.col("size")) & (F.col("shard") + width < shards)
        drawn = (drawn.join(sizes, "shard").withColumn("shard", F.when(goes, F.col("shard") + width).otherwise(F.col("shard")))
                 .drop("size", "before", "order"))
        width *= 2
    return drawn.drop("one")


def draw(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
         weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most_repeats: int = 2,
         shards: int = 16, seed: int = 7) -> DataFrame:
    """Every row of ``documents`` as ``row``, with what the mix takes of it.

    Adds ``size`` and ``source_size`` in words, the source's ``target``,
    ``taken`` (words over all passes) and ``copies``: for each pass that uses the
    document, the ``words`` taken from its beginning and the ``shard``.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"),
                            F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sizes = cut_lineage(rows.select("doc_id", "source", "size"), "mixing")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
               .withColumn("blocks", F.ceil(F.col("docs") / DOCS_PER_BLOCK)).drop("docs"))
    sources = cut_lineage(targets(sources, weights, share, most_repeats), "mixing")

    def in_blocks(table: DataFrame) -> DataFrame:
        named = sources.withColumnRenamed("source", "its_source")
        return (table.join(named, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
                .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks")))

    blocks = in_blocks(sizes).groupBy("source", "block").agg(
        F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    blocks = cut_lineage(blocks, "mixing")
    drawn = (_drawn_blocks(blocks, most_repeats, shards, seed)
             .groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "take", "shard"))).alias("draws")))
    drawn = cut_lineage(blocks.select("source", "block", "block_size").join(
        drawn.select(F.col("source").alias("s"), F.col("block").alias("b"), "draws"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).select("s", "b", "block_size", "draws"), "mixing")

    each = in_blocks(rows).join(drawn, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")
    partly = F.coalesce(F.exists("draws", lambda d: d["take"] < F.col("block_size")), F.lit(False))
    order = (Window.partitionBy("source", "block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, 0))
    each = each.where(~partly).withColumn("start", F.lit(0).cast("long")).unionByName(
        each.where(partly).withColumn("start", F.sum("size").over(order) - F.col("size")))
    copies = F.transform("draws", lambda d: F.struct(
        F.greatest(F.lit(0), F.least(F.col("size"), d["take"] - F.col("start"))).cast("long").alias("words"), d["shard"].alias("shard")))
    return (each.withColumn("copies", F.filter(F.coalesce(copies, F.array().cast("array<struct<words:bigint,shard:int>>")), lambda c: c["words"] > 0))
            .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]))
            .select("row", "doc_id", "size", "source_size", "target", "taken", "copies"))


def mix(documents: DataFrame, text: str = "text", seed: int = 7, **how) -> DataFrame:
    """The mixed documents, with the columns of ``documents``, shard by shard in random order.

    A document that is used twice has two rows.  Texts stay whole: one that the draw
    takes in part comes in if that lands nearer the target than leaving it out.
    """
    drawn = draw(documents, text=text, seed=seed, **how).withColumn("copy", F.explode("copies"))
    order = F.xxhash64(F.lit(seed + 2), "doc_id", "copy.words")
    return (drawn.where(F.col("copy.words") * 2 >= F.col("size")).select("row", F.col("copy.shard").alias("shard"), order.alias("order"))
            .repartitionByRange("shard", "order").sortWithinPartitions("shard", "order").select("row.*"))
