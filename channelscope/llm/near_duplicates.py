"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

A document is the set of its distinct word shingles.  One hash permutes the
shingles over ``PLACES`` places; one further random permutation, read at
``BANDS * ROWS`` successive circular shifts, gives the whole signature, so a
shingle costs one contiguous read instead of one hash per coordinate.  Bands of
the signature are the keys of candidate buckets: two sets with similarity 0.8
miss each other in all bands with a chance below 1 in 100,000.

A bucket never emits its pairs.  Its members are first compared with one member,
and confirmed links form components.  Most groups of copies are then whole.
In buckets whose members are still apart, all sets are compared in blocks inside
tasks, which return confirmed links only.
Shingles that a single candidate has can be in no intersection; a set with too
many of them leaves the buckets beforehand.  So a group of thousands of copies
costs a few rows per copy, and no link is missed.  Every link is confirmed on
the full sets.

Odd input: a null text or one without words has an empty set and is linked with
nothing.  Equal sets are one node.  Rows that repeat a doc_id count as one
document.  A row without doc_id is compared with nothing and kept.  An empty
table gives an empty result, and only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from channelscope.llm.batches import in_small_batches
from channelscope.llm.components import components
from channelscope.session import cut_lineage

BANDS, ROWS = 30, 5
PLACES = 1 << 22
SEED = 5
#: Sketches of two sets with similarity 0.8 differ in about 15 of the 150 bits, and in over 40 about once in 100 million.
MAX_SKETCH_BITS = 40
#: Passes that compare a bucket's members with one of them.
HUB_PASSES = 2
#: Sets, and different shingles, that one comparison of two blocks holds at once.
BLOCK_SETS, BLOCK_SHINGLES = 256, 8192
BLOCK = 4096


def shingles(text: str | None, words_per_shingle: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles; A-Z count as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(words_per_shingle, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        total = (total ^ each[at:len(words) - size + 1 + at]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


@lru_cache(maxsize=1)
def _shifted() -> np.ndarray:
    """Row p holds the second permutation at place p under every circular shift."""
    order = np.random.default_rng(SEED).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((order, order[:BANDS * ROWS - 1])), BANDS * ROWS)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    places = ((shingle_set * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(42)).astype(np.int64)
    parts = [_shifted()[places[at:at + BLOCK]].min(axis=0) for at in range(0, len(places), BLOCK)]
    return np.min(parts, axis=0)


def _sketched(documents: DataFrame, words_per_shingle: int) -> DataFrame:
    """Per row: set size, a 128-bit name of the set, band keys, and the lowest bit of every coordinate."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salt = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            out = []
            for text in batch["text"]:
                own = shingles(text, words_per_shingle)
                if not len(own):
                    out.append((0, None, None, None))
                    continue
                coordinates = signature(own)
                keys = salt.copy()
                for column in coordinates.reshape(BANDS, ROWS).T.astype(np.uint64):
                    keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    keys ^= keys >> np.uint64(31)
                bits = np.zeros(192, np.uint8)
                bits[:len(coordinates)] = coordinates & 1
                out.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), keys.view(np.int64),
                            np.packbits(bits).view(np.int64)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{
                name: [row[i] for row in out] for i, name in enumerate(("n", "name", "keys", "bits"))}})

    return documents.mapInPandas(sketch, "doc_id long, n long, name binary, keys array<long>, bits array<long>")


def _with_sets(documents: DataFrame, nodes: DataFrame, words_per_shingle: int) -> DataFrame:
    """``node, shingles`` for the documents that stand for the given nodes."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": [
                shingles(text, words_per_shingle).view(np.int64) for text in batch["text"]]})

    wanted = documents.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    return wanted.mapInPandas(sets, "node long, shingles array<long>")


def _alike(percent: int):
    """Whether two members ``x`` and ``y`` of a bucket can be similar, by sketches and shingles that others have too."""
    apart = sum(F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(3))
    most = F.least("x.common", "y.common")
    union = F.greatest("x.common", "y.common") + (F.col("x.n") - F.col("x.common")) + (F.col("y.n") - F.col("y.common"))
    return (most * 100 >= union * percent) & (apart <= MAX_SKETCH_BITS)


def _common(sets: DataFrame) -> DataFrame:
    """``node, common``: how many of a node's shingles another candidate has too."""
    holders = (sets.select("node", F.explode("shingles").alias("shingle"))
               .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")))
    own = holders.where("node = last").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    return (sets.groupBy("node").agg(F.max(F.size("shingles")).alias("size")).join(own, "node", "left")
            .select("node", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(first, "a").join(second, "b")
            .withColumn("both", both)
            .where(F.col("both") * 100 >= (F.size("of_a") + F.size("of_b") - F.col("both")) * percent)
            .select("a", "b"))


def _links_between(buckets: DataFrame, roots: DataFrame | None, sets: DataFrame, percent: int) -> DataFrame:
    """The links ``a, b`` between different components that share a bucket.

    Only members of one bucket are compared, so texts that others connect without being like them cost nothing.
    """
    members = buckets.select("key", "node").withColumn("root", F.col("node")) if roots is None else (
        buckets.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    apart = (members.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.bit_xor(F.xxhash64("node")).alias("members"))
             .where("low < high")
             # similar texts meet in many buckets, and those with the same members are compared once
             .groupBy("members", "size", "low", "high").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("size") / BLOCK_SETS).alias("blocks")))
    blocks = (members.join(apart, "key").join(sets, "node")
              .groupBy("key", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("node", "root", "shingles")).alias("sets")))
    blocks = cut_lineage(blocks, "near_duplicates")
    both = blocks.select("key", "block", "sets").join(
        blocks.select("key", F.col("block").alias("other"), F.col("sets").alias("others")), "key").where("block <= other")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["sets"], batch["others"]):
                sides = [[np.asarray(one["shingles"]) for one in side] for side in (left, right)]
                flat = [np.concatenate(side) for side in sides]
                owner = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in sides]
                known = np.intersect1d(*flat)
                shared = np.zeros((len(left), len(right)), np.float32)
                for at in range(0, len(known), BLOCK_SHINGLES):
                    part, have = known[at:at + BLOCK_SHINGLES], []
                    for values, whose, side in zip(flat, owner, sides):
                        place = np.minimum(np.searchsorted(part, values), len(part) - 1)
                        hit = part[place] == values
                        have.append(np.zeros((len(side), len(part)), np.float32))
                        have[-1][whose[hit], place[hit]] = 1
                    shared += have[0] @ have[1].T
                sizes = [np.array([len(x) for x in side]) for side in sides]
                union = sizes[0][:, None] + sizes[1][None, :] - shared
                root = [np.array([one["root"] for one in side]) for side in (left, right)]
                x, y = np.nonzero((shared * 100 >= union * percent) & (root[0][:, None] != root[1][None, :]))
                # one link for each pair of components is enough
                yield pd.DataFrame({"a": root[0][x], "b": root[1][y]}).drop_duplicates()

    return both.select("sets", "others").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked when their sets share at least ``percent`` per cent of
    their union (80 or more); a component is named by its smallest doc_id, the
    document that is kept.
    """
    in_small_batches()
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = cut_lineage(_sketched(documents, words_per_shingle), "near_duplicates")
    classes = rows.where("name is not null and doc_id is not null").groupBy("name").agg(F.min("doc_id").alias("node"))
    classes = cut_lineage(classes, "near_duplicates")

    each = rows.join(classes.select("name", F.col("node").alias("doc_id")), ["name", "doc_id"], "left_semi")
    keyed = each.select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"), "n", "bits")
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    buckets = cut_lineage(keyed.join(shared, "key", "left_semi"), "near_duplicates")
    sets = cut_lineage(_with_sets(documents, buckets.select("node").distinct(), words_per_shingle), "near_duplicates")

    # a set of which others share too little can have no link at all
    buckets = cut_lineage(buckets.join(_common(sets), "node").where(F.col("common") * 100 >= F.col("n") * percent),
                          "near_duplicates")

    roots = None
    for turn in range(HUB_PASSES + 1):
        if turn < HUB_PASSES:
            members = buckets.withColumn("root", F.col("node")) if roots is None else (
                buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
            members = members.select("key", "root", F.struct("node", "n", "common", "bits").alias("x"))
            hubs = members.groupBy("key").agg(F.min(F.struct(
                F.xxhash64(F.lit(turn), "x.node").alias("draw"), F.col("x").alias("y"), F.col("root").alias("of_hub"))).alias("hub"))
            pairs = (members.join(hubs.select("key", "hub.*"), "key").where((F.col("root") != F.col("of_hub")) & _alike(percent))
                     .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
            found = _confirmed(pairs, sets, percent)
        else:
            found = _links_between(buckets, roots, sets, percent)
        found = cut_lineage(found, "near_duplicates")
        if not found.isEmpty():
            roots = components(found if roots is None else found.unionByName(
                roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    named = rows.join(classes, "name", "left").withColumn("node", F.coalesce("node", "doc_id"))
    if roots is not None:
        named = named.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node"))
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.col("node").alias("component_id"),
                        F.coalesce(F.col("doc_id") == F.col("node"), F.lit(True)).alias("kept"))
