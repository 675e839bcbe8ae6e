"""Approximate nearest neighbours by cosine: inverted lists with an adaptive scan of dimensions.

Vectors are scaled to length 1 and turned by one random rotation, after which
any few of their columns tell about the whole.  Each belongs to a list, found in two
levels: its nearest coarse centre, then the nearest of the steps that lead away from
any such centre.  The number of lists grows with the square root of the table, that
of centres and steps, which every worker holds, only with its fourth root.  A query
looks into its nearest lists, as many as the neighbours
of sampled vectors need for the wanted recall, and further ones until they hold
``k`` other vectors.  There the columns are read in
blocks: after each block a hypothesis test compares the
distance so far with the worst of the best distances known, and candidates that
are almost surely farther are dropped before their other columns are read.
Scores of the survivors are exact cosines of the original vectors.

Equal vectors are searched once, with their smallest ids, so a vector that fills
a third of the table costs as much as any other.  Lists, and the queries that look
into one, are split into blocks of bounded size.  Centres and steps are learned from a
bounded sample, all rows are indexed.

Odd input: vectors that are null, zero or empty, that hold a null or a value that
is not finite, or that have another length than most, are neither queries nor
candidates.  Ties go to the smaller id.  Rows that repeat an id count once per
vector.  With fewer than ``k`` candidates a query gets all that it finds, and an
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from channelscope.session import cut_lineage

#: Vectors that the lists are learned from, on average.
SAMPLE = 20_000
#: Vectors of a list that one task scans, queries that it answers, and columns read at once.
LIST_BLOCK, QUERY_BLOCK, COLUMNS = 4096, 4096, 16
#: Width of the test in standard errors; at 2.1 a true neighbour is dropped about once in a thousand tests.
WIDTH = 2.1


def scaled(column: pd.Series) -> np.ndarray:
    """The vectors as rows, each divided by a power of two: angles stay exactly the same, and no square overflows or vanishes."""
    table = np.stack(column.to_list())
    return np.ldexp(table, -np.frexp(np.abs(table).max(axis=1, keepdims=True))[1])


def scan(query: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Places of the up to ``k`` nearest rows of ``candidates`` and of others that the tests did not rule out."""
    alive, size = np.arange(len(candidates)), candidates.shape[1]
    if len(alive) <= k:
        return alive
    so_far, worst = np.zeros(len(alive), np.float32), np.inf
    for at in range(0, size, COLUMNS):
        so_far = so_far + ((candidates[alive, at:at + COLUMNS] - query[at:at + COLUMNS]) ** 2).sum(axis=1)
        seen = min(at + COLUMNS, size)
        first = np.argpartition(so_far, k - 1)[:k]
        best = alive[first]
        worst = min(worst, float(((candidates[best] - query) ** 2).sum(axis=1).max()))
        limit = worst * (1 + WIDTH / math.sqrt(seen)) ** 2 * seen / size if seen < size else worst * (1 + 1e-5)
        near = so_far <= limit + 1e-6
        near[first] = True
        alive, so_far = alive[near], so_far[near]
        if len(alive) <= k:
            break
    return alive


def _closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def _centres(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """K-means; a centre that loses all its points keeps its place."""
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(10):
        closest = _closest(points, centres)
        used, first, sizes = np.unique(np.sort(closest), return_index=True, return_counts=True)
        centres[used] = np.add.reduceat(points[np.argsort(closest, kind="stable")], first, axis=0) / sizes[:, None]
    return centres


class Lists:
    """One list for every pair of a coarse centre and a step away from it; all centres share the steps."""

    def __init__(self, unit: np.ndarray, count: int, rng: np.random.Generator):
        each = math.isqrt(count - 1) + 1
        self.coarse = _centres(unit, each, rng)
        self.steps = _centres(unit - self.coarse[_closest(unit, self.coarse)], each, rng)
        self.half_squares = (((self.coarse ** 2).sum(axis=1)[:, None] + (self.steps ** 2).sum(axis=1)) / 2 + self.coarse @ self.steps.T)

    def __len__(self) -> int:
        return self.half_squares.size

    def of(self, unit: np.ndarray) -> np.ndarray:
        """The list that each vector belongs to."""
        coarse = _closest(unit, self.coarse)
        return coarse * len(self.steps) + _closest(unit - self.coarse[coarse], self.steps)

    def by_distance(self, vector: np.ndarray) -> np.ndarray:
        """All lists, the one nearest to ``vector`` first."""
        likeness = (self.coarse @ vector)[:, None] + self.steps @ vector - self.half_squares
        return np.argsort(-likeness, axis=None, kind="stable").astype(np.int32)


def _probes(unit: np.ndarray, lists: Lists, k: int, recall: float) -> int:
    """How many lists hold the share ``recall`` of the ``k`` nearest of sampled vectors, within the sample."""
    asking = unit[:500]
    likeness = asking @ unit.T
    likeness[np.arange(len(asking)), np.arange(len(asking))] = -2
    near = lists.of(unit)[np.argsort(-likeness, axis=1)[:, :min(k, len(unit) - 1)]]
    needed = [np.argsort(lists.by_distance(vector))[theirs] for vector, theirs in zip(asking, near)]
    return int(np.quantile(needed, recall, method="higher")) + 1 if near.size else len(lists)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
            recall: float = 0.97, seed: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other rows of every row where ``is_query`` holds."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.col(vector).cast("array<double>").alias("vec"))
    sound = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False))).distinct()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usual = rows.groupBy(F.size("vec").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return empty
    rows = rows.where(F.size("vec") == usual["size"])

    same = rows.groupBy("vec").agg(F.min("id").alias("grp"), F.max("asks").alias("asks"))
    few = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    ids = rows.withColumn("place", few).where(F.col("place") <= k + 1).groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    groups = cut_lineage(same.join(ids, "vec"), "neighbours")
    asking = rows.where("asks").join(groups.select("vec", "grp"), "vec").select(F.col("id").alias("query_id"), F.col("grp").alias("asker"))

    total, size = groups.count(), usual["size"]
    drawn = groups.where(F.pmod(F.xxhash64(F.lit(seed), "grp"), F.lit(1 << 20)) < min(1.0, SAMPLE / total) * (1 << 20)).select("vec").toPandas()
    if drawn.empty:
        drawn = groups.select("vec").limit(1).toPandas()
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]

    def turned(column: pd.Series) -> np.ndarray:
        table = scaled(column)
        return (table / np.linalg.norm(table, axis=1, keepdims=True) @ turn).astype(np.float32)

    sample = turned(drawn["vec"])
    lists = Lists(sample, math.isqrt(total) + 1, rng)
    probes = _probes(sample, lists, k, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=lists.of(turned(batch["vec"])))

    held = cut_lineage(groups.select("grp", "vec", F.size("ids").alias("rows"))
                       .mapInPandas(place, "grp long, vec array<double>, rows int, list int"), "neighbours")
    blocks = held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / LIST_BLOCK).alias("blocks"), F.sum("rows").alias("rows"))
    sizes = np.zeros(len(lists), np.int64)
    for one in blocks.collect():
        sizes[one["list"]] = one["rows"]

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest lists, as many as the recall needs or as hold ``k`` vectors besides the one that asks."""
        for batch in batches:
            if len(batch):
                near = map(lists.by_distance, turned(batch["vec"]))
                yield batch.assign(lists=[order[:max(probes, int((sizes[order].cumsum() <= k).sum()) + 1)] for order in near])

    asked = cut_lineage(groups.where("asks").select("grp", "vec").mapInPandas(choose, "grp long, vec array<double>, lists array<int>"),
                        "neighbours").select("grp", "vec", F.explode("lists").alias("list"))
    # every block of a list's queries meets every block of its vectors
    blocks = blocks.drop("rows").join(asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("parts")), "list")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    dealt = lambda count: F.pmod(F.xxhash64("grp"), count)
    held = held.join(blocks, "list").withColumn("block", dealt("blocks")).withColumn("part", every("parts")).select("list", "block", "part", "grp", "vec")
    asked = asked.join(blocks, "list").withColumn("part", dealt("parts")).withColumn("block", every("blocks")).select("list", "block", "part", "grp", "vec")

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            near, plain = turned(candidates["vec"]), scaled(candidates["vec"])
            lengths, names = np.sqrt((plain * plain).sum(axis=1)), candidates["grp"].to_numpy()
            for name, vec, query in zip(queries["grp"], scaled(queries["vec"]), turned(queries["vec"])):
                at = scan(query, near, k + 1)
                scores = (plain[at] * vec).sum(axis=1) / (lengths[at] * math.sqrt((vec * vec).sum()))
                best = np.lexsort((names[at], -scores))[:k + 1]
                found += zip([name] * len(best), names[at][best].tolist(), scores[best].tolist())
        return pd.DataFrame(found, columns=["asker", "grp", "score"])

    found = (asked.groupBy("list", "block", "part").cogroup(held.groupBy("list", "block", "part"))
             .applyInPandas(search, "asker long, grp long, score double"))
    best = F.row_number().over(Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id"))
    answers = (found.join(groups.select("grp", "ids"), "grp").select("asker", "score", F.explode("ids").alias("vec_id"))
               .withColumn("place", best).where(F.col("place") <= k + 1)
               .groupBy("asker").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return (asking.distinct().join(answers, "asker").select("query_id", F.posexplode(others).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score"))
