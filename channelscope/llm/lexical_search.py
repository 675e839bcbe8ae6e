"""Rank all documents for each of a stated set of queries by the words they share.

The score is BM25 in integers: a term's weight falls with the documents that hold
it, its impact in a document grows with its occurrences and falls with the
document's length, and a score sums weight times impact over the query's terms.

Scores are inner products of query vectors and impact vectors, so the search for
the best ones need not look at every pair.  Each task orders its impact vectors by
length and reads them in buckets, longest first.  By the Cauchy-Schwarz inequality
no vector of a bucket can beat (query length) x (greatest length in the bucket), so
a query whose ``k`` best are above that is done with the bucket.  Inside a bucket,
the greatest impact of each coordinate bounds what the query's light terms can
add: only documents that reach the query's least kept score with their exact heavy
terms and that bound survive.  Survivors are scored exactly in integers.  The best
of all tasks are then ranked per query.

Queries are held in memory by blocks of at most ``BLOCK`` terms; every block
searches all documents.

Odd input: null texts have no terms and no rank, and a query without terms or with
terms that no document holds has no rows.  Equal scores rank by key.  Documents
without a key are counted in the statistics but not ranked.  Repeated rows rank
each, in documents and queries alike.  Empty tables give an empty result, and only
the named columns are read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from channelscope.llm.batches import in_small_batches
from channelscope.llm.terms import terms_of
from channelscope.session import cut_lineage

#: Everything but letters and digits, where all characters beyond ASCII count as letters.
NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms of the queries that are held in memory at once, and documents of a bucket.
BLOCK, BUCKET = 1 << 14, 1024
#: Keeps rounding in the bounds from dropping a document that reaches them exactly.
SLACK = 1 + 1e-9
FOUND = "query long, item_id long, doc_id long, score long"


def lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """``values`` as one list per row, for ascending ``rows``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values))


def term_vectors(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``key``, number of terms ``n``, and the vocabulary ``terms`` with their ``counts`` in each row's ``text``."""
    known = pa.array(vocabulary, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, terms = terms_of(batch["text"], NOT_WORDS)
            total = np.bincount(rows.to_numpy(), minlength=len(batch))
            numbers = pc.index_in(terms, value_set=known)
            found = numbers.is_valid()
            pairs = rows.filter(found).to_numpy().astype(np.int64) * len(known) + numbers.filter(found).to_numpy()
            pairs, counts = np.unique(pairs, return_counts=True)
            rows, terms = np.divmod(pairs, max(len(known), 1))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(total), lists(rows, terms.astype(np.int32), len(batch)),
                                              lists(rows, counts, len(batch))], ["key", "n", "terms", "counts"])

    return documents.mapInArrow(count, "key long, n long, terms array<int>, counts array<long>")


def impact_vectors(vectors: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """``key, terms, impacts`` and the ``length`` of each vector, with coordinates scaled by the roots of the weights."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts, rows = (batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy(),
                                   pc.list_parent_indices(batch["terms"]).to_numpy())
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * batch["m"].to_numpy()[rows])
            squares = np.bincount(rows, weights[terms] * impacts.astype(float) ** 2, len(batch))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["terms"], lists(rows, impacts, len(batch)), pa.array(np.sqrt(squares))],
                                             ["key", "terms", "impacts", "length"])

    m = F.expr(f"100 - 75 + 75 * cast(n as decimal(20,0)) * {documents}BD div {total}BD")
    return vectors.select("key", m.alias("m"), "terms", "counts").mapInArrow(
        measure, "key long, terms array<int>, impacts array<long>, length double")


class Query:
    """A query's weighted terms and the best documents so far."""

    def __init__(self, terms: dict[int, int], weights: np.ndarray, k: int):
        self.k = k
        self.terms, repeats = np.array(list(terms), np.int64), np.array(list(terms.values()), np.int64)
        self.factors = repeats * weights[self.terms]
        self.roots = repeats * np.sqrt(weights[self.terms])
        self.length = float(np.linalg.norm(self.roots)) * SLACK
        self.scores = self.keys = np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to be kept."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def search(self, keys: np.ndarray, lengths: np.ndarray, matrix: np.ndarray, greatest: np.ndarray) -> None:
        """Keep the best of a bucket: ``matrix`` holds the impacts by term and document, ``greatest`` those of each term."""
        most = self.factors * greatest[self.terms]
        order = np.argsort(-most)
        rest = np.append(most.sum(), most.sum() - np.cumsum(most[order]))
        heavy = int(np.argmax(rest < self.least))  # a document without these terms cannot reach the least score
        if not heavy:
            return
        first, light = order[:heavy], order[heavy:]
        partial = self.factors[first] @ matrix[self.terms[first]]
        bound = np.minimum(rest[heavy], np.linalg.norm(self.roots[light]) * lengths * SLACK)
        survivors = np.flatnonzero(partial + bound >= self.least)
        scores = partial[survivors] + self.factors[light] @ matrix[np.ix_(self.terms[light], survivors)]
        good = scores >= self.least
        scores, keys = np.append(self.scores, scores[good]), np.append(self.keys, keys[survivors[good]])
        best = np.lexsort((keys, -scores))[:self.k]
        self.scores, self.keys = scores[best], keys[best]


def search_block(documents: DataFrame, queries: list[tuple[int, int, Counter]], k: int) -> DataFrame:
    """``query, item_id, doc_id, score`` of the best documents of each task for each (query, item_id, terms)."""
    vocabulary = sorted(set().union(*(terms for *_, terms in queries)))
    numbers = {term: number for number, term in enumerate(vocabulary)}
    names = [(query, item) for query, item, _ in queries]
    wanted = [{numbers[term]: n for term, n in terms.items()} for *_, terms in queries]
    size = max(1, BUCKET * min(BLOCK, len(vocabulary)) // len(vocabulary))

    vectors = cut_lineage(term_vectors(documents, vocabulary), "lexical-search")
    with_terms, total = vectors.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Query(terms, weights, k) for terms in wanted]
        reach = np.array([query.length for query in own])
        for bucket in (batch.slice(at, size) for batch in batches for at in range(0, len(batch), size)):
            keys, lengths = bucket["key"].to_numpy(), bucket["length"].to_numpy()
            open_ones = np.flatnonzero(reach * lengths[0] >= [query.least for query in own])
            if len(open_ones):
                matrix = np.zeros((len(weights), len(bucket)), np.int32)
                matrix[bucket["terms"].flatten().to_numpy(), pc.list_parent_indices(bucket["terms"]).to_numpy()] = bucket["impacts"].flatten().to_numpy()
                greatest = matrix.max(axis=1)
                for number in open_ones:
                    own[number].search(keys, lengths, matrix, greatest)
        for (query, item), found in zip(names, own):
            n = len(found.keys)
            yield pa.RecordBatch.from_arrays([pa.array([query] * n, pa.int64()), pa.array([item] * n, pa.int64()), pa.array(found.keys), pa.array(found.scores)],
                                             ["query", "item_id", "doc_id", "score"])

    impacts = impact_vectors(vectors.where("key is not null and size(terms) > 0"), weights, with_terms, max(total, 1))
    return impacts.sortWithinPartitions(F.desc("length")).mapInArrow(search, FOUND)


def blocks_of_queries(queries: DataFrame) -> Iterator[list[tuple[int, int, Counter]]]:
    """(number, item_id, terms) of every query with terms, in blocks."""
    block, held = [], set()
    for number, (item, text) in enumerate(queries.toLocalIterator()):
        terms = Counter(terms_of(pa.array([text], pa.string()), NOT_WORDS)[1].to_pylist())
        if block and len(held | terms.keys()) > BLOCK:
            yield block
            block, held = [], set()
        if terms:
            block.append((number, item, terms))
            held |= terms.keys()
    if block:
        yield block


def best_documents(queries: DataFrame, documents: DataFrame, k: int = 10, item_id: str = "item_id", query: str = "text",
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents of every query."""
    in_small_batches()
    documents = documents.select(F.col(doc_id).cast("long").alias("key"), F.col(text).alias("text"))
    queries = queries.select(F.col(item_id).cast("long"), F.col(query))
    found = [search_block(documents, block, k) for block in blocks_of_queries(queries)]
    found = reduce(DataFrame.unionByName, found or [documents.sparkSession.createDataFrame([], FOUND)])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
