"""Severity of toxic language by cumulative-link ordinal regression.

A text is the set of its words; each word brings itself and its first three to
six letters as hashed features, so inflected forms share evidence.  One weight
per feature gives a text's score s, and ordered thresholds t1 < t2 < ... share
that score: P(grade <= k) = 1 / (1 + exp(s - tk)).  The result is the expected
grade; a text counts as toxic when grade 1 or more is likelier than grade 0.

Training labels may be grades or plain yes/no.  Yes/no labels are graded by how
many distinct words a toxic text holds that clean texts hardly use: one grade
for each third of the toxic texts.

Odd input: a null text or one without words scores like an empty text, below
every threshold that was learned from clean texts.  Without any labelled row,
or with one grade only, nothing is toxic.  Equal texts get equal answers, an
empty table gives an empty result, and only the named columns are read.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from channelscope.llm.batches import in_small_batches
from channelscope.session import cut_lineage

FEATURES = 1 << 20
STARTS = (3, 4, 5, 6)
#: Distinct words whose scores a worker remembers.
REMEMBERED = 100_000
WORD = re.compile(r"\w+")


def words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_features(word: str) -> list[int]:
    """Hashed ids of a word and of its beginnings."""
    parts = {word + "$", *(word[:n] for n in STARTS if len(word) >= n)}
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % FEATURES for p in parts]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Feature weights and ordered thresholds; no threshold means that only grade 0 exists."""

    weights: dict[int, float]
    thresholds: list[float]
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def _word(self, word: str) -> float:
        score = sum(self.weights.get(i, 0.0) for i in word_features(word))
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        self._known[word] = score
        return score

    def severity(self, text: str | None) -> tuple[float, float]:
        """Expected grade, and the probability of grade 1 or more."""
        if not self.thresholds:
            return 0.0, 0.0
        known = self._known
        # fsum is exact, so equal sets of words score the same in any order
        score = math.fsum([known[w] if w in known else self._word(w) for w in words(text)])
        above = [1 / (1 + math.exp(min(t - score, 500))) for t in self.thresholds]
        return sum(above), above[0]


def fit_ordinal(doc: np.ndarray, column: np.ndarray, features: np.ndarray, grades: np.ndarray,
                shift: float = 0.0, penalty: float = 2e-4, steps: int = 400) -> OrdinalModel:
    """Fit by Adam steps on the mean log loss, with soft thresholding that keeps few weights.

    ``doc`` and ``column`` list one (text, place in ``features``) pair for each
    word that has the feature.  ``shift`` moves all thresholds: the log of how
    much likelier a graded text was to be drawn than one of grade 0.
    """
    n, top = len(grades), int(grades.max(initial=0))
    if not n or top == 0 or grades.min() > 0:
        return OrdinalModel({}, [])
    weights, gaps = np.zeros(len(features)), np.concatenate(([2.0], np.zeros(top - 1)))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, gaps)]
    for step in range(1, steps + 1):
        widths = np.concatenate((gaps[:1], np.exp(gaps[1:])))
        thresholds = np.cumsum(widths)
        score = np.bincount(doc, weights[column], n)
        upper = np.where(grades < top, _sigmoid(thresholds[np.minimum(grades, top - 1)] - score), 1.0)
        lower = np.where(grades > 0, _sigmoid(thresholds[np.maximum(grades - 1, 0)] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(column, (1 - upper - lower)[doc], len(features)) / n
        by_level = np.array([(np.where(grades == k, lower * (1 - lower), 0) - np.where(grades == k - 1, upper * (1 - upper), 0))
                             @ (1 / chance) for k in range(1, top + 1)]) / n
        tail = np.cumsum(by_level[::-1])[::-1] * np.concatenate(([1.0], widths[1:]))
        for value, gradient, (mean, square) in zip((weights, gaps), (slope, tail), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - penalty, 0)
    thresholds = np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:])))) + shift
    return OrdinalModel({int(i): float(w) for i, w in zip(features, weights) if w}, thresholds.tolist())


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        grade: str = "toxic", rows_per_grade: int = 3000, seed: int = 11) -> OrdinalModel:
    """Learn from about ``rows_per_grade`` random labelled texts of each grade.

    The drawn labels are few enough to send to every executor, so ``documents``
    is scanned once and not shuffled.  Features are counted on the executors;
    those that graded and other texts use at clearly different rates (a z score
    of 3.5 or more, in 5 texts or more) are fitted.
    """
    in_small_batches()
    marks = labels.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")).dropna().distinct()
    counts = {r["grade"]: r["n"] for r in marks.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not any(counts) or 0 not in counts:
        return OrdinalModel({}, [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_grade / n))])
    drawn = marks.where(F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 20)) < share[F.col("grade")] * (1 << 20))
    rows = cut_lineage(documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
                       .join(F.broadcast(drawn), "key").select("text", "grade"), "toxicity")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"graded": (batch["grade"] > 0).astype("int32"), "ids": [
                sorted({i for w in words(one) for i in word_features(w)}) for one in batch["text"]]})

    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.expr("int(grade > 0)")).alias("graded")).first()
    rate = (total["graded"] or 0) / max(total["n"], 1)
    if not 0 < rate < 1:
        return OrdinalModel({}, [])
    uses = (rows.mapInPandas(features, "graded int, ids array<int>").select("graded", F.explode("ids").alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("graded").alias("graded")))
    z = F.abs(F.col("graded") - rate * F.col("n")) / F.sqrt(F.col("n") * rate * (1 - rate))
    kept = uses.where((F.col("n") >= 5) & (z >= 3.5)).orderBy("id").toPandas()
    place = {int(i): at for at, i in enumerate(kept["id"])}
    telling = set(kept["id"][kept["graded"] >= 0.95 * kept["n"]].tolist())

    def columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [[word_features(w) for w in sorted(words(one))] for one in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "marked": [sum(not telling.isdisjoint(w) for w in x) for x in each],
                                "columns": [[place[i] for w in x for i in w if i in place] for x in each]})

    got = rows.mapInPandas(columns, "grade int, marked int, columns array<int>").toPandas()
    grades = got["grade"].to_numpy(np.int64)
    if set(counts) <= {0, 1}:
        cuts = np.quantile(got["marked"][grades > 0], [1 / 3, 2 / 3])
        grades = np.where(grades > 0, 1 + np.searchsorted(cuts, got["marked"], side="left"), 0)
    doc = np.repeat(np.arange(len(got)), got["columns"].map(len))
    graded = [n for k, n in counts.items() if k > 0]
    odds = sum(min(n, rows_per_grade) for n in graded) / sum(graded) / min(1.0, rows_per_grade / counts[0])
    return fit_ordinal(doc, np.concatenate(got["columns"].to_list()).astype(np.int64), kept["id"].to_numpy(), grades, math.log(odds))


def severity_of(text: Column, model: OrdinalModel) -> Column:
    """A struct of ``severity`` (the expected grade) and ``toxic`` for a text column."""
    in_small_batches()
    @F.pandas_udf("severity double, toxic boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [model.severity(one) for one in texts]
        return pd.DataFrame({"severity": [f[0] for f in found], "toxic": [f[1] >= 0.5 for f in found]})

    return score.asNondeterministic()(text)  # so that a filter on the result doesn't run it again
