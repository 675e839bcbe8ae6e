"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is the
element-wise product of its three letter vectors, each first rotated by its
place in the trigram, so that "the" and "het" differ.  The sum of a text's
trigram vectors is its profile; the sum of the unit profiles of a language's
texts is the language's prototype.  A text gets the language whose prototype
has the largest cosine with its profile.

Odd input: a text that is null or holds no letter has no profile, is labelled
``und`` and scores 0.  Equal texts get equal answers, an empty table gives an
empty result, and only the named columns are read, so further columns of the
input may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from channelscope.llm.batches import in_small_batches

UNDETERMINED = "und"
DIMENSIONS = 512
SEED = 20240917
#: Letters share this many random vectors, by code point; 0 stands for everything between words.
SLOTS = 4096
#: Trigrams turned into vectors at once, which bounds the memory a very long text takes.
BLOCK = 4096
#: Scores are counted in this many steps from 0 to 1.
SCORE_STEPS = 10_000


@lru_cache(maxsize=1)
def _slots() -> np.ndarray:
    """The slot of every code point: 0 unless it is a letter."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letter, 1 + points % (SLOTS - 1), 0).astype(np.int64)


@lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter vectors as they stand at the first, second and third place of a trigram."""
    rng = np.random.default_rng(SEED)
    last = rng.choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
    return np.roll(last, 2, axis=1), np.roll(last, 1, axis=1), last


def profile(text: str | None) -> np.ndarray | None:
    """The unit profile of a text, or None when it holds no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.concatenate(([0], _slots()[points], [0]))
    letters = letters[np.concatenate(([True], (letters[1:] > 0) | (letters[:-1] > 0)))]
    if len(letters) < 3:
        return None
    codes = (letters[:-2] * SLOTS + letters[1:-1]) * SLOTS + letters[2:]
    codes, counts = np.unique(codes, return_counts=True)
    first, second, third = _letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(codes), BLOCK):
        part = codes[at:at + BLOCK]
        bound = first[part // SLOTS**2] * second[part // SLOTS % SLOTS] * third[part % SLOTS]
        total += counts[at:at + BLOCK].astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else None


@dataclass(frozen=True)
class LanguageModel:
    """Unit prototypes, one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        own = profile(text)
        if own is None or not self.languages:
            return UNDETERMINED, 0.0
        cosines = self.prototypes @ own
        best = int(cosines.argmax())
        return self.languages[best], float(min(1.0, max(0.0, cosines[best])))


def _with_language(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    return labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")


def _drawn(rows: DataFrame, texts_per_language: int, seed: int) -> DataFrame:
    """About ``texts_per_language`` random texts of each language with their ``copies``.

    Different texts are drawn, so a language whose rows repeat a few texts is not missed.
    """
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return rows.withColumn("copies", F.lit(1))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / max(n, 1)))])
    return (rows.where(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
            .groupBy("text", "lang").agg(F.count(F.lit(1)).alias("copies")))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        texts_per_language: int | None = None, seed: int = SEED) -> LanguageModel:
    """Learn a prototype per language from all its texts, or from about ``texts_per_language`` random ones.

    Rows without a language are left out.  The sums are formed on the
    executors; the model holds ``DIMENSIONS`` numbers per language.
    """
    in_small_batches()
    rows = _with_language(labelled, text, lang)
    texts = rows.withColumn("copies", F.lit(1)) if texts_per_language is None else _drawn(rows, texts_per_language, seed)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for one, language, copies in zip(batch["text"], batch["lang"], batch["copies"]):
                if (own := profile(one)) is not None:
                    totals[language] = totals.get(language, 0) + copies * own.astype(np.float64)
        for language, total in totals.items():
            yield pd.DataFrame({"lang": language, "place": np.arange(DIMENSIONS), "value": total})

    cells = (texts.mapInPandas(sums, "lang string, place int, value double")
             .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    languages = tuple(sorted({c["lang"] for c in cells}))
    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for cell in cells:
        prototypes[languages.index(cell["lang"]), cell["place"]] = cell["value"]
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    return LanguageModel(languages, prototypes)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (the cosine, from 0 to 1) for a text column."""
    in_small_batches()
    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(one) for one in texts], columns=["lang_pred", "score"])

    return label.asNondeterministic()(text)  # so that a filter on the result doesn't run it again


def _length_class(text: Column) -> Column:
    """Short texts have lower cosines, so texts are compared with others of about their length."""
    return F.least(F.lit(10), F.floor(F.log2(F.length(text) + 1))).cast("int")


def low_scores(labelled: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> dict[tuple[str, int], list[float]]:
    """By language and length class, the scores that all but one in a thousand and all but one in twenty texts reach.

    Every different text that is found to be in its labelled language counts once.  Scores
    are counted in steps of 1 / ``SCORE_STEPS``, so a group's counts stay small however many texts it has.
    """
    scores = (_with_language(labelled, text, lang)
              .select("lang", _length_class(F.col("text")).alias("size"), F.xxhash64("text").alias("name"), language_of(F.col("text"), model).alias("found"))
              .where("lang = found.lang_pred")
              .select("lang", "size", "name", F.floor(F.col("found.score") * SCORE_STEPS).alias("step")).distinct()
              .groupBy("lang", "size", "step").agg(F.count(F.lit(1)).alias("texts")))
    low = scores.groupBy("lang", "size").agg(F.percentile("step", F.array(F.lit(0.001), F.lit(0.05)), F.col("texts")).alias("low"))
    return {(r["lang"], r["size"]): [step / SCORE_STEPS for step in r["low"]] for r in low.collect()}


def is_in_its_language(text: Column, found: Column, labelled: DataFrame, model: LanguageModel, text_name: str = "text",
                       lang: str = "lang") -> Column:
    """Whether the score of ``found`` (from ``language_of``) is one that texts of that language have.

    It is not if it lies clearly below the scores of labelled texts of the same
    language and about the same length: below three fifths of what all but one
    in a thousand reach, or, as some labels may be wrong, a fifth of what 95% reach.  Only the latter counts
    for texts under some 128 letters, where the lowest scores are a matter of chance.
    """
    least = {f"{size} {language}": max(0.6 * rarest * (size >= 7), 0.2 * rare)
             for (language, size), (rarest, rare) in low_scores(labelled, model, text_name, lang).items()}
    if not least:
        return found["lang_pred"] != UNDETERMINED
    floors = F.create_map(*[F.lit(x) for item in least.items() for x in item])
    floor = F.coalesce(F.try_element_at(floors, F.concat_ws(" ", _length_class(text), found["lang_pred"])), F.lit(0.0))
    return (found["lang_pred"] != UNDETERMINED) & (found["score"] >= floor)
