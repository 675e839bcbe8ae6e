"""Count the tokens of whole texts for a byte-level BPE vocabulary, without encoding each text.

A byte-level encoder first cuts a text into pre-tokens (a word with its space, a
run of digits, punctuation or white space) and encodes each on its own, so a
text's token count is the sum of its pre-tokens' counts.  Those are looked up in
two tiers.  The lengths of frequent pre-tokens are measured once and broadcast;
any other pre-token is encoded where it occurs and remembered by its worker.  No
pre-token leaves its task.

The frequent pre-tokens come from a sample of at most ``SAMPLE`` texts.  It only
decides what is looked up instead of encoded; counts never depend on it.

Special strings of the vocabulary that occur inside a text count as one token,
as the tokenizer library counts them by default.  Characters that are newer than
this Python's character tables may belong to another kind of pre-token than the
library thinks, so the library encodes texts with such characters itself.

Odd input: a null or empty text has no tokens.  Repeated rows are counted each,
an empty table gives an empty result, and only the named column is read.  A text
is cut into stretches between words, so its length does not matter.
"""

from __future__ import annotations

import json
import pickle
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

from channelscope.llm.batches import in_small_batches

#: Most texts of the sample, the share of rows tried for it, and the most code points of a sampled text.
SAMPLE, TRIED, SAMPLED_CHARS = 2000, 0.1, 8192
#: Pre-tokens in the broadcast table, those that a worker remembers besides, and the longest remembered.
FREQUENT, REMEMBERED, LONGEST = 1 << 16, 1 << 17, 64
#: Code points of a stretch that is cut into pre-tokens at once.
STRETCH = 1 << 20
#: The pre-tokens of the byte-level scheme: contractions, words, numbers, other signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BETWEEN_WORDS = regex.compile(r"(?<=\S)(?=\s)")


class NewCharacter(ValueError):
    """A pre-token holds a character that this Python's tables do not know."""


class Lengths(dict):
    """Token counts of pre-tokens: frequent ones are stored, others encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer = tokenizer
        self.remembered = lru_cache(maxsize=REMEMBERED)(self.encoded)

    def encoded(self, pre_token: str) -> int:
        if any(category(c) == "Cn" for c in pre_token):
            raise NewCharacter(pre_token)
        return len(self.tokenizer.encode(pre_token, add_special_tokens=False))

    def __missing__(self, pre_token: str) -> int:
        return self.remembered(pre_token) if len(pre_token) <= LONGEST else self.encoded(pre_token)


class TokenCounter:
    """Counts the tokens of texts with the vocabulary of a tokenizer file."""

    def __init__(self, vocabulary: str, frequent: dict[str, int] | None = None):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        rules = json.loads(vocabulary)
        cut = rules["pre_tokenizer"] or {}
        if (rules["normalizer"], cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) != (None, "ByteLevel", False, True):
            raise ValueError("the vocabulary must be a byte-level one that leaves texts as they are")
        added = rules["added_tokens"]
        if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError("added tokens must match wherever their string occurs")
        longest_first = sorted((regex.escape(token["content"]) for token in added), key=len, reverse=True)
        self.added = regex.compile("|".join(longest_first) or "(?!)")
        self.lengths = Lengths(self.tokenizer, frequent or {})

    def count(self, text: str) -> int:
        try:
            own = self.added.split(text)
            return len(own) - 1 + sum(sum(map(self.lengths.__getitem__, found)) for part in own for found in pre_tokens(part))
        except NewCharacter:
            return len(self.tokenizer.encode(text, add_special_tokens=False))


def pre_tokens(text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text, stretch by stretch."""
    start = 0
    while start < len(text):
        cut = BETWEEN_WORDS.search(text, start + STRETCH) if start + STRETCH < len(text) else None
        end = cut.start() if cut else len(text)
        yield PRE_TOKEN.findall(text[start:end])
        start = end


def frequent_lengths(texts: DataFrame, vocabulary: str) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a sample of the column ``text``."""
    sample = texts.sample(TRIED, seed=1).where(F.length("text") <= SAMPLED_CHARS).limit(SAMPLE).collect()
    counter, seen = TokenCounter(vocabulary), Counter()
    for row in sample:
        for found in pre_tokens(row["text"]):
            seen.update(found)
    known = {}
    for pre_token, _ in seen.most_common(FREQUENT):
        try:
            known[pre_token] = counter.lengths[pre_token]
        except NewCharacter:
            continue
    return known


@lru_cache(maxsize=1)
def _loaded(vocabulary: str, frequent: bytes) -> TokenCounter:
    return TokenCounter(vocabulary, pickle.loads(frequent))


def token_count(documents: DataFrame, vocabulary_path: str, text: str = "text") -> Column:
    """The number of tokens of the column ``text`` of ``documents``."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    in_small_batches()
    frequent = frequent_lengths(documents.select(F.col(text).alias("text")), vocabulary)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, pickle.dumps(frequent)))

    @F.pandas_udf("long")
    def counts(column: pd.Series) -> pd.Series:
        counter = _loaded(*shared.value)
        return pd.Series([counter.count(one) if one else 0 for one in column], dtype="int64")

    return counts(F.col(text))
