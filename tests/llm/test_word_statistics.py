"""Lexical search, source divergence and token counts against plain versions of their rules.  All texts are made up."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from channelscope.llm import lexical_search, source_divergence, token_counts

DOCS = "doc_id long, text string, lang string, source string, term string, count int"


def words(seed: int, n: int, most: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{int(most * draw.random() ** 3)}é" if draw.random() < .1 else "abcdefghij"[int(10 * draw.random() ** 2)] * draw.randint(1, 9)
                    for _ in range(n))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


ODD_TEXTS = [None, "", " \t\n", "a", "A a. a!", "Éa ÉA\x00éa", "x" * 5000, words(1, 30_000), "a", "İ K ſ"]


def plain_search(items, rows, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(key, Counter(term.findall(lower(text)))) for key, text in rows]
    docs = [(key, terms, sum(terms.values())) for key, terms in docs if terms]
    N, L = len(docs), sum(n for *_, n in docs)
    df = Counter(t for _, terms, _ in docs for t in terms)
    for item, text in items:
        scores = []
        for key, terms, n in docs:
            m = 100 - 75 + 75 * n * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in term.findall(lower(text)) if t in terms)
            if score > 0 and key is not None:
                scores.append((-score, key))
        yield from ((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("terms_at_once, bucket", [(1 << 14, 1024), (60, 16)])
def test_search_equals_scoring_every_pair(spark, monkeypatch, terms_at_once, bucket):
    monkeypatch.setattr(lexical_search, "BLOCK", terms_at_once)
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    texts = ODD_TEXTS + [words(s, 5 + s % 60) for s in range(400)] + [words(7, 12)] * 15
    rows = list(enumerate(texts)) + [(30, texts[30]), (None, texts[31])]
    items = [(1, words(7, 12)), (2, None), (3, "zzz unknown"), (4, "a"), (5, words(8, 40) + " " + words(8, 40)), (None, "w3é"), (4, "a"), (6, words(31, 9))]
    docs = spark.createDataFrame([(key, text, None, None, "x", 1) for key, text in rows], DOCS).repartition(5)
    got = lexical_search.best_documents(spark.createDataFrame(items, "item_id long, text string"), docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_search(items, rows, 10), key=str)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", None, None, "x", 1)], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(items.limit(0), docs).isEmpty()
    assert lexical_search.best_documents(items, docs.limit(0)).isEmpty()


def plain_divergences(rows, least, most):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        found = Counter(term.findall(lower(text)))
        counts[lang or "", source or ""] += found
        docs[lang or ""].update(found.keys())
        langs[lang or ""].add(source or "")
    for lang, sources in langs.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= least)

        def shares(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources - {s})
            terms = sorted((every[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > every[t])
            for part, found in (("pair", pairs), ("term", terms[:most])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("shard, block, merged", [(4096, 256, 1 << 19), (7, 2, 1)])
def test_divergences_equal_their_definition(spark, monkeypatch, shard, block, merged):
    for name, value in (("SHARD", shard), ("BLOCK", block), ("MERGED", merged)):
        monkeypatch.setattr(source_divergence, name, value)
    rows = [(i, words(i, 3 + i % 40, 100), ("en", "de", None)[i % 3], (None, "a", "b", "c", "Zé")[i % 5], "x", 1) for i in range(300)]
    rows += [(900 + i, text, "en", "odd", "x", 1) for i, text in enumerate(ODD_TEXTS)] + [rows[5]] * 3
    rows += [(950, "only here", "fr", "a", "x", 1), (951, None, "fr", "b", "x", 1), (952, "", "it", "a", "x", 1)]
    got = source_divergence.divergences(spark.createDataFrame(rows, DOCS).repartition(4), least_documents=10, most_terms=8).collect()
    assert sorted(map(tuple, got)) == sorted(plain_divergences(rows, 10, 8))
    assert source_divergence.divergences(spark.createDataFrame([], DOCS)).isEmpty()


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, monkeypatch, vocabulary_path):
    monkeypatch.setattr(token_counts, "STRETCH", 50)
    draw = random.Random(5)
    signs = ["a", "the", "'s", "'ll", "'", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "1", "½", "²", "é", "漢字", "ß", "!", "--", "\U0001f600", "́",
             "<|endoftext|>", "<|end", "՘", "\x00", "ا", "ก็"]
    texts = ODD_TEXTS + ["".join(draw.choices(signs, k=draw.randint(1, 90))) for _ in range(600)] + ["it's  <|endoftext|><|endoftext|> x"] * 3
    docs = spark.createDataFrame([(i, text, None, None, "x", 1) for i, text in enumerate(texts)], DOCS)
    got = dict(docs.select("doc_id", token_counts.token_count(docs, vocabulary_path)).collect())
    library = Tokenizer.from_file(vocabulary_path)
    assert got == {i: len(library.encode(text or "", add_special_tokens=False)) for i, text in enumerate(texts)}
    assert docs.limit(0).select(token_counts.token_count(docs.limit(0), vocabulary_path)).isEmpty()


def test_pre_tokens_split_as_the_library_does_for_every_known_character(vocabulary_path):
    split = Tokenizer.from_file(vocabulary_path).pre_tokenizer.pre_tokenize_str
    known = [c for c in map(chr, range(0x110000)) if token_counts.category(c) not in ("Cn", "Cs")]
    for start in range(0, len(known), 5000):
        text = "".join(f"a{c}1 {c}" for c in known[start:start + 5000])
        assert [text[a:b] for _, (a, b) in split(text)] == [p for found in token_counts.pre_tokens(text) for p in found]
