"""Ids must be those of the model's own encoder, wherever a text is cut."""

import os
import random

import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from channelscope.llm import pieces
from channelscope.llm.batches import in_small_batches

# texts made up for the test
TEXTS = ["", " ", "plain words here", "  two  spaces   and\nlines\t\x00", "été ﬁ 漢字 \U0001f600!", "x" * 300,
         "aaaaabbbbbthethethequickquick" * 12, "https://example.com/a?b=1" * 9, "   " * 40, "ab " * 90,
         "".join(random.Random(3).choices("etaoin shrdlu", k=700)), "".join(random.Random(4).choices("abcde", k=500))]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("part", [17, 64, 10_000])
def test_ids_equal_those_of_the_whole_text(spark, model_path, part):
    own = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(99, None, 1), (99, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = pieces.encode(table, model_path, part=part).cache()
    got = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert encoded.count() == len(rows) and got[99] == []
    assert {i: got[i] for i in range(len(TEXTS))} == dict(enumerate(own.encode(TEXTS)))
    back = {r["doc_id"]: r["text"] for r in encoded.select("doc_id", pieces.text_of("ids", model_path).alias("text")).collect()}
    assert back == dict(enumerate(TEXTS)) | {99: ""}


def test_empty_table(spark, model_path):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode(table, model_path).count() == 0


def test_workers_get_a_few_megabytes_of_text_at_once(spark):
    in_small_batches()
    texts = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("x"), 500_000).alias("text"))
    sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"size": [int(b["text"].str.len().sum())]}) for b in batches), "size long")
    assert sizes.agg(F.max("size")).first()[0] <= 3_000_000
