"""Each stage of the corpus pipeline, and the whole of it, on small tables.  All texts are made up."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from channelscope.llm import pieces
from channelscope.llm.jobs import piece_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found int, document string, key int, shard int, row string, `order` int"


def prose(seed: int, words: int, alphabet: str) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(3, 7))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 0, 1, "x", 2, 3, "y", 4) for i, text, lang, source in rows], DOCS)


def test_near_duplicates_keep_texts_that_share_an_id(spark):
    one, other = prose(1, 60, "abcdef"), prose(2, 60, "abcdef")
    rows = [(1, one, "aa", "s"), (2, one, "aa", "s"), (2, other, "aa", "s"), (None, one, "aa", "s"), (None, other + " new", "aa", "s"),
            (3, None, "aa", "s"), (3, None, "aa", "s"), (4, "", "aa", "s")]
    docs = table(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert texts.count(one) == 1 and sum(t in (other, other + " new") for t in texts) == 1
    assert sorted(t or "" for t in texts if not t) == ["", "", ""]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").isEmpty()


def test_the_whole_pipeline(spark):
    bad = [f"nasty{c}" for c in "abcd"]
    rows = [(i, prose(i, 50, "abcdefgh"), "aa", f"s{i % 3}") for i in range(240)]
    rows += [(300 + i, prose(i, 40, "abcdefgh") + " " + " ".join(bad * 3), "aa", "s0") for i in range(60)]
    rows += [(400 + i, rows[i][1], None, "s1") for i in range(50)] + [(500, None, "aa", None), (501, "12 34", "aa", "s0")]
    folder = tempfile.mkdtemp(prefix="channelscope-corpus-")
    docs = table(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.col("doc_id").between(300, 399).cast("int").alias("toxic")).write.parquet(
        f"{folder}/labels.parquet")
    stage = docs
    for name, step in corpus_pipeline.STAGES[:-1]:
        stage = step(spark, stage, folder).cache()
        assert stage.columns == docs.columns, name
    encoded = corpus_pipeline.run(spark, folder)
    found = [r["text"] for r in encoded.select(pieces.text_of("ids", piece_model()).alias("text")).collect()]
    clean = {text for i, text, *_ in rows[:240]}
    assert set(found) <= clean and len(set(found)) > 150
    assert max(map(found.count, set(found))) <= 2


@pytest.mark.parametrize("step", [step for _, step in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, step):
    folder = tempfile.mkdtemp(prefix="channelscope-corpus-")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert step(spark, table(spark, []), folder).isEmpty()
