"""Jobs over small stored tables against plain versions of their rules.  All texts are made up."""

import random
import tempfile
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from channelscope.llm import jobs


def prose(seed: int, words: int, alphabet: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(3, 7))) for _ in range(words))


def stored(spark, **tables) -> str:
    folder = tempfile.mkdtemp(prefix="channelscope-jobs-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_languages_are_learned_without_held_out_labels(spark):
    kinds = {"aa": "abcdef", "bb": "ghijkl"}
    texts = [(i, prose(i, 25, kinds[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 80)] + [(900, None, "aa"), (901, "12 !", "bb"), (0, prose(0, 25, "abcdef"), "aa")]
    held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, *_ in texts}
    found = []
    for wrong in (False, True):  # labels of held-out texts must make no difference
        rows = [(i, text, "zz" if wrong and held_out[i] else lang) for i, text, lang in texts]
        folder = stored(spark, documents=(rows, "doc_id long, text string, lang string"))
        found.append(sorted(map(tuple, jobs.languages_of_documents(spark, folder).select("doc_id", "held_out", "lang_pred", "score").collect())))
    assert found[0] == found[1] and len(found[0]) == len(texts)
    want = {i: lang if i < 900 else "und" for i, _, lang in texts}
    assert all(held == held_out[i] and lang == want[i] and 0 <= score <= 1 for i, held, lang, score in found[0])


def filled(sizes: dict, weights: dict) -> dict:
    """Targets by filling one limit after the other."""
    full, left = {}, dict(sizes)
    while left:
        rate = (1.5 * sum(sizes.values()) - sum(full.values())) / sum(weights[s] for s in left)
        over = [s for s in left if rate * weights[s] > 2 * sizes[s]]
        if not over:
            return full | {s: rate * weights[s] for s in left}
        full |= {s: 2.0 * left.pop(s) for s in over}
    return full


def test_mixes_keep_to_their_targets(spark):
    names = ["Z", "a", "b", "é", "\U0001F600", None]
    for seed in range(2):
        draw = random.Random(seed)
        share = [draw.random() ** 3 + 0.01 for _ in names]
        rows = [(i, draw.choice(["", "x\x0by ", "  z z "]) + prose(i, draw.randint(1, 40)), draw.choices(names, share)[0]) for i in range(400)]
        rows += [(7, None, "a"), rows[3], rows[3]]
        count = lambda text: len([w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w])
        sizes = defaultdict(int)
        for _, text, source in rows:
            sizes[source] += count(text)
        want = filled(dict(sizes), {s: (3, 1, 2)[i % 3] for i, s in enumerate(s for s in names if s in sizes)})
        source, text = {i: s for i, t, s in rows if t is not None}, {i: t for i, t, _ in rows if t is not None}
        got = jobs.mixed_documents(spark, stored(spark, documents=(rows, "doc_id long, text string, source string"))).collect()
        taken = defaultdict(int)
        for r in got:
            own = "a" if r["doc_id"] == 7 and r["size"] == 0 else source[r["doc_id"]]
            assert r["size"] in (count(text[r["doc_id"]]), 0) and 0 <= r["taken"] <= 2 * r["size"]
            assert r["source_size"] == sizes[own] and abs(r["target"] - want[own]) < 1e-6 * max(want[own], 1)
            taken[own] += r["taken"]
        assert len(got) == len(rows) and all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_toxic_texts_without_labels_are_found(spark):
    bad = ["nastya", "nastyb", "nastyc"]
    toxic = {i: i % 5 == 0 for i in range(500)}
    rows = [(i, prose(i, 40) + (" " + " ".join(bad * 2) if toxic[i] else "")) for i in toxic] + [(900, None), (901, ""), (0, prose(0, 40) + " nastya nastyb nastyc")]
    labels = [(i, int(toxic[i]), 1) for i in range(400)] + [(None, 1, 1), (5000, None, 1)]
    folder = stored(spark, documents=(rows, "doc_id long, text string"), labels=(labels, "doc_id long, toxic int, quality int"))
    got = jobs.toxic_documents(spark, folder).collect()
    assert len(got) == len(rows)
    new = [r for r in got if 400 <= r["doc_id"] < 500]
    assert all(r["toxic"] == toxic[r["doc_id"]] for r in new) and not any(r["toxic"] for r in got if r["doc_id"] >= 900)
    assert jobs.toxic_documents(spark, stored(spark, documents=([], "doc_id long, text string"), labels=(labels, "doc_id long, toxic int, quality int"))).isEmpty()
