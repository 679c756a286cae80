"""All stages of the corpus pipeline on small tables with odd rows. Texts and secrets are made up."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from orderflow.llm import packing

NAMES = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string, keep string, secret_spans string, perplexity string"
KEY = "password = hunter2hunter2"


def prose(rng, n=120):
    names = [f"{a}{b}{c}" for a in ("ri", "sto", "ma") for b in ("ver", "ne", "lu") for c in ("s", "ta", "")]
    return " ".join(rng.choice(names) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [prose(rng) for _ in range(100)]
    rows = [(k, t, "en", "ab"[k % 2]) for k, t in enumerate(texts)]
    words = texts[3].split()
    rows += [
        (200, " ".join([*words[:60], "other", *words[61:]]), "en", "a"),  # near copy of 3
        (5, prose(rng), "en", "a"),  # shares an id with another text
        (6, texts[3], "en", "b"),  # a copy of 3 that shares an id with a clean text
        (7, texts[7], "en", "b"),  # repeats 7
        (None, prose(rng), None, None),
        (None, texts[9], "en", "a"),
        (201, f"{prose(rng)} {KEY} {prose(rng)}", "en", "a"),
        (300, "$$ ## @@ " * 40, "en", "a"),
        (301, None, "en", "a"),
        (302, "", None, "b"),
    ]
    clash = ("own size", "own copies", "own keep", "own spans", "own perplexity")
    return [(*r, len(r[1] or ""), *clash) for r in rows]


def test_every_stage_keeps_what_it_should(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, NAMES).repartition(3)
    spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.dtypes == spark.createDataFrame([], NAMES).dtypes
        kept[name] = [tuple(r) for r in docs.collect()]
        assert {r[5:] for r in kept[name]} == {rows[0][5:]}

    good = [r for r in rows if r[0] not in (300, 301, 302)]
    assert Counter(kept["quality"]) == Counter(good)
    gone = Counter([r for r in good if r[0] == 200 or r[:2] in ((6, rows[3][1]), (None, rows[9][1]))] + [rows[7]])
    assert Counter(kept["near_duplicates"]) == Counter(good) - gone
    assert not any("hunter2" in r[1] for r in kept["secrets"])
    assert {r[0]: r[1] for r in kept["secrets"] if r[0] != 201 and r[0]} == {r[0]: r[1] for r in kept["near_duplicates"] if r[0] != 201 and r[0]}
    assert all(r[4] == len(r[1]) for r in kept["secrets"])
    assert set(kept["mixing"]) <= set(kept["secrets"]) and max(Counter(kept["mixing"]).values()) <= 2

    pieces = defaultdict(int)
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect():
        pieces[r.doc_id] += r.length
    tokenize = packing.word_tokenizer(packing.default_tokenizer())
    expected = defaultdict(int)
    for r in kept["mixing"]:
        expected[r[0]] += len(tokenize([r[1]])[0]) + 1
    assert pieces == expected


def test_the_pipeline_takes_empty_tables(spark, tmp_path, rows):
    spark.createDataFrame([], NAMES).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
