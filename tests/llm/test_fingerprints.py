"""Fingerprints of edited texts and neighbours against plain loops. All texts are made up."""

import hashlib
import random

import pyarrow as pa
import pytest

from orderflow.llm import spots

SCHEMA = "doc_id long, text string"


def sets(texts):
    return [set(s.tolist()) for s in spots.signature_sets(pa.array(texts, pa.large_string()))]


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def prose(rng, n):
    return " ".join(rng.choice(["the", "a", "of", "und", *(f"w{rng.randrange(300)}é" for _ in range(6))]) for _ in range(n))


@pytest.mark.parametrize("size", [0, 1, 2, 60])
def test_edits_and_neighbours_equal_a_plain_loop(spark, tmp_path, size):
    rng = random.Random(size)
    texts = ["hello world", "", None, " ", "é", "...", *(prose(rng, rng.randrange(1, 60)) for _ in range(60))][:size]
    rows = [(7 * k, t) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in spots.fingerprint_edits_job(spark, str(tmp_path)).collect()}
    assert found.keys() == {k for k, _ in rows}
    for k, (doc_id, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, changed, other = sets([text, edited, after])
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.near_edited, row.near_next) == pytest.approx((jaccard(own, changed), jaccard(own, other)))


def test_similar_sets_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        base = prose(rng, rng.randrange(5, 120)).split()
        texts.append(" ".join(base))
        for _ in range(3):  # copies with ever more changes
            base[rng.randrange(len(base))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(base))
    texts += ["", None, "...", "one"]
    found, group = sets([t or "" for t in texts]), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if found[a] and found[b] and jaccard(found[a], found[b]) >= 0.75:
                group = [group[b] if g == group[a] else g for g in group]
    expected = {k: min(i for i, g in enumerate(group) if g == group[k]) for k in range(len(texts))}
    assert len(set(expected.values())) < len(texts) - 20
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    assert {r.doc_id: r.component_id for r in spots.similar_by_spots(docs).collect()} == expected
