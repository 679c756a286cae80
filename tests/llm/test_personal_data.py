"""Personal data, plain and disguised. All names, numbers and addresses are made up."""

import random
import re
import time

import numpy as np

from orderflow.llm import personal_data, span_tagger

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def by_pattern(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for hit in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", hit.group())
            good = [
                True,
                all(int(part or 0) <= 255 for part in hit.group().split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and personal_data.luhn(digits),
                9 <= len(digits) <= 15,
            ]
            if good[kind]:
                found.append((hit.start(), kind, hit.end()))
    return sorted(found)


def test_plain_spans_equal_their_patterns():
    rng = random.Random(1)
    pieces = ["a@b.c", "@", ".", "+", "1", "12", "4111 1111 1111 1111", "10.0.0.1", "256.1.1.1", " ", "-", "(", "é", "x.y", "+49 30 1234567", "00255", "٣"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(20000)]
    for text in texts:
        assert personal_data.plain_spans(text) == by_pattern(text), text


def test_long_runs_cost_no_more_than_their_length():
    start = time.process_time()
    for run in ("x", "1", "1.", "1 ", "+1", "a@", "@a", "+ "):
        personal_data.plain_spans(run * 300_000)
    assert time.process_time() - start < 20


def test_luhn():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_gradient_equals_finite_differences(monkeypatch):
    monkeypatch.setattr(span_tagger, "HIDDEN", 3)
    tagger, rng = span_tagger.Tagger(3), np.random.default_rng(0)
    codes, labels = rng.integers(0, span_tagger.SIGNS, (7, 4)), rng.integers(0, 3, (7, 4))
    _, gradient = tagger.gradient(codes, labels)
    for name, weight in tagger.weights.items():
        at = (2, codes[3, 1]) if name == "embed" else tuple(rng.integers(0, s) for s in weight.shape)
        losses = []
        for move in (0.01, -0.02, 0.01):
            weight[at] += move
            losses.append(tagger.gradient(codes, labels)[0])
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[name][at]) < 1e-3, name


def test_best_labels_equal_all_sequences():
    from itertools import product

    rng = np.random.default_rng(5)
    tagger = span_tagger.Tagger(3)
    tagger.weights["step"] = rng.normal(0, 2, (3, 3)).astype(np.float32)
    tagger.weights["bias"] = np.array([2, 0, 0], np.float32)
    codes = rng.integers(0, span_tagger.SIGNS, (60, 5)).astype(np.uint8)
    scores, step = tagger._read(codes.T), tagger.weights["step"]
    some, labels = tagger.best_labels(codes)
    got = np.zeros((60, 5), int)
    got[some] = labels
    for window in range(60):
        def total(y, w=window):
            return sum(scores[t, y[t], w] for t in range(5)) + sum(step[a, b] for a, b in zip(y, y[1:]))

        assert tuple(got[window]) == max(product(range(3), repeat=5), key=total)


def test_windows_of_a_text_are_reconciled():
    assert span_tagger.reconcile([(0, 1, 5), (3, 1, 9), (20, 2, 30), (9, 2, 12)]) == [(0, 1, 9), (9, 2, 12), (20, 2, 30)]
    assert span_tagger.reconcile([(0, 1, 10), (8, 2, 12), (11, 1, 20)]) == [(0, 1, 10), (11, 1, 20)]
    assert span_tagger.reconcile([]) == []


def people(rng):
    card = "".join(str(rng.randrange(10)) for _ in range(15))
    card += next(d for d in "0123456789" if personal_data.luhn(card + d))
    name = "".join(rng.choice("abdeiklmnorstu") for _ in range(6))
    return [f"{name}.{rng.randrange(99)}@mail.example.com", f"10.{rng.randrange(256)}.0.{rng.randrange(256)}", card, f"+1 (555) 010-{rng.randrange(10000):04}"]


def test_disguised_data_is_found_and_prose_left_alone(spark):
    rng = random.Random(3)

    def prose(n):
        return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(n))

    texts = [f"{prose(30)} {value} {prose(30)}" for _ in range(60) for value in people(rng)]
    tagger = personal_data.train_tagger(texts, [personal_data.plain_spans(t) for t in texts])
    rows, expected = [(0, None), (1, ""), (2, prose(5000)), (3, "at 10 dot 3 (at) noon, v1.2.3, 2024-02-01")], {}
    for k in range(100, 300):
        kind = k % 4
        value, before = personal_data.disguise(kind, people(rng)[kind], rng), prose(rng.randrange(400))
        rows.append((k, f"{before} {value} {prose(40)}"))
        expected[k] = (len(before) + 1, kind, len(before) + 1 + len(value))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: [tuple(s) for s in r.all_spans] for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert len(found) == len(rows) and not any(found[k] for k in range(4))
    assert sum(span in found[k] for k, span in expected.items()) >= 0.9 * len(expected)


def test_tables_without_personal_data(spark):
    docs = spark.createDataFrame([(1, "nothing here", "x"), (1, "nothing here", "x"), (None, None, None)], "doc_id long, text string, all_spans string")
    tagger = personal_data.train_tagger(*personal_data.labelled_sample(docs))
    assert tagger is None
    assert [r.all_spans for r in personal_data.find_personal_data(docs, tagger).collect()] == [[], [], []]
    assert personal_data.find_personal_data(docs.limit(0), tagger).collect() == []


def test_spans_are_counted_by_kind(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(personal_data, "train_tagger", lambda texts, spans: None)  # plain forms need none
    mail, ip, card, phone = "ann@mail.example.com", "10.0.0.7", "4111111111111111", "+1 (555) 010-0199"
    rows = [(1, f"{phone} or {phone}"), (2, f"{ip}, {ip}, {ip} and {mail}"), (3, f"{card}; {ip}"), (4, None), (5, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.personal_data_job(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found} == {
        1: (0, 0, 0, 2), 2: (1, 3, 0, 0), 3: (0, 1, 1, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)
    }
