"""Page and vector operators against brute force. All pages and addresses are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import topk, url_filter, warc
from orderflow.sources.scratch import Scratch

PAGES = [
    (1, "http://A.example.net/en/x?q", "<p>é</p>"),
    (2, "https://example.net/de", "<p>same</p>" * 50),
    (3, "ftp://www.example.com/de/1#x", "<p>same</p>" * 50),
    (4, None, None),
    (5, "no scheme", ""),
    (6, "http://example.net", "line\r\n\r\nbreaks"),
    (7, "http://shop.org/fr/\n", "<p>same</p>" * 50),
    (None, "http://notexample.com/de/", "x"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def test_archives_give_back_what_was_written(spark, pages):
    path = Scratch(spark, "test-archives").folder("archives")
    warc.write_archives(pages.repartition(2), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(PAGES)
    firsts = {3: 2, 7: 2, 5: 4}
    for page_id, url, html in PAGES:
        row, payload = found[page_id], (html or "").encode()
        assert (row.refers_to, row.payload_bytes, row.payload_digest) == (firsts.get(page_id), len(payload), warc.digest(payload))
        assert row.record_type == ("revisit" if page_id in firsts else "response")
        assert row.payload is None if page_id in firsts else bytes(row.payload) == payload
        assert row.url == (url.replace("\n", "%0A") if url else None)


def test_damaged_records_are_refused():
    record = warc.write_record(1, "http://a/", b"payload", None)
    assert warc.read_record(record)[3] == b"payload"
    for broken in (record[:-1], record.replace(b"payload\r", b"paylord\r")):
        with pytest.raises(ValueError):
            warc.read_record(broken)


def test_longest_rule_decides(pages):
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == {
        1: ("a.example.net", "example.net/en/", "allow"),
        2: ("example.net", "net/", "block"),
        3: ("www.example.com", "example.com/de/", "block"),
        4: ("", None, "allow"),
        5: ("", None, "allow"),
        6: ("example.net", None, "allow"),
        7: ("shop.org", "org/fr/", "allow"),
        None: ("notexample.com", None, "allow"),
    }


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(4000).selectExpr("concat('k', id) key", "id")
    levels = url_filter.build_cascade(keys.where("id < 300").select("key"), keys.where("id >= 300").select("key"), 1000)
    hashes = [keys.select("id", url_filter.level_hash(k, "key").alias("h")).orderBy("id").toPandas().h.to_numpy() for k in range(len(levels))]
    assert len(levels) > 1 and url_filter.is_member(levels, hashes).tolist() == [k < 300 for k in range(4000)]


def test_top_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)).round(1)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, []), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = [tuple(r) for r in topk.top_vectors(table, F.col("vec_id") % 50 == 0).collect()]
    whole = np.floor(256 * vectors.astype(np.float32).astype(float))
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:5]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert sorted(found) == expected
    assert topk.top_vectors(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
