"""Ranked search and the filter audit against their SQL. All texts are made up."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm import filter_audit, ranked_search, reference_sql

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars string"


@pytest.fixture(scope="module")
def tables():
    """Documents with frequent and rare words, copies, odd characters, nulls and a very long text."""
    rng = random.Random(2)

    def text(n):
        return " ".join(rng.choice("aàbcdefgh") + str(int(rng.expovariate(0.02))) for _ in range(n))

    texts = [text(rng.randrange(1, 400)) for _ in range(700)]
    texts[5:9] = [None, "", " \t\n\x0b", "$$ ... ||"]
    texts[9:12] = ["x,Y_z\x7fÀ-É 12", "SHOUT OUT LOUD", "x,Y_z\x7fÀ-É 12"]
    texts[20] = text(30000)
    texts[30:40] = [texts[29]] * 10
    docs = [(k * 3, t, [None, "", "en", "de"][k % 4], "s", "clash") for k, t in enumerate(texts)]
    queries = [(k, text(40)) for k in range(30)] + [(30, None), (31, ""), (32, "nowhere"), (33, "Y z À 12 12"), (None, "b1 c2"), (3, "e5")]
    labels = [(k * 3, rng.randrange(2), rng.choice([0, 1, None])) for k in range(0, 700, 2)]
    return docs, queries, labels


def expected(sql, columns, tables):
    docs, queries, labels = tables
    db = duckdb.connect()
    for name, rows, names in (
        ("documents", docs, ["doc_id", "text", "lang", "source", "n_chars"]),
        ("benchmark", queries, ["item_id", "text"]),
        ("labels", labels, ["doc_id", "quality", "toxic"]),
    ):
        db.register(name, pa.table(dict(zip(names, map(list, zip(*rows))))))
    return sorted(db.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall(), key=str)


def test_ranking_equals_its_sql_in_shards_of_any_size(spark, tables, monkeypatch):
    docs = spark.createDataFrame(tables[0], DOCUMENTS).repartition(3)
    queries = spark.createDataFrame(tables[1], "item_id long, text string")
    found = ranked_search.rank_documents(docs, queries)
    want = expected(reference_sql.RANKED_SEARCH, found.columns, tables)
    assert len(want) > 300 and sorted(map(tuple, found.collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", 200)
    assert sorted(map(tuple, ranked_search.rank_documents(docs, queries).collect()), key=str) == want


def test_ranking_takes_empty_tables(spark, tables):
    docs, queries = spark.createDataFrame(tables[0], DOCUMENTS), spark.createDataFrame(tables[1], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), queries).collect() == []
    assert ranked_search.rank_documents(docs, queries.limit(0)).collect() == []
    assert ranked_search.rank_documents(docs.where("doc_id IN (15, 18)"), queries).collect() == []


def test_bounds_spare_blocks_that_cannot_win():
    """With one short document full of a rare word, hardly any block of a frequent word is unpacked."""
    texts = ["rare common"] * 10 + ["common filler " * (2 + k % 7) for k in range(40000)]
    words = pa.array(["rare common"])
    hashes = np.unique(ranked_search.term_hashes(*list(ranked_search.tb.blocks(words))[0][2:])[0])
    builder = ranked_search.ShardBuilder(hashes)
    for first, end, data, offsets in ranked_search.tb.blocks(pa.array(texts)):
        builder.add(np.arange(first, end), data, offsets)
    row = builder.finish()
    values = {n: row.column(n)[0] for n in row.schema.names}
    shard = ranked_search.Shard({n: v.values.to_numpy() if hasattr(v, "values") else v.as_py() for n, v in values.items()}, len(texts), 400000)
    unpacked = []
    read = shard.postings
    shard.postings = lambda blocks: unpacked.append(len(blocks)) or read(blocks)
    weights = np.array([8000 if f < 100 else 30 for f in (shard.end - shard.begin)[np.searchsorted(shard.terms, hashes)]])
    ids, _ = shard.search(hashes, weights, 10)
    assert ids.tolist() == list(range(10)) and sum(unpacked) < len(shard.counts) / 50


def test_packed_values_come_back():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 129, 50)
    values = rng.integers(0, 2 ** rng.choice([3, 12, 30], 50).repeat(counts))
    width, data = ranked_search.pack(values, counts)
    size = width.astype(np.int64) * counts
    assert set(width.tolist()) == {1, 2, 4}
    assert (ranked_search.unpack(data, np.cumsum(size) - size, width, counts) == values).all()


def audit(spark, docs, labels):
    documents = spark.createDataFrame(docs, DOCUMENTS).repartition(5)
    cells = filter_audit.filter_cells(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return filter_audit.audit_orders(cells)


def test_audit_equals_its_sql(spark, tables):
    found = audit(spark, tables[0], tables[2])
    want = expected(reference_sql.FILTER_AUDIT, found.columns, tables)
    assert len(want) == 3 * 600 and sorted(map(tuple, found.collect()), key=str) == want


def test_audit_takes_empty_tables_and_repeats(spark, tables):
    assert audit(spark, tables[0][:0], tables[2]).collect() == []
    # Of rows that repeat id and text one passes filter E; rows without an id come last.
    rows = [(1, "a b", "en", "s", "")] * 3 + [(None, "a b", "en", "s", "")]
    first = audit(spark, rows, tables[2][:0]).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.shapley) == (1, 3, 3 * 60)
