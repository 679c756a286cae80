"""Rank documents for many queries at once, with an index that skips what cannot win.

Tasks turn their documents into shards of an inverted index. A posting list is cut into
blocks of ``BLOCK`` documents, stored in as few bytes as their values need. Beside each block
stand the most occurrences and the shortest document in it, which bound every score it can give.

A query takes its lists from the highest bound down. Once the lists that are left cannot
reach the tenth best score together, documents that only they hold are out (MaxScore). For
the others, block bounds reject a candidate before its block is unpacked. Each shard returns
its best few documents, and Spark merges them.

A score sums, over the different terms of a query,
``w * ((1000000000 * tf) div (1000 * tf + 8 * m))`` with
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 10 + (90 * n * N) div L``: N
documents with ``L`` terms in all, ``df`` of them with the term, ``tf`` times in one of ``n``
terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderflow.llm import textblocks as tb
from orderflow.sources.scratch import Scratch

BEST = 10
BLOCK = 128
SHARD_BYTES = 64 << 20
QUERY_TERMS = 1 << 20  # terms of the queries that one pass over the index answers

# Terms are runs of ASCII letters and digits and of all other characters.
_TERM = np.arange(256, dtype=np.uint8)
_TERM[[c for c in range(128) if not chr(c).isalnum()]] = 0x20
_LAST = np.iinfo(np.int64).max

_SHARD = (
    "ids array<long>, sizes array<int>, terms array<long>, found array<int>, low array<int>, high array<int>,"
    " most array<int>, least array<int>, place_width binary, places binary, times_width binary, times binary"
)


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every term of a block of texts, A-Z in lower case, and its row."""
    return tb.word_hashes(_TERM[data], offsets)


def pack(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes per value of each run of ``counts`` values (1, 2 or 4), and the bytes of all."""
    starts = np.cumsum(counts) - counts
    top = np.maximum.reduceat(values, starts)
    width = np.where(top < 1 << 8, 1, np.where(top < 1 << 16, 2, 4)).astype(np.uint8)
    each = np.repeat(width, counts).astype(np.int64)
    at = np.cumsum(each) - each
    out = np.zeros(int(each.sum()), np.uint8)
    for byte in range(4):
        has = each > byte
        out[at[has] + byte] = (values[has] >> (8 * byte)) & 255
    return width, out


def unpack(data: np.ndarray, start: np.ndarray, width: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values of runs that begin at byte ``start``."""
    each = np.repeat(width.astype(np.int64), counts)
    place = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(start, counts) + place * each
    out = data[at].astype(np.int64)
    for byte in range(1, 4):
        has = each > byte
        if not has.any():
            break
        out[has] |= data[at[has] + byte].astype(np.int64) << (8 * byte)
    return out


class ShardBuilder:
    """Collects the postings of ``vocabulary`` (sorted hashes) from blocks of texts."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.size = self.rows = 0
        self.ids: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.found: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        hashes, rows = term_hashes(data, offsets)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        known = self.vocabulary[at] == hashes if len(self.vocabulary) else np.zeros(len(hashes), bool)
        self.found.append(np.unique(at[known] << 32 | rows[known] + self.rows, return_counts=True))
        self.ids.append(ids)
        self.sizes.append(np.bincount(rows, minlength=len(ids)).astype(np.int32))
        self.rows += len(ids)
        self.size += len(data)

    def finish(self) -> pa.RecordBatch:
        """The shard as one row."""
        keys, times = (np.concatenate(x) for x in zip(*self.found, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, times, sizes = keys[order], times[order], np.concatenate(self.sizes)
        term, place = keys >> 32, keys & 0xFFFFFFFF
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
        found = np.diff(np.append(first, len(term)))
        # Blocks begin every BLOCK postings of a list.
        begin = np.flatnonzero((np.arange(len(term)) - np.repeat(first, found)) % BLOCK == 0)
        counts = np.diff(np.append(begin, len(term)))
        if len(begin):
            low, high = place[begin], place[begin + counts - 1]
            most, least = np.maximum.reduceat(times, begin), np.minimum.reduceat(sizes[place], begin)
            packed = [*pack(place - np.repeat(low, counts), counts), *pack(times, counts)]
        else:
            low = high = most = least = np.zeros(0, np.int64)
            packed = [np.zeros(0, np.uint8)] * 4
        lists = [np.concatenate(self.ids), sizes, self.vocabulary[term[first]].view(np.int64)]
        lists += [x.astype(np.int32) for x in (found, low, high, most, least)]
        columns = [tb.lists(x, np.array([len(x)])) for x in lists] + [pa.array([x.tobytes()], pa.binary()) for x in packed]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _SHARD.split(", ")])


class Shard:
    """One shard of the index, ready to answer queries."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids, sizes = row["ids"], row["sizes"].astype(np.int64)
        self.norm = 10 + (90 * sizes * documents) // terms
        self.terms, found = row["terms"].view(np.uint64), row["found"].astype(np.int64)
        blocks = -(-found // BLOCK)
        self.end = np.cumsum(blocks)
        self.begin = self.end - blocks
        self.counts = np.full(int(blocks.sum()), BLOCK)
        self.counts[self.end - 1] = found - (blocks - 1) * BLOCK
        self.low, self.high = row["low"].astype(np.int64), row["high"].astype(np.int64)
        self.packed = []
        for name in ("place", "times"):
            width = np.frombuffer(row[f"{name}_width"], np.uint8)
            size = width * self.counts
            self.packed.append((np.frombuffer(row["places" if name == "place" else "times"], np.uint8), np.cumsum(size) - size, width))
        most = row["most"].astype(np.int64)
        self.bound = self.gain(most, 10 + (90 * row["least"].astype(np.int64) * documents) // terms)
        self.highest = np.maximum.reduceat(self.bound, self.begin) if len(self.begin) else self.bound

    @staticmethod
    def gain(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (1_000_000_000 * times) // (1000 * times + 8 * norm)

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks and what one unit of weight scores in each."""
        counts = self.counts[blocks]
        place, times = (unpack(data, start[blocks], width[blocks], counts) for data, start, width in self.packed)
        place += np.repeat(self.low[blocks], counts)
        return place, self.gain(times, self.norm[place])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores above 0 of the ``best`` documents; equal scores go to smaller ids."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        here = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else np.zeros(0, int)
        order = here[np.argsort(-weights[here] * self.highest[at[here]], kind="stable")]
        lists, weights = at[order], weights[order]
        # What the lists from k on can add together.
        rest = np.append(np.cumsum((weights * self.highest[lists])[::-1])[::-1], 0)
        seen = np.zeros(len(self.ids), bool)
        top_ids, top, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for k in range(len(lists)):
            if rest[k] < least:
                break  # the lists left are not essential
            blocks = np.arange(self.begin[lists[k]], self.end[lists[k]])
            place, score = self.postings(blocks[weights[k] * self.bound[blocks] + rest[k + 1] >= least])
            new = ~seen[place]
            seen[place] = True
            place, score = self._complete(place[new], weights[k] * score[new], k + 1, lists, weights, rest, least)
            keep = score >= least
            ids, scores = np.append(top_ids, self.ids[place[keep]]), np.append(top, score[keep])
            ranked = np.lexsort((ids, -scores))[:best]
            top_ids, top = ids[ranked], scores[ranked]
            if len(top) == best:
                least = max(1, int(top[-1]))
        return top_ids, top

    def _complete(self, place, score, k, lists, weights, rest, least) -> tuple[np.ndarray, np.ndarray]:
        """Add the lists from ``k`` on to the scores of candidates, dropping those that cannot win."""
        for j in range(k, len(lists)):
            begin, end = self.begin[lists[j]], self.end[lists[j]]
            block = begin + np.searchsorted(self.high[begin:end], place)
            held = block < end
            held[held] = self.low[block[held]] <= place[held]
            bound = np.where(held, weights[j] * self.bound[np.minimum(block, end - 1)], 0)
            alive = score + bound + rest[j + 1] >= least
            place, score, block, held = place[alive], score[alive], block[alive], held[alive]
            if not len(place):
                break
            if not held.any():
                continue
            documents, gains = self.postings(np.unique(block[held]))
            spot = np.minimum(np.searchsorted(documents, place), len(documents) - 1)
            score = score + np.where(documents[spot] == place, weights[j] * gains[spot], 0)
        return place, score


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Keys and distinct terms of all queries, in blocks of about ``QUERY_TERMS`` terms."""
    whole = queries.groupBy(key).agg(F.array_join(F.collect_list(F.col(text).cast("string")), " ").alias("_text"))
    block, size = [], 0
    for row in whole.toLocalIterator():
        _, _, data, offsets = next(tb.blocks(pa.array([row["_text"]], pa.large_string()), max(1, len(row["_text"]))))
        terms = np.unique(term_hashes(data, offsets)[0])
        if len(terms):
            block.append((row[key], terms))
            size += len(terms)
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def build_index(docs: DataFrame, vocabulary: np.ndarray, text: str, key: str) -> DataFrame:
    """Shards of about ``SHARD_BYTES`` of text, with the postings of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = ShardBuilder(shared.value)
        for batch in batches:
            ids = batch.column(0).fill_null(_LAST).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in tb.blocks(batch.column(1)):
                shard.add(ids[first:end], data, offsets)
                if shard.size >= SHARD_BYTES:
                    yield shard.finish()
                    shard = ShardBuilder(shared.value)
        if shard.rows:
            yield shard.finish()

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(build, _SHARD)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    text: str = "text",
    key: str = "doc_id",
    query_key: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``best`` documents of every query: ``query_key, rank, key, score``.

    Only scores above 0 count; equal ones rank by ascending ``key``, rows without one last.
    Null and empty texts hold no terms. Texts that share a ``query_key`` are one query, and a
    query without terms has no rows. Rows that repeat are ranked each. Terms are told apart by
    64-bit hashes.
    """
    spark, scratch, results = docs.sparkSession, Scratch(docs.sparkSession, "search"), []
    kind = queries.schema[query_key].dataType
    schema = f"_query int, `{key}` long, score long"
    for number, block in enumerate(_query_blocks(queries, query_key, query_text)):
        index = scratch.store(build_index(docs, np.unique(np.concatenate([t for _, t in block])), text, key), f"index-{number}")
        used = F.filter("sizes", lambda n: n > 0)
        total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
        documents, terms = index.agg(F.sum(F.size(used)), F.sum(total)).first()
        if not terms:
            scratch.drop(f"index-{number}")
            continue
        # One row per term of the queries at hand, of which there are QUERY_TERMS or little more.
        table = index.select(F.explode(F.arrays_zip("terms", "found")).alias("t")).groupBy("t.terms").agg(F.sum("t.found")).toPandas()
        weight = {
            np.int64(term).view(np.uint64): math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
            for term, df in table.itertuples(index=False)
        }
        asked = [(t := np.array([x for x in terms_of if x in weight], np.uint64), np.array([weight[x] for x in t], np.int64)) for _, terms_of in block]
        shared = spark.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch], shared=shared, documents=documents, terms=terms) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    values = {n: batch.column(n)[row] for n in batch.schema.names}
                    shard = Shard({n: v.values.to_numpy() if hasattr(v, "values") else v.as_py() for n, v in values.items()}, documents, terms)
                    found = [shard.search(t, w, best) for t, w in shared.value]
                    query = np.repeat(np.arange(len(found), dtype=np.int32), [len(ids) for ids, _ in found])
                    ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["_query", key, "score"])

        found = scratch.store(index.mapInArrow(search, schema), f"found-{number}")
        scratch.drop(f"index-{number}")
        names = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(block)], f"_query int, `{query_key}` {kind.simpleString()}")
        order = Window.partitionBy("_query").orderBy(F.desc("score"), key)
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(names, "_query")
        results.append(ranked.select(query_key, "rank", F.expr(f"nullif(`{key}`, {_LAST})").alias(key), "score"))
    empty = spark.createDataFrame([], f"`{query_key}` {kind.simpleString()}, rank int, `{key}` long, score long")
    return reduce(DataFrame.unionByName, results) if results else empty


def ranked_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every text of ``benchmark``."""
    docs, queries = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, queries)
