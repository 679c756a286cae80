"""Keep documents that read like trusted text, by n-gram perplexity.

An interpolated modified Kneser-Ney model of word pairs is trained on all trusted documents.
Words it has never seen are spelled out by a second model of the same kind, over characters.
A document is kept when its perplexity is no higher than nearly all trusted documents of its
language have; their own words do not count for them, or they would look too good.

Pairs and words grow with the corpus, so their counts lie in shards. A block of documents asks
the shards once for each of its different pairs and words, and is scored where the answers
meet its texts. Only the character model, whose size is fixed, travels to all tasks.

Texts, questions and answers are all about as large as the corpus. They travel compressed, and
what a step has shuffled is removed once its result is written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import textblocks as tb
from orderflow.llm.repeats import bucket_count
from orderflow.sources.scratch import Scratch, freed_shuffles

SYMBOLS = 32
ORDER = 4
QUANTILE = 0.99
SLACK = 1.25
PRIOR = 100
SCORED_BYTES = 1 << 18
BLOCK_TEXT_BYTES = 32 << 20
COUNTED_PAIRS = 1 << 20
RETURNED_ROWS = 1000
LOOP = 8  # words

# Classes: 0 white space, 1-26 a to z, then capitals, digits, other letters, sentence
# punctuation and all other signs. Bytes that continue a character count as none.
_CLASS = np.full(256, 31, np.uint8)
_CLASS[tb.IS_SPACE] = 0
_CLASS[97:123] = np.arange(1, 27)
_CLASS[65:91] = 27
_CLASS[48:58] = 28
_CLASS[0xC0:] = 29
_CLASS[[ord(c) for c in ".,;:'\"-?()"]] = 30
_SKIP = np.zeros(256, bool)
_SKIP[0x80:0xC0] = True
# What it costs to tell a character from the others of its class. Letters of two bytes
# have a model of their own, by the letter before.
_WITHIN = np.zeros(256)
_WITHIN[65:91] = np.log(26)
_WITHIN[48:58] = np.log(10)
_WITHIN[0xE0:] = np.log(1 << 16)
_LETTERS = 1 << 11
_CLASS_GRAMS = SYMBOLS**ORDER

# ASCII punctuation parts words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def looping(words: np.ndarray, rows: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Words that end a run of up to ``LOOP`` words which repeats the run just before it.

    Doubled ``single`` characters are normal in scripts without spaces.
    """
    out = np.zeros(len(words), bool)
    for span in range(1, min(LOOP, len(words) - 1) + 1):
        same = np.append(np.zeros(span, bool), (words[span:] == words[:-span]) & (rows[span:] == rows[:-span]))
        if span == 1:
            same &= ~single
        place = np.arange(len(words))
        out |= place - np.maximum.accumulate(np.where(same, -1, place)) >= span
    return out


def word_pairs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Every word (low half) with the one before it (high half, 0 at the start of a text)."""
    short = words >> _HALF
    before = np.append(np.uint64(0), np.where(owner[1:] == owner[:-1], short[:-1], np.uint64(0)))
    return before[: len(short)] << _HALF | short


class Characters:
    """Words and characters of a block of texts.

    Words in a loop are stuck: their letters count as signs and digits in turn, and the
    models are not trained on them.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words, self.owner, start, length = tb.word_spans(_PLAIN[data], offsets, single=True)
        self.stuck = looping(self.words, self.owner, data[start] >= 0xE0)
        classes = _CLASS[data]
        stuck, inside = (self._cover(len(data), start[w], length[w]) for w in (self.stuck, ~self.stuck))
        # Counted from the start of the text, so that no score depends on the texts before it.
        place = np.flatnonzero(stuck)
        turn = (place - offsets[np.searchsorted(offsets, place, side="right") - 1]) % 2
        classes[place] = np.where(turn, 28, SYMBOLS - 1)
        keep = ~_SKIP[data]
        blank = tb.IS_SPACE[data]
        again = np.append(False, blank[1:] & blank[:-1])[: len(data)]
        again[offsets[:-1][offsets[:-1] < len(data)]] = False
        keep &= ~again
        at = np.flatnonzero(keep)
        self.rows = np.searchsorted(offsets, at, side="right") - 1
        symbols = classes[at].astype(np.int32)
        self.gram = symbols.copy()
        for back in range(1, ORDER):
            same = self.rows[back:] == self.rows[:-back]
            self.gram[back:] += np.where(same, symbols[:-back], 0) << (5 * back)
        self.symbols, self.in_stuck, self.in_word = symbols, stuck[at], inside[at]
        self.within = np.where(self.in_stuck, 0, _WITHIN[data[at]])
        # Letters of two bytes after the letter before, if that has two bytes as well.
        letter = (data[at] >= 0xC0) & (data[at] < 0xE0) & ~self.in_stuck
        code = np.where(letter, (data[at].astype(np.int32) & 31) << 6 | data[np.minimum(at + 1, len(data) - 1)] & 63, 0)
        before = np.append(0, np.where(self.rows[1:] == self.rows[:-1], code[:-1], 0))[: len(code)]
        self.letter = np.flatnonzero(letter)
        self.letter_gram = _CLASS_GRAMS + before[self.letter] * _LETTERS + code[self.letter]
        self.first, self.last = np.searchsorted(at, start), np.searchsorted(at, start + length)

    @staticmethod
    def _cover(size: int, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        edges = np.zeros(size + 1, np.int8)
        edges[start] += 1
        np.subtract.at(edges, start + length, 1)
        return np.cumsum(edges[:-1], dtype=np.int8) > 0

    def pairs(self) -> np.ndarray:
        return word_pairs(self.words, self.owner)

    def loss(self, model: np.ndarray) -> np.ndarray:
        """Negative log probability of every character."""
        out = self.within - model[self.gram]
        out[self.letter] -= model[self.letter_gram]
        return out


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4.

    Discounts stay above 0 in small tables, so that nothing is impossible.
    """
    n1, n2, n3, n4 = (max(1, k) for k in n)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of the last symbol of every n-gram given the ones before it.

    ``counts`` has one axis per position. The full order uses occurrences, lower orders the
    number of different symbols seen before.
    """
    levels = [counts.astype(np.float64)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(0).astype(np.float64))
    prob = np.full(counts.shape[0], 1 / counts.shape[0])
    for c in reversed(levels):
        discount = discounts([int((c == k).sum()) for k in (1, 2, 3, 4)])[np.minimum(c, 3).astype(int)]
        total = c.sum(-1, keepdims=True)
        rest = np.where(total > 0, discount.sum(-1, keepdims=True) / np.maximum(total, 1), 1)
        prob = np.where(total > 0, (c - discount) / np.maximum(total, 1), 0) + rest * prob
    return np.log(prob)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of the values (one row each) of every key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(values[order], first, axis=0) if len(first) else values[:0]


def squeeze(values: np.ndarray) -> bytes:
    """Numbers, compressed. Their first bytes lie together, then their second and so on, as those are alike."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(data: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(data[:4], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], size * width, "zstd"), np.uint8)
    return planes.reshape(width, size).T.reshape(-1).view(dtype)


def squeeze_marks(marks: np.ndarray) -> bytes:
    """Sorted 32-bit marks, of which only the steps from one to the next are kept."""
    return squeeze(np.diff(marks, prepend=np.uint32(0)))


def unsqueeze_marks(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data, np.uint32), dtype=np.uint32)


def pack_rows(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Blocks of whole rows with about ``BLOCK_TEXT_BYTES`` of text, each compressed as one value."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
    part, done, size = TaskContext.get().partitionId(), 0, 0
    waiting: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        table, sink = pa.Table.from_batches(waiting).combine_chunks(), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as out:
            out.write_table(table)
        return pa.RecordBatch.from_arrays([pa.array([part << 32 | done]), pa.array([sink.getvalue().to_pybytes()])], names=["block", "packed"])

    for batch in batches:
        for first, end, data, _ in tb.blocks(batch.column(text)):
            waiting.append(batch.slice(first, end - first))
            size += len(data)
            if size >= BLOCK_TEXT_BYTES:
                yield block()
                waiting, done, size = [], done + 1, 0
    if waiting:
        yield block()


def unpack_rows(group: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(group["packed"][0].as_buffer()).read_all()


def _places(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of ``keys`` by shard and mark, with both. 32 bits tell the keys of a shard apart."""
    spread = tb.mix(keys + np.uint64(1))
    spread = (spread >> _HALF) % np.uint64(shards) << _HALF | spread & _LOW
    order = np.argsort(spread, kind="stable")
    spread = spread[order]
    return order, (spread >> _HALF).astype(np.int32), spread.astype(np.uint32)


def _deal(keys: np.ndarray, values: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard with its keys and their values, ``values.shape[1]`` for each."""
    order, home, _ = _places(keys, shards)
    used, size = np.unique(home, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(used), tb.lists(keys[order].view(np.int64), size), tb.lists(values[order].reshape(-1), size * values.shape[1])],
        names=["shard", "keys", "n"],
    )


_COUNTS = "shard int, keys array<long>, n array<long>"


def _of_words(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in the sorted pairs ``keys`` with ``n`` occurrences each, and five counts for every word.

    They are its occurrences before another word, how many of its pairs occur once, twice and
    more often, and how many different words stand before it.
    """
    first = keys >> _HALF
    start = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    last, ways = np.unique((keys & _LOW).astype(np.uint32), return_counts=True)
    words = np.union1d(first[start], last)
    counts = np.zeros((len(words), 5), np.int64)
    at = np.searchsorted(words, first[start])
    for column, values in enumerate((n, n == 1, n == 2, n > 2)):
        counts[at, column] = np.add.reduceat(values, start, dtype=np.int64)
    counts[np.searchsorted(words, last), 4] = ways
    return words, counts


def _add_up(width: int):
    def add(group: pa.Table) -> pa.Table:
        keys, values = _sums(tb.flat(group["keys"], np.int64)[0].view(np.uint64), tb.flat(group["n"], np.int64)[0].reshape(-1, width))
        size = np.array([len(keys)])
        return pa.table({"shard": group["shard"][:1], "keys": tb.lists(keys.view(np.int64), size), "n": tb.lists(values.reshape(-1), size * width)})

    return add


class Model:
    """Counts of the pairs and words of trusted texts, in shards, and the character model."""

    def __init__(self, trusted: DataFrame, text: str, shards: int, scratch: Scratch):
        self.shards = shards
        size = _CLASS_GRAMS + _LETTERS**2

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.int64)
            waiting: list[np.ndarray] = []
            for batch in batches:
                for _, _, data, offsets in tb.blocks(batch.column(0), SCORED_BYTES):
                    found = Characters(data, offsets)
                    total[:_CLASS_GRAMS] += np.bincount(found.gram[~found.in_stuck], minlength=_CLASS_GRAMS)
                    np.add.at(total, found.letter_gram, 1)
                    waiting.append(found.pairs()[~found.stuck])
                    if sum(map(len, waiting)) >= COUNTED_PAIRS:
                        keys, n = np.unique(np.concatenate(waiting), return_counts=True)
                        yield _deal(keys, n[:, None], shards)
                        waiting = []
            if waiting:
                keys, n = np.unique(np.concatenate(waiting), return_counts=True)
                yield _deal(keys, n[:, None], shards)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1], pa.int32()), tb.lists(seen, np.array([len(seen)])), tb.lists(total[seen], np.array([len(seen)]))],
                names=["shard", "keys", "n"],
            )

        def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):  # one shard at a time
                    keys, n = (batch.column(c)[row].values.to_numpy() for c in (1, 2))
                    if len(keys):
                        yield _deal(*_of_words(keys.view(np.uint64), n), shards)

        counted = scratch.store(trusted.select(F.col(text).cast("string")).mapInArrow(count, _COUNTS), "counted")
        cells = counted.where("shard < 0").select(F.explode(F.arrays_zip("keys", "n")).alias("c"))
        table = cells.groupBy("c.keys").agg(F.sum("c.n").alias("n")).toPandas()
        counts = np.zeros(size, np.int64)
        counts[table["keys"].to_numpy(np.int64)] = table["n"].to_numpy(np.int64)
        classes, letters = counts[:_CLASS_GRAMS].reshape((SYMBOLS,) * ORDER), counts[_CLASS_GRAMS:].reshape(_LETTERS, _LETTERS)
        self.characters = np.concatenate([kneser_ney(classes).reshape(-1), kneser_ney(letters).reshape(-1)]).astype(np.float32)
        self.pairs = scratch.store(counted.where("shard >= 0").groupBy("shard").applyInArrow(_add_up(1), _COUNTS), "pairs")
        scratch.drop("counted")
        self.words = scratch.store(self.pairs.mapInArrow(by_word, _COUNTS).groupBy("shard").applyInArrow(_add_up(5), _COUNTS), "words")
        kinds = self._kinds(self.pairs, F.col("n"))
        self.discount = discounts(kinds[:4])
        kinds = self._kinds(self.words, F.filter("n", lambda x, i: i % 5 == 4))
        self.word_discount = discounts(kinds[:4])
        # Every different pair makes its second word one count likelier.
        self.total = kinds[4]
        often = kinds[5] - kinds[0] - kinds[1]
        self.rest = float(self.word_discount[1:] @ [kinds[0], kinds[1], often]) / self.total if self.total else 1.0

        def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """What scoring asks for, under 32-bit marks: the counts of pairs and of words."""
            for batch in batches:
                for row in range(len(batch)):
                    shard = batch.column(0)[row].as_py()
                    keys, n = (batch.column(c)[row].values.to_numpy() for c in (1, 2))
                    n = n.reshape(len(keys), -1)
                    order, _, marks = _places(keys.view(np.uint64), shards)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard], pa.int32()), pa.array([squeeze_marks(marks)]), pa.array([squeeze(n[order].T.reshape(-1))])],
                        names=["shard", "marks", "n"],
                    )

        both = self.pairs.unionByName(self.words.withColumn("shard", F.col("shard") + shards))
        self.table = scratch.store(both.where("size(keys) > 0").mapInArrow(answers, "shard int, marks binary, n binary"), "table")
        scratch.drop("pairs", "words")

    @staticmethod
    def _kinds(table: DataFrame, n: Column) -> list[int]:
        """How many counts are 1, 2, 3 and 4, the sum of all, and how many are above 0."""
        one = [F.sum(F.size(F.filter(n, lambda x, k=k: x == k))) for k in (1, 2, 3, 4)]
        total = F.sum(F.aggregate(n, F.lit(0).cast("long"), lambda a, x: a + x))
        return [int(x or 0) for x in table.agg(*one, total, F.sum(F.size(F.filter(n, lambda x: x > 0)))).first()]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Different ``values``, sorted. ``values`` is sorted in place."""
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _block_pairs(texts: pa.Array) -> np.ndarray:
    """The different word pairs of a block, sorted."""
    parts = tb.blocks(texts, SCORED_BYTES)
    found = [_distinct(word_pairs(*tb.word_spans(_PLAIN[data], offsets, single=True)[:2])) for _, _, data, offsets in parts]
    return _distinct(np.concatenate(found))


def _pair_words(pairs: np.ndarray) -> np.ndarray:
    return _distinct(np.concatenate([pairs >> _HALF, pairs & _LOW]))


def with_perplexity(docs: DataFrame, ids: DataFrame, model: Model, text: str, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``perplexity``, null for null, empty and blank texts, and ``_trusted``.

    ``ids`` has the ``_id`` of every document that the model was trained on. ``PRIOR``
    characters of average text are added, so that a few words are not judged as firmly as a page.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.characters)
    usual = float(np.log(SYMBOLS) / 2)
    shards, discount, word_discount, total, rest = model.shards, model.discount, model.word_discount, model.total, model.rest
    body = F.col(text).cast("string")
    name = F.when(F.col(key).isNull(), F.xxhash64(body)).otherwise(F.xxhash64(key))
    # A text that is returned anyway travels once.
    carried = text if text in columns and dict(docs.dtypes)[text] == "string" else "_text"
    own = [] if carried == text else [body.alias(carried)]
    packed = docs.select(*columns, *own, name.alias("_name")).mapInArrow(lambda batches: pack_rows(batches, carried), "block long, packed binary")

    def ask(group: pa.Table) -> pa.Table:
        """Sorted marks of the block's pairs and words, and the names of its documents, by shard."""
        rows = unpack_rows(group)
        block = group["block"][0].as_py()
        found = []
        pairs = _block_pairs(rows[carried].combine_chunks())
        for base, keys in ((0, pairs), (shards, _pair_words(pairs))):
            _, home, marks = _places(keys, shards)
            used, start = np.unique(home, return_index=True)
            found += [(int(k) + base, block, squeeze_marks(m), None) for k, m in zip(used, np.split(marks, start[1:]))]
        names = np.unique(rows["_name"].to_numpy())
        home = names % shards
        found += [(int(k) + 2 * shards, block, None, names[home == k]) for k in np.unique(home)]
        types = (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["shard", "block", "marks", "names"])

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        """Counts for every mark, 0 for unknown ones, and of the names those that are trusted."""
        counts, names = [], []
        shard = asked["shard"][0].as_py() if len(asked) else 0
        if shard >= 2 * shards:
            known = tb.flat(table["names"], np.int64)[0]
            names = [x[np.isin(x, known)] for x in (row.values.to_numpy() for row in asked["names"])]
        elif len(asked):
            width = 1 if shard < shards else 5
            if len(table):
                known = unsqueeze_marks(table["marks"][0].as_py())
                values = unsqueeze(table["n"][0].as_py(), np.int64).reshape(width, -1)
            for row in asked["marks"]:
                marks = unsqueeze_marks(row.as_py())
                out = np.zeros((width, len(marks)), np.int64)
                if len(table):
                    at = np.minimum(np.searchsorted(known, marks), len(known) - 1)
                    out = np.where(known[at] == marks, values[:, at], 0)
                counts.append(squeeze(out.reshape(-1)))
        nothing = [None] * len(asked)
        return pa.table({
            "block": asked["block"], "shard": asked["shard"],
            "n": pa.array(counts or nothing, pa.binary()), "names": pa.array(names or nothing, pa.list_(pa.int64())),
        })

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = unpack_rows(group)
        trusted = np.isin(group["_name"].to_numpy(), tb.flat(answers["names"], np.int64)[0])
        answers = answers.filter(answers["n"].is_valid()).sort_by("shard")
        texts = group[carried].combine_chunks()
        pairs = _block_pairs(texts)
        words = _pair_words(pairs)
        counts = (unsqueeze(x.as_py(), np.int64) for x in answers["n"])
        of_pairs = int((answers["shard"].to_numpy() < shards).sum())
        seen, facts = np.empty(len(pairs)), np.empty((3, len(words)))
        order, done = _places(pairs, shards)[0], 0
        for some in islice(counts, of_pairs):
            seen[order[done : done + len(some)]] = some
            done += len(some)
        n = np.concatenate([np.zeros((5, 0)), *(x.reshape(5, -1) for x in counts)], 1)
        # How often a word comes first, what its pairs were discounted and the different words before it.
        facts[:, _places(words, shards)[0]] = n[0], discount[1:] @ n[1:4], n[4]
        del order, n
        out = np.full(len(group), np.nan)
        for first, _, data, offsets in tb.blocks(texts, SCORED_BYTES):
            part = Characters(data, offsets)
            own, place = np.unique(part.pairs(), return_inverse=True)
            at, before, word = (np.searchsorted(*x)[place] for x in ((pairs, own), (words, own >> _HALF), (words, own & _LOW)))
            n, often, taken, ways = seen[at], facts[0, before], facts[1, before], facts[2, word]
            # What a trusted text itself added to the counts is taken off again.
            mine = np.flatnonzero(trusted[first + part.owner] & ~part.stuck)
            if len(mine):
                row = part.owner[mine].astype(np.uint64) << _HALF
                pair, one, where, times = np.unique(row | at[mine].astype(np.uint64), return_index=True, return_inverse=True, return_counts=True)
                left = np.maximum(seen[at[mine][one]] - times, 0)
                gone = discount[np.minimum(seen[at[mine][one]], 3).astype(int)] - discount[np.minimum(left, 3).astype(int)]
                for side, lost in ((before, (times, gone)), (word, (left == 0,))):
                    names, place = np.unique(row | side[mine].astype(np.uint64), return_inverse=True)
                    sums = [np.bincount(place[one], x, len(names))[place] for x in lost]
                    if len(sums) == 2:
                        often[mine], taken[mine] = np.maximum(often[mine] - sums[0], 0), np.maximum(taken[mine] - sums[1], 0)
                    else:
                        ways[mine] = np.maximum(ways[mine] - sums[0], 0)
                n[mine] = left[where]
            loss = part.loss(shared.value)
            along = np.append(0, np.cumsum(loss))
            spelled = np.exp(along[part.first] - along[part.last])
            alone = (ways - word_discount[np.minimum(ways, 3).astype(int)]) / max(total, 1) + rest * spelled
            known = (n - discount[np.minimum(n, 3).astype(int)]) / np.maximum(often, 1)
            chance = np.where(often > 0, known + taken / np.maximum(often, 1) * alone, alone)
            free = ~part.stuck
            rows = int(max(part.rows.max(initial=-1), part.owner.max(initial=-1))) + 1
            cost = np.bincount(part.rows, np.where(part.in_word, 0, loss), rows)
            cost += np.bincount(part.owner[free], -np.log(np.maximum(chance[free], 1e-300)), rows)
            length = np.bincount(part.rows, minlength=rows)
            filled = np.bincount(part.rows, part.symbols, rows) > 0
            out[first : first + rows] = np.where(filled, np.exp((cost + PRIOR * usual) / (length + PRIOR)), np.nan)
        result = group.select(columns).append_column("perplexity", pa.array(out, mask=np.isnan(out)))
        result = result.append_column("_trusted", pa.array(trusted))
        # Spark takes each batch as a whole.
        return pa.Table.from_batches(result.to_batches(max_chunksize=RETURNED_ROWS), result.schema)

    asked = packed.groupBy("block").applyInArrow(lambda block: tb.released(ask, block), "shard int, block long, marks binary, names array<long>")
    known = ids.where("_id IS NOT NULL").select(F.xxhash64("_id").alias("name"))
    known = known.groupBy((F.pmod("name", F.lit(shards)) + 2 * shards).cast("int").alias("shard")).agg(F.collect_list("name").alias("names"))
    table = model.table.unionByName(known, allowMissingColumns=True)
    answers = asked.groupBy("shard").cogroup(table.groupBy("shard")).applyInArrow(answer, "block long, shard int, n binary, names array<long>")
    schema = docs.select(*columns).withColumn("perplexity", F.lit(None).cast("double")).withColumn("_trusted", F.lit(True)).schema
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda block, known: tb.released(score, block, known), schema)


def judge_quality(
    docs: DataFrame, trusted_ids: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang",
    columns: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``perplexity``, the ``perplexity_limit`` of its language and ``keep``.

    ``trusted_ids`` holds the ``key`` of every trusted document; repeats and unknown keys do
    no harm. The limit is the ``QUANTILE`` of the perplexities of a language's trusted
    documents, times ``SLACK``. A language without trusted documents, or no language, takes
    the limit of all. Null, empty and blank texts are not kept. Without any trusted document
    nothing can be judged, so all other texts are kept. Columns of these names are replaced.
    ``columns`` are those of ``docs`` to return, with ``lang`` among them; all by default.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    columns = [c for c in columns or docs.columns if c not in ("perplexity", "perplexity_limit", "keep")]
    # Stored, their size is known before the join is planned: Spark sends them to the texts if
    # they are small, and moves the texts only otherwise.
    with freed_shuffles(docs.sparkSession):
        ids = scratch.store(trusted_ids.select(F.col(key).alias("_id")).distinct(), "ids")
        trusted = docs.join(ids, F.col(key) == F.col("_id"), "left_semi").select(text)
        model = Model(trusted, text, bucket_count(docs, text), scratch)
        scored = scratch.store(with_perplexity(docs, ids, model, text, key, columns), "scored")
    scratch.drop("table")
    limit = (F.percentile_approx("perplexity", QUANTILE, 10000) * SLACK).alias("_limit")
    usual = scored.where("_trusted").agg(limit).first()[0]
    limits = scratch.store(scored.where("_trusted").groupBy(F.col(lang).alias("_lang")).agg(limit), "limits")
    fallback = F.lit(usual).cast("double")
    return (
        scored.join(limits, F.col(lang) == F.col("_lang"), "left")
        .withColumn("perplexity_limit", F.coalesce("_limit", fallback))
        .withColumn("keep", F.coalesce(F.col("perplexity") <= F.coalesce("perplexity_limit", F.lit(float("inf"))), F.lit(False)))
        .drop("_lang", "_limit", "_trusted")
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every row of ``documents``, trained on those that ``labels`` calls good."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    trusted = trusted_documents(spark.read.parquet(f"{root}/labels.parquet"))
    judged = judge_quality(docs, trusted, columns=["doc_id", "lang"])
    return judged.select("doc_id", "lang", "perplexity", "perplexity_limit", "keep")
