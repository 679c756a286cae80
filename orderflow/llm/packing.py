"""Tokenize documents and pack them into training sequences with no padding to speak of.

Every task packs the documents it reads, so packing needs no shuffle. Windows' worth of
tokens are cut from long documents at once. The remainders wait in a pool, from which each
window is filled by minimum bin slack: a bitset holds every total that the waiting lengths
can reach, and backtracking through it gives how many pieces of each length make up the
best one. Only the end of a task's input is cut to fit, and its last tokens form sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderflow.llm import textblocks as tb

WINDOW = 4096
END_ID = 2
POOL = 512
CACHED_WORDS = 250_000
CACHED_LENGTH = 48

# Punctuation that may end a word, and control characters at which only Python splits.
_ENDINGS = ".,;:!?*#$%&|"
_AFTER_LATIN = "\u0250"
# Byte-level vocabularies write bytes that do not print as characters from 256 on, in order.
_BYTE_SIGNS = {byte: 290 + k for k, byte in enumerate([*range(0x80, 0xA1), 0xAD])}
_CONTROLS = "\x1c\x1d\x1e\x1f"

_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
    " sequence_tokens long"
)


@lru_cache
def word_tokenizer(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Token ids of texts, for lower-casing byte-level tokenizers that split words and punctuation.

    Words seen before are looked up, not tokenized again, also over the tasks of one worker.
    Two generations of ``CACHED_WORDS`` each are kept, so words in use stay and memory is
    bounded.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def letters(core: str) -> bytes:
        """Ids of a word of plain Latin letters, without the steps that cannot change it."""
        mapped = core if core.isascii() else core.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return array("I", [token.id for token in tokenizer.model.tokenize(mapped)]).tobytes()

    def learn(words: list[str]) -> None:
        """Tokenize ``words``, those of plain letters without the punctuation that ends them."""
        rest = []
        for word in words:
            core = word if word.isalpha() else word.rstrip(_ENDINGS)
            low = core.lower()
            if not low.isalpha() or not (low.isascii() or max(core) < _AFTER_LATIN):
                rest.append(word)
            elif low == word:  # nothing to look up, or it would not be unseen
                known[word] = letters(word)
            else:
                ids = known.get(low) or older.get(low)
                if not ids:
                    ids = letters(low)
                    if len(low) <= CACHED_LENGTH:
                        known[low] = ids
                end = word[len(core) :]
                if end:
                    if end not in known:
                        known[end] = encode([end])[0]
                    ids += known[end]
                known[word] = ids
        if rest:
            known.update(zip(rest, encode(rest), strict=True))

    def tokenize(texts: list[str]) -> list[np.ndarray]:
        nonlocal known, older
        if len(known) > CACHED_WORDS:
            known, older = {}, known
        split = [[] if any(c in text for c in _CONTROLS) else text.split() for text in texts]
        unseen = []
        for word in set().union(*split).difference(known):
            if word in older:
                known[word] = older[word]
            else:
                unseen.append(word)
        learn(unseen)
        found = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for words in split]
        for k, text in enumerate(texts):
            if any(c in text for c in _CONTROLS):
                found[k] = np.frombuffer(encode([text])[0], np.uint32)
        for word in unseen:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return found

    return tokenize


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``room`` without exceeding it.

    ``counts`` says how many there are of each. Lengths are tried from the longest, and the
    search ends once ``room`` itself can be reached.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], room // length), 1
        while left > 0:  # groups of 1, 2, 4, ... allow every number of pieces
            group = min(group, left)
            steps.append((reach, length, group))
            reach |= (reach << (length * group)) & mask
            left -= group
            group *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            chosen[length] += group
    return dict(chosen)


class Packer:
    """Packs pieces of documents into windows; ``rows`` collects where every piece went."""

    def __init__(self, first_sequence: int, window: int = WINDOW, pool: int = POOL):
        self.sequence, self.window, self.pool = first_sequence, window, pool
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.held = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        full = len(ids) // self.window * self.window
        for start in range(0, full, self.window):
            self._emit([(doc_id, start, ids[start : start + self.window], len(ids))], self.window)
        if full < len(ids):
            self._wait((doc_id, full, ids[full:], len(ids)))
        while self.held >= self.pool:
            self._emit(self._take(self.window), self.window)

    def finish(self) -> None:
        """Pack what still waits; only here pieces are cut to fit."""
        left = sum(length * len(pieces) for length, pieces in self.waiting.items())
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1))
            pieces = self._take(room)
            gap = room - sum(len(p[2]) for p in pieces)
            if gap:  # what is left is longer than the gap, or it would have been taken
                doc_id, start, ids, total = self._pop(min(self.waiting))
                pieces.append((doc_id, start, ids[:gap], total))
                self._wait((doc_id, start + gap, ids[gap:], total))
            self._emit(pieces, room)
            left -= room

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[2])].append(piece)
        self.held += 1

    def _pop(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.held -= 1
        return piece

    def _take(self, room: int) -> list[tuple]:
        fill = best_fill({length: len(p) for length, p in self.waiting.items() if length <= room}, room)
        return [self._pop(length) for length, times in fill.items() for _ in range(times)]

    def _emit(self, pieces: list[tuple], size: int) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset, size, ids))
            offset += len(ids)
        self.sequence += 1


def pack_documents(
    docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", with_ids: bool = True
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    ``tokenizer`` is a file that every executor can read. Every document ends with
    ``END_ID``, so null and empty texts are one token. Each id lies in exactly one piece;
    ``offset`` counts from 0 without gaps in each ``sequence_id``, and a sequence holds
    ``sequence_tokens`` ids: ``WINDOW`` or a smaller power of two. Repeated rows are packed
    each. ``ids_crc32`` is over little-endian 32-bit ids.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 33)

        def rows() -> pa.RecordBatch:
            *columns, ids = zip(*packer.rows, strict=True)
            arrays = [pa.array(c, pa.int64()) for c in columns]
            names = [c.split()[0] for c in _SCHEMA.split(",")]
            if with_ids:
                sizes = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(ids).astype(np.int32))))
                names.append("ids")
            packer.rows = []
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            for first, end, _, _ in tb.blocks(batch.column(1)):
                some = batch.slice(first, end - first)
                texts = [text or "" for text in some.column(1).to_pylist()]
                for doc_id, ids in zip(some.column(0).to_pylist(), tokenize(texts), strict=True):
                    packer.add(doc_id, np.append(ids, np.uint32(END_ID)))
                if packer.rows:
                    yield rows()
        packer.finish()
        if packer.rows:
            yield rows()

    schema = _SCHEMA + (", ids array<int>" if with_ids else "")
    packed = docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("doc_id", key)


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of ``documents`` goes."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer(), with_ids=False)
