"""Vectorized text kernels over Arrow string columns.

Texts are read straight from the Arrow buffers in blocks of a bounded number of bytes, so
a Python worker's memory does not depend on how many rows a batch has. A single text
longer than a block forms a block of its own: texts are never cut.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240201)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_FACTORS = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

# Bytes that separate words: space and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# Only glibc keeps freed memory until it is asked for it.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None


def release_memory() -> None:
    """Give memory that is free again back to the system.

    Spark keeps idle Python workers for later steps. They would hold as much as their largest
    block took, while the executor beside them needs it for joins and sorts.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def released(step: Callable[..., pa.Table], *groups: pa.Table) -> pa.Table:
    """What ``step`` makes of ``groups``, once the memory that it worked in is given back."""
    result = step(*groups)
    release_memory()
    return result


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of every row; null reads as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, row offsets)`` with at most ``max_bytes`` or one row each."""
    if not len(texts):
        return
    data, offsets = buffers(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the row each word belongs to (both in text order)."""
    return word_spans(data, offsets, lower)[:2]


def word_spans(data: np.ndarray, offsets: np.ndarray, lower: bool = True, single: bool = False) -> tuple[np.ndarray, ...]:
    """As ``word_hashes``, with the first byte and the length in bytes of every word.

    With ``single``, characters of three bytes or more are words of their own, as many of
    their scripts have no spaces.
    """
    if lower:
        data = _LOWER[data]
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[row_starts] = inside[row_starts]
    if single:
        wide = np.flatnonzero(data >= 0xE0)
        after = wide + 3 + (data[wide] >= 0xF0)
        after = after[after < len(data)]
        starts[wide] = True
        starts[after] = inside[after]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), at, at, at
    rows = np.searchsorted(offsets, at, side="right") - 1
    letters = data[inside]
    first = np.flatnonzero(starts[inside])
    lengths = np.diff(np.append(first, len(letters)))
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[letters] * powers[place], first)), rows, at, lengths


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``size`` words per row, sorted by row and hash.

    A row with fewer words, but at least one, has its whole word sequence as one shingle.
    """
    if not len(words):
        return words, rows
    n = len(words) - size + 1
    full = rows[:n] == rows[size - 1 :] if n > 0 else np.zeros(0, bool)
    at = np.flatnonzero(full)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes += words[at + k] * SHINGLE_FACTORS[k]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    count = np.diff(np.append(first, len(rows)))
    short = np.flatnonzero(count < size)
    extra = count[short].astype(np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        extra[has] += words[first[short][has] + k] * SHINGLE_FACTORS[k]
    hashes = mix(np.concatenate([hashes, extra * np.uint64(3)]))
    owner = np.concatenate([rows[at], rows[first[short]]])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
    return hashes[keep], owner[keep]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column that cuts ``values`` into consecutive runs of ``counts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def flat(column: pa.ChunkedArray | pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the length of each row's list."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False), np.diff(
        column.offsets.to_numpy()
    )
