"""Which keys of a document also occur elsewhere.

Counting the 64-bit keys (shingles, anchors) of a whole corpus is the widest shuffle of
the deduplication operators. One row per key would cost far more than the keys
themselves, so tasks exchange packed lists: a block of documents sends each key bucket one
row, the bucket counts its keys, and only keys that occur more than once travel back. The
number of buckets follows the size of the text, so a bucket's memory stays the same at
every scale, and keys of one frequent passage spread over the buckets by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import textblocks as tb

BUCKET_TEXT_BYTES = 12 << 20

_POSTINGS = (
    "bucket int, block long, ids array<long>, sizes array<int>, counts array<int>, keys array<long>, seen array<int>"
)

# (bytes, row offsets) -> keys and the row of each key, sorted by row.
Kernel = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets for the keys of all texts: one per ``BUCKET_TEXT_BYTES``, at least the shuffle width."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(width, size // BUCKET_TEXT_BYTES + 1)


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=names)


def repeated_keys(docs: DataFrame, kernel: Kernel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: its number of keys and those that occur more than once.

    Returns ``doc_id, size int, keys array<long>, seen array<int>``. ``seen`` is how often a
    key occurs in the whole corpus; keys are sorted by ``(seen, key)``, rarest first. Null
    texts have no keys. Repeated rows each count.
    """
    buckets = bucket_count(docs, text)
    names = ["bucket", "block", "ids", "sizes", "counts", "keys", "seen"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in tb.blocks(batch.column(1)):
                block, n = (part << 32) + n, n + 1
                keys, rows = kernel(data, offsets)
                sizes = np.bincount(rows, minlength=end - first).astype(np.int32)
                home = (keys >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(home.astype(np.int32), kind="stable")
                keys, rows, home = keys[order].view(np.int64), rows[order], home[order]
                cuts = np.searchsorted(home, np.arange(buckets + 1, dtype=np.uint64))
                used = np.flatnonzero(np.diff(cuts))
                # Runs of one row within one bucket share its entry in ids and counts.
                new = np.append(True, (rows[1:] != rows[:-1]) | (home[1:] != home[:-1]))[: len(rows)]
                runs = np.flatnonzero(new)
                counts = np.diff(np.append(runs, len(rows))).astype(np.int32)
                per_bucket = np.diff(np.searchsorted(runs, np.append(cuts[used], len(rows))))
                none = np.zeros(len(used), np.int64)
                yield _batch(
                    [
                        pa.array(used.astype(np.int32)),
                        pa.array(np.full(len(used), block)),
                        tb.lists(rows[runs].astype(np.int64), per_bucket),
                        tb.lists(np.zeros(0, np.int32), none),
                        tb.lists(counts, per_bucket),
                        tb.lists(keys, np.diff(cuts)[used]),
                        tb.lists(np.zeros(0, np.int32), none),
                    ],
                    names,
                )
                # The block's own list of rows, which meets the answers again in the last step.
                yield _batch(
                    [
                        pa.array([block % buckets], pa.int32()),
                        pa.array([block]),
                        tb.lists(ids[first:end], np.array([end - first])),
                        tb.lists(sizes, np.array([end - first])),
                        *(tb.lists(np.zeros(0, t), np.zeros(1, np.int64)) for t in (np.int32, np.int64, np.int32)),
                    ],
                    names,
                )

    def count(group: pa.Table) -> pa.Table:
        keys, per_row = tb.flat(group["keys"], np.int64)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
        times = np.diff(np.append(first, len(ranked)))
        seen = np.empty(len(keys), np.int32)
        seen[order] = np.repeat(times, times)
        del order, ranked, first, times
        ids, ids_per_row = tb.flat(group["ids"], np.int64)
        counts, counts_per_row = tb.flat(group["counts"], np.int32)
        sizes, sizes_per_row = tb.flat(group["sizes"], np.int32)
        # Keep repeated keys only; each keeps the row it came from.
        shared = seen > 1
        owner = np.repeat(ids[np.repeat(counts_per_row > 0, ids_per_row)], counts)[shared]
        kept = np.bincount(np.repeat(np.arange(len(per_row), dtype=np.int32), per_row)[shared], minlength=len(per_row))
        is_list = sizes_per_row > 0
        out_ids = tb.lists(
            np.concatenate([owner, ids[np.repeat(is_list, ids_per_row)]]),
            np.concatenate([kept[~is_list], sizes_per_row[is_list]]),
        )
        pick = np.concatenate([np.flatnonzero(~is_list), np.flatnonzero(is_list)])
        return pa.table(
            {
                "bucket": group["bucket"].combine_chunks().take(pa.array(pick)),
                "block": group["block"].combine_chunks().take(pa.array(pick)),
                "ids": out_ids,
                "sizes": tb.lists(sizes, sizes_per_row[pick]),
                "counts": tb.lists(np.zeros(0, np.int32), np.zeros(len(pick), np.int64)),
                "keys": tb.lists(keys[shared], kept[pick]),
                "seen": tb.lists(seen[shared], kept[pick]),
            }
        )

    def gather(group: pa.Table) -> pa.Table:
        ids, _ = tb.flat(group["ids"], np.int64)
        sizes, sizes_per_row = tb.flat(group["sizes"], np.int32)
        _, ids_per_row = tb.flat(group["ids"], np.int64)
        is_list = np.repeat(sizes_per_row > 0, ids_per_row)
        doc_ids, rows = ids[is_list], ids[~is_list]
        keys, _ = tb.flat(group["keys"], np.int64)
        seen, _ = tb.flat(group["seen"], np.int32)
        order = np.lexsort((keys, seen, rows))
        per_doc = np.bincount(rows, minlength=len(doc_ids))
        return pa.table(
            {
                key: pa.array(doc_ids, mask=doc_ids == np.iinfo(np.int64).max),
                "size": pa.array(sizes),
                "keys": tb.lists(keys[order], per_doc),
                "seen": tb.lists(seen[order], per_doc),
            }
        )

    return (
        docs.select(F.col(key).cast("long"), F.col(text).cast("string"))
        .mapInArrow(deal, _POSTINGS)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: tb.released(count, bucket), _POSTINGS)
        .groupBy("block")
        .applyInArrow(gather, f"`{key}` long, size int, keys array<long>, seen array<int>")
    )
