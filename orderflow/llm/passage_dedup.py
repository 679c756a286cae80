"""Remove passages that stand earlier in the corpus, byte by byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.

Not all suffixes need an index. The least hash of the short strings in a window of
``LENGTH`` bytes is its anchor; equal windows have equal anchors, and about one position in 32
is one. Anchors that occur once in the corpus are done. Windows of the others go to the
shard of their anchor, where equal windows must meet. Of equal runs of windows within a block
of documents only the earliest does; the others are known to go, so a line in very many
documents sends a shard one run per block.

A shard takes its windows in document order, in batches, and keeps a logarithmic family of
suffix arrays. Every batch gets an array, sorted as far as ``LENGTH`` bytes count, that is by
the fingerprint of the window; it is scanned against the arrays kept so far, which tells the
windows that stood earlier. Then it joins them, and arrays of equal size are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import textblocks as tb
from orderflow.llm.repeats import bucket_count, repeated_keys
from orderflow.sources.scratch import Scratch

LENGTH = 100
REACH = 64  # anchors are sought among this many starts, a power of two
BATCH = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, n), out=total[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), n - length + 1)
    return tb.mix((total[length:] - total[:-length]) * back)


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor hash, row."""
    short = fingerprints(data, LENGTH - REACH + 1)
    if len(short) < REACH:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    least = (short & ~_PLACE) | np.arange(len(short), dtype=np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    # Windows that run over the end of their text do not exist.
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[1:][rows])
    anchor = (least[windows] & _PLACE).astype(np.int64)
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(windows) != 1))[: len(windows)]
    first = np.flatnonzero(new)
    return windows[first], np.diff(np.append(first, len(windows))), short[anchor[first]], rows[windows[first]]


class SuffixFamily:
    """Sorted arrays of window fingerprints whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, windows: np.ndarray) -> np.ndarray:
        """Which of ``windows``, in document order, stood earlier: in the family or in this batch."""
        order = np.argsort(windows, kind="stable")
        ranked = windows[order]
        seen = np.append(False, ranked[1:] == ranked[:-1])[: len(ranked)]
        for level in self.levels:
            at = np.searchsorted(level, ranked)
            seen |= level[np.minimum(at, len(level) - 1)] == ranked
        merged = ranked[~seen]
        while self.levels and len(merged) and len(self.levels[-1]) <= 2 * len(merged):
            merged = np.concatenate([self.levels.pop(), merged])
            merged.sort(kind="stable")
        if len(merged):
            self.levels.append(merged)
        out = np.empty(len(windows), bool)
        out[order] = seen
        return out


def repeated_spans(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, digest, spans``: byte ranges of earlier strings, for documents that have some.

    ``docs`` has ``doc_id, digest, text``, where ``digest`` tells texts that share an id apart.
    """
    buckets = bucket_count(docs, "text")

    def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return anchor_runs(data, offsets)[2:]

    # By digest, as rows without an id and texts that share one have anchors of their own.
    shared = repeated_keys(docs, anchors, key="digest").where(F.size("keys") > 0)
    shared = scratch.store(shared.groupBy("digest").agg(F.flatten(F.collect_list("keys")).alias("keys")), "shared")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "doc_id", "digest", "start", "windows", "bytes"]
        for batch in batches:
            keys, per_row = tb.flat(batch.column(3), np.int64)
            ids, digests = (batch.column(k).to_numpy() for k in range(2))
            ends = np.cumsum(per_row)
            for first, end, data, offsets in tb.blocks(batch.column(2)):
                start, count, anchor, rows = anchor_runs(data, offsets)
                known = np.unique(keys[ends[first] - per_row[first] : ends[end - 1]])
                keep = np.isin(anchor.view(np.int64), known)
                start, count, anchor, rows = start[keep], count[keep], anchor[keep], rows[keep]
                place = np.stack([ids[rows + first], digests[rows + first], start - offsets[rows]])
                order = np.lexsort(place[::-1])
                # Rows that repeat both id and text are one document.
                order = order[np.append(True, (np.diff(place[:, order]) != 0).any(0))[: len(order)]]
                start, count, anchor, rows = start[order], count[order], anchor[order], rows[order]
                earlier: set[bytes] = set()
                texts: list[bytes | None] = []
                for s, c in zip(start.tolist(), count.tolist(), strict=True):
                    run = data[s : s + c + LENGTH - 1].tobytes()
                    texts.append(None if run in earlier else run)
                    earlier.add(run)
                # Runs without text are decided; they only pass through, spread by document.
                decided = np.array([t is None for t in texts], bool)
                home = np.where(decided, digests[rows + first].view(np.uint64), anchor) % np.uint64(buckets)
                owner = pa.array(rows + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(home.astype(np.int32)), batch.column(0).take(owner),
                        batch.column(1).take(owner), pa.array(start - offsets[rows]), pa.array(count), pa.array(texts, pa.binary()),
                    ],
                    names=names,
                )

    def scan(group: pa.Table) -> pa.Table:
        decided = group.filter(pc.is_null(group["bytes"]))
        stop = pc.add(pc.add(decided["start"], decided["windows"]), LENGTH - 1)
        decided = decided.select(["doc_id", "digest", "start"]).append_column("stop", stop)
        group = group.filter(pc.is_valid(group["bytes"]))
        if not len(group):
            return decided
        group = group.combine_chunks().sort_by([(c, "ascending") for c in ("doc_id", "digest", "start")])
        # Rows that repeat both id and text are one document.
        place = np.stack([group[c].to_numpy() for c in ("doc_id", "digest", "start")])
        group = group.filter(pa.array(np.append(True, (place[:, 1:] != place[:, :-1]).any(0)))).combine_chunks()
        family, found = SuffixFamily(), []
        count = group["windows"].to_numpy()
        cuts = np.append(np.searchsorted(np.cumsum(count), np.arange(0, count.sum(), BATCH), side="left"), len(count))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            data = np.frombuffer(b"".join(group["bytes"].slice(a, b - a).to_pylist()), np.uint8)
            sizes = count[a:b]
            offset = np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1)
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            seen = family.add(fingerprints(data, LENGTH)[np.repeat(offset, sizes) + within])
            entry = np.repeat(np.arange(a, b), sizes)
            hit = np.flatnonzero(seen)
            new = np.append(True, (np.diff(hit) != 1) | (entry[hit][1:] != entry[hit][:-1]))[: len(hit)]
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(hit)))
            found.append((entry[hit[first]], within[hit[first]], length))
        entry, at, length = (np.concatenate(x) for x in zip(*found, strict=True))
        start = group["start"].to_numpy()[entry] + at
        rows = pa.array(entry)
        met = pa.table(
            {
                "doc_id": group["doc_id"].take(rows), "digest": group["digest"].take(rows),
                "start": start, "stop": start + length + LENGTH - 1,
            }
        )
        return pa.concat_tables([decided, met])

    return (
        docs.join(shared, "digest")
        .select("doc_id", "digest", "text", "keys")
        .mapInArrow(cut, "bucket int, doc_id long, digest long, start long, windows long, bytes binary")
        .groupBy("bucket")
        .applyInArrow(scan, "doc_id long, digest long, start long, stop long")
        .groupBy("doc_id", "digest")
        .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def remove_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key, n_bytes, spans, kept``.

    ``kept`` holds the remaining bytes and ``spans`` the removed runs as ``(start, stop)``. A
    null text is empty. A document equal to an earlier one of ``LENGTH`` bytes or more goes
    whole. Rows that repeat both id and text are one document and get the same result; texts
    that share an id are documents of their own. Rows without an id come last.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    last = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(last.alias("doc_id"), F.xxhash64(body).alias("digest"), body.alias("text"))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = rows.select("doc_id", "digest").join(first, "digest").where("doc_id > first").select("doc_id", "digest").distinct()
    copies = scratch.store(copies.withColumn("copy", F.lit(True)), "copies")
    single = rows.join(copies.drop("copy"), ["doc_id", "digest"], "left_anti")
    spans = scratch.store(repeated_spans(single, scratch), "spans")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, removed, kept = [], [], [], []
            for doc_id, content, copy, found in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                data = content.encode()
                runs: list[list[int]] = []
                for span in [{"start": 0, "stop": len(data)}] if copy and len(data) >= LENGTH else found or []:
                    if runs and span["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span["stop"])
                    else:
                        runs.append([span["start"], span["stop"]])
                edges = [0, *(x for run in runs for x in run), len(data)]
                ids.append(None if doc_id == 2**63 - 1 else doc_id)
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                names=[key, "n_bytes", "spans", "kept"],
            )

    marks = spans.join(copies, ["doc_id", "digest"], "full")
    return (
        rows.join(marks, ["doc_id", "digest"], "left")
        .select("doc_id", "text", "copy", "spans")
        .mapInArrow(keep, f"`{key}` long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")
    )


def passage_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every row of ``documents`` without the passages that stand earlier."""
    found = remove_passages(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
