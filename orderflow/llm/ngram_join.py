"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

A document is the set of its distinct shingles of five words. Two documents link when
``intersection >= threshold * union``; every link is found, none is estimated.

1. Shingles that occur in one document only cannot be shared, so they are counted but
   dropped (``repeats.repeated_keys``). Documents left with too few are done.
2. Documents with equal sets form one class; only its representative goes on.
3. A class's rarest shingles form its prefix: two similar sets must share one of them. Each
   prefix shingle and size band is a tile. Bands are a factor ``1 / threshold`` wide, so a
   partner is in the same band or the next. Of tiles with the same members only one is kept.
4. Every class is first compared with the smallest members of its tiles. That joins a group of
   copies with as many comparisons as it has members, however large it is.
5. Only tiles whose members are still in different components compare them all, in blocks.

Every comparison first bounds the overlap from above with hashed bitmap signatures: with
parity bitmaps, ``overlap <= (|A| + |B| - bits(A xor B)) / 2``. Pairs that could still reach
the threshold intersect their sorted arrays exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import textblocks as tb
from orderflow.llm.components import connected_components
from orderflow.llm.repeats import Kernel, repeated_keys
from orderflow.sources.scratch import Scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TILE_MEMBERS = 1024
LOW_TILES = 8
FIRST_HEADS = 3
NO_PAIRS = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def bitmap(keys: np.ndarray, size: int) -> np.ndarray:
    """Parity signature of a set: bit ``h mod width`` flips once per key; 8 to 16 bits per shingle."""
    width = max(64, 1 << (8 * size - 1).bit_length())
    spots, times = np.unique(tb.mix(keys.view(np.uint64)) & np.uint64(width - 1), return_counts=True)
    bits = np.zeros(width, np.uint8)
    bits[spots[times % 2 == 1].astype(np.int64)] = 1
    return np.packbits(bits)


def fold(bits: np.ndarray, width: int) -> np.ndarray:
    """The signature of the same set with fewer bits (rows of ``bits`` are signatures)."""
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def reaches(shared: np.ndarray, sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """``shared / (sizes - shared) >= ratio`` in whole numbers; ``sizes`` is ``|A| + |B|``."""
    return shared * (ratio.denominator + ratio.numerator) >= ratio.numerator * sizes


def _verify(pairs: DataFrame, sets: DataFrame, ratio: Fraction, scratch: Scratch, name: str) -> DataFrame:
    """The pairs ``a, b`` that link: first bounded by their bitmaps, then intersected exactly."""

    def sides(left: DataFrame, column: str) -> DataFrame:
        own = sets.select(F.col("node").alias("node"), "size", column, F.size("keys").alias("held"))
        a = own.select(F.col("node").alias("a"), F.struct("size", "held", F.col(column).alias("v")).alias("x"))
        b = own.select(F.col("node").alias("b"), F.struct("size", "held", F.col(column).alias("v")).alias("y"))
        return left.join(a, "a").join(b, "b").select("a", "b", "x", "y")

    def check(exact: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, y = batch.column("x"), batch.column("y")
                shared = np.empty(len(batch), np.int64)
                xs, ys = x.field("v"), y.field("v")
                held = x.field("held").to_numpy().astype(np.int64) + y.field("held").to_numpy()
                for k in range(len(batch)):
                    if exact:
                        u, v = xs[k].values.to_numpy(), ys[k].values.to_numpy()
                        shared[k] = len(np.intersect1d(u, v, assume_unique=True))
                    else:
                        u = np.frombuffer(xs[k].as_buffer(), np.uint8)[None]
                        v = np.frombuffer(ys[k].as_buffer(), np.uint8)[None]
                        width = min(u.shape[1], v.shape[1])
                        shared[k] = (held[k] - int(np.bitwise_count(fold(u, width) ^ fold(v, width)).sum())) // 2
                total = x.field("size").to_numpy().astype(np.int64) + y.field("size").to_numpy()
                yield batch.filter(pa.array(reaches(shared, total, ratio))).select(["a", "b"])

        return run

    near = sides(pairs, "bits").mapInArrow(check(False), "a long, b long")
    return scratch.store(sides(near, "keys").mapInArrow(check(True), "a long, b long"), name)


def _distinct_tiles(tiles: DataFrame) -> DataFrame:
    """``tile, head, members`` of the tiles with several members, one tile for each set of members.

    The shingles of a passage that documents share have tiles with the same members. Comparing
    them once is enough. The lowest tile is kept, as ``_cross_pairs`` has the lowest report a pair.
    """
    return (
        tiles.groupBy("tile")
        .agg(
            F.min("node").alias("head"),
            F.count(F.lit(1)).alias("members"),
            F.bit_xor(F.xxhash64("node")).alias("all"),
        )
        .where("members > 1")
        .groupBy("head", "members", "all")
        .agg(F.min("tile").alias("tile"))
        .select("tile", "head", "members")
    )


def _still_apart(tiles: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``tile, node, component, members`` for the tiles that ``links`` leave in several components."""
    placed = tiles.join(connected_components(links, scratch), "node", "left").select(
        "tile", "node", F.coalesce("component", "node").alias("component")
    )
    range_of = [F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("members")]
    apart = placed.groupBy("tile").agg(*range_of).where("lo != hi").select("tile", "members")
    return placed.join(apart, "tile")


def _other_heads(tiles: DataFrame) -> DataFrame:
    """Pairs of every node with a few members of other components, drawn by hash from its tiles."""
    draw = F.xxhash64("tile", "node")
    heads = tiles.groupBy("tile").agg(F.min_by("node", draw).alias("head"), F.min_by("component", draw).alias("of"))
    drawn = F.transform(F.collect_set("head"), lambda h: F.struct(F.xxhash64("node", h), h.alias("head")))
    return (
        tiles.join(heads, "tile")
        .where("component != of")
        .groupBy("node")
        .agg(F.slice(F.array_sort(drawn), 1, FIRST_HEADS).alias("heads"))
        .select("node", F.explode("heads.head").alias("head"))
        .select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b"))
        .distinct()
    )


def _cross_pairs(members: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Pairs of one tile in different components whose bitmaps allow a link.

    A tile of more than ``TILE_MEMBERS`` is cut into blocks, and every pair of blocks is a
    group of its own, so no task holds a whole hot tile. Members that share many tiles meet in
    each; the lowest tile they share reports them, as far as their lowest tiles tell it.
    """
    cut = F.ceil(F.col("members") / TILE_MEMBERS).cast("int")
    spread = (
        members.join(sets.select("node", "size", F.size("keys").alias("held"), "bits", F.slice("tiles", 1, LOW_TILES).alias("low")), "node")
        .withColumn("cut", cut)
        .withColumn("own", F.pmod(F.xxhash64("node"), "cut").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cut") - 1)))
        .select(
            "tile", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
            "node", "component", "size", "held", "bits", "low",
        )
    )
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        own, tile, none = group["own"].to_numpy(), group["tile"][0].as_py(), np.iinfo(np.int64).max
        values, counts = tb.flat(group["low"], np.int64)
        low = np.full((len(counts), LOW_TILES), none)
        low[np.arange(LOW_TILES) < counts[:, None]] = values
        size, held = group["size"].to_numpy().astype(np.int64), group["held"].to_numpy().astype(np.int64)
        component = group["component"].to_numpy()
        raw = [np.frombuffer(b, np.uint8)[None] for b in group["bits"].to_pylist()]
        width = min(r.shape[1] for r in raw)
        bits = np.concatenate([fold(r, width) for r in raw])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(len(own)):
            rest = np.arange(k + 1, len(own))
            if i != j:
                rest = rest[own[rest] != own[k]]
            rest = rest[component[rest] != component[k]]
            shared = (held[rest] + held[k] - np.bitwise_count(bits[rest] ^ bits[k]).sum(1, dtype=np.int64)) // 2
            shared = np.minimum(shared, np.minimum(held[rest], held[k]))
            rest = rest[reaches(shared, size[rest] + size[k], ratio)]
            if not len(rest):
                continue
            common = np.where(np.isin(low[rest], low[k]), low[rest], none).min(1, initial=none)
            rest = rest[(common == none) | (common == tile)]
            found.append((np.full(len(rest), k), rest))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else NO_PAIRS
        nodes = group["node"].to_numpy()
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return (
        spread.groupBy("tile", "i", "j")
        .applyInArrow(compare, "a long, b long")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    text: str = "text",
    key: str = "doc_id",
    kernel: Kernel | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``key`` reachable over links, the row's own included.
    A-Z count as lower case; words are runs of anything but ASCII white space. Null, empty
    and blank texts have no shingles and link with nothing. Rows that repeat a key are
    documents of their own. A row without a key takes part but never names a component with
    keyed members. Other columns of ``docs`` are ignored. ``kernel`` replaces word shingles by
    other sets of 64-bit keys.
    """
    ratio = Fraction(threshold).limit_denominator(1000)
    scratch = Scratch(docs.sparkSession, "similar")

    def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tb.shingle_hashes(*tb.word_hashes(data, offsets), words)

    # The prefix holds one shingle more than a partner may miss; unshared ones stand first in it.
    needed = F.ceil(F.col("size") * F.lit(ratio.numerator) / F.lit(ratio.denominator))
    profiles = repeated_keys(docs, kernel or shingles, text, key).withColumn("held", F.size("keys"))
    profiles = scratch.store(
        profiles.select(
            F.col(key).alias("id"),
            "size",
            F.when((F.col("size") > 0) & (F.col("held") >= needed), F.col("keys")).alias("keys"),
        ),
        "profiles",
    )
    able = profiles.where("keys IS NOT NULL").select(
        "id",
        "size",
        "keys",
        F.xxhash64("keys").alias("d1"),
        # A set that holds an unshared shingle equals no other, so its class is its own.
        F.xxhash64(F.reverse("keys"), F.when(F.size("keys") < F.col("size"), F.col("id"))).alias("d2"),
    )
    last = F.lit(2**63 - 1)
    members = able.select("id", "size", "d1", "d2")
    classes = scratch.store(
        members.groupBy("d1", "d2")
        .agg(F.min(F.coalesce("id", last)).alias("id"))
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )

    @F.pandas_udf("binary")
    def signature(keys: pd.Series, sizes: pd.Series) -> pd.Series:
        return keys.combine(sizes, lambda k, n: bitmap(np.asarray(k, np.int64), int(n)).tobytes())

    band = F.floor(F.log("size") / F.lit(-math.log(threshold)) + F.lit(1e-9)) if threshold < 1 else F.col("size")
    prefix = F.slice("keys", F.lit(1), (F.size("keys") + 1 - needed).cast("int"))
    in_band = F.transform(prefix, lambda k: F.xxhash64(k, band))
    in_next = F.transform(prefix, lambda k: F.xxhash64(k, band + 1))
    sets = scratch.store(
        able.withColumn("id", F.coalesce("id", last))
        .join(classes, ["d1", "d2", "id"])
        .dropDuplicates(["node"])
        .select(
            "node",
            "size",
            signature("keys", "size").alias("bits"),
            F.array_sort(F.array_union(in_band, in_next)).alias("tiles"),
            F.array_sort("keys").alias("keys"),
        ),
        "sets",
    )
    tiles = sets.select("node", F.explode("tiles").alias("tile"))
    tiles = scratch.store(tiles.join(_distinct_tiles(tiles), "tile"), "tiles")
    links = _verify(
        tiles.where("node != head")
        .groupBy(F.col("node").alias("b"))
        .agg(F.slice(F.array_sort(F.collect_set("head")), 1, FIRST_HEADS).alias("heads"))
        .select(F.explode("heads").alias("a"), "b"),
        sets, ratio, scratch, "links",
    )
    tiles = scratch.store(_still_apart(tiles.select("tile", "node"), links, scratch), "apart")
    links = links.union(_verify(_other_heads(tiles), sets, ratio, scratch, "second"))
    crossing = _cross_pairs(_still_apart(tiles.select("tile", "node"), links, scratch), sets, ratio)
    more = _verify(crossing, sets, ratio, scratch, "more")
    final = connected_components(links.union(more), scratch)
    whole = classes.join(final, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = whole.groupBy("component").agg(F.min("id").alias("found"))
    of_class = scratch.store(whole.join(named, "component").select("d1", "d2", "found"), "named")
    scratch.drop("classes", "sets", "tiles", "apart", "links", "second", "more")
    grouped = members.join(of_class, ["d1", "d2"]).select("id", "size", "found")
    rest = profiles.where("keys IS NULL").select("id", "size", F.col("id").alias("found"))
    return grouped.union(rest).select(
        F.col("id").alias(key),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("found") < last, F.col("found")).alias("component_id"),
    )


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
