"""A stored Bloom filter of the event keys in the webhook log.

Most events that come in are new. The filter tells so at two bytes per logged key; only keys
that it can't rule out are looked up in the log itself, so no verdict rests on the filter alone.

A key belongs to one block of 32,768 bits, the size of Spark's bitmaps, and sets ``HASHES`` bits
there. Every part of the log has a filter of its own with as many blocks as its keys need, so the
filter grows with the log and never fills up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.sources.derived import follow
from orderflow.sources.tables import Workspace

BLOCK_BITS = 1 << 15
KEYS_PER_BLOCK = 2048
HASHES = 4
KEY = ["source", "event_id"]


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(blocks))


def _places() -> Column:
    """The bits of a key within its block."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(k), *KEY), F.lit(BLOCK_BITS)) for k in range(HASHES)])


def key_filter(log: DataFrame) -> DataFrame:
    """``blocks, block, bits``: the filter of all keys of ``log``, a row for every block in use."""
    blocks = log.count() // KEYS_PER_BLOCK + 1
    placed = log.select(_block(blocks).alias("block"), F.explode(_places()).alias("place"))
    bits = placed.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))
    return bits.select(F.lit(blocks).cast("long").alias("blocks"), "block", "bits")


def logged_keys(ws: Workspace) -> DataFrame:
    """The filter of the workspace's whole log; only files logged since the last call are read."""
    return follow(ws, "webhook_log", "logged_keys", key_filter, ["blocks", "block"], mergeable=False)


def maybe_logged(keys: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct ``source, event_id`` of ``keys`` that the filter ``seen`` does not rule out."""
    sizes = [r["blocks"] for r in seen.select("blocks").distinct().collect()]
    if not sizes:
        return keys.select(*KEY).where(F.lit(False))
    homes = F.array(*[F.struct(F.lit(n).cast("long").alias("blocks"), _block(n).alias("block")) for n in sizes])

    def is_set(place: Column) -> Column:
        byte = F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1

    return (
        keys.select(*KEY, _places().alias("_places"), F.explode(homes).alias("_home"))
        .select(*KEY, "_places", "_home.*")
        .join(seen, ["blocks", "block"])
        .where(F.forall("_places", is_set))
        .select(*KEY)
        .distinct()
    )
