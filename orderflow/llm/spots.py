"""Fingerprints of documents from the words that follow common words.

Every common word (an anchor) starts a chain with the next content words after it. Such
chains come from running text, hardly from menus, tables or numbers, and an edit changes
only the chains around it. Where no common word stood for ``STRETCH`` words, as in languages
outside the list, every word starts a chain. The hashed chains of a text are its signature set; two texts are as
alike as the Jaccard index of their sets.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import textblocks as tb
from orderflow.llm.ngram_join import similar_documents

CHAIN = 2
STRETCH = 8  # words
PART_BYTES = 16 << 20

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "das dem den der des die ein eine für ist mit nicht sie und von werden zu "
    "au aux dans des du elle en est et il la le les par pas pour que qui un une vous "
    "al como con de del el en es las lo los no para por que se su una y"
)

# ASCII punctuation parts words here, so that "end." and "end" are one word.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def _hash_words(words: list[str]) -> np.ndarray:
    _, _, data, offsets = next(tb.blocks(pa.array(words)))
    return np.unique(tb.word_hashes(data, offsets)[0])


_ANCHOR_HASHES = _hash_words(ANCHORS.split())


def chains(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct chain hashes (32 bits) per row of a block, sorted by row and hash.

    Words with no anchor among the last ``STRETCH`` words of their text are anchors too. A
    text without words has its bytes as one.
    """
    words, rows = tb.word_hashes(_PLAIN[data], offsets)
    n = len(offsets) - 1
    anchor = np.isin(words, _ANCHOR_HASHES)
    place = np.arange(len(words))
    latest = np.maximum.accumulate(np.where(anchor, place, -STRETCH))
    plain = (place - latest >= STRETCH) | (rows[np.maximum(latest, 0)] != rows)
    content = np.flatnonzero(~anchor)
    start = np.flatnonzero(anchor | plain)
    value = words[start] * np.uint64(3)
    at = np.searchsorted(content, start, side="right")
    for k in range(CHAIN):
        there = at + k < len(content)
        spot = content[np.minimum(at + k, len(content) - 1)] if len(content) else np.zeros(len(start), int)
        there &= rows[spot] == rows[start] if len(rows) else False
        value += np.where(there, words[spot] if len(words) else 0, np.uint64(0)) * tb.SHINGLE_FACTORS[k]
    owner = rows[start]
    for row in np.flatnonzero((np.bincount(rows, minlength=n) == 0) & (np.diff(offsets) > 0)):
        whole = hashlib.sha1(data[offsets[row] : offsets[row + 1]].tobytes()).digest()
        value, owner = np.append(value, np.uint64(int.from_bytes(whole[:8], "big"))), np.append(owner, row)
    both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (tb.mix(value) >> np.uint64(32)))
    return both & np.uint64(0xFFFFFFFF), (both >> np.uint64(32)).astype(np.int64)


def signature_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted signature set of every text."""
    found: list[np.ndarray] = []
    for first, end, data, offsets in tb.blocks(texts):
        values, rows = chains(data, offsets)
        found += np.split(values.astype("<u4"), np.searchsorted(rows, np.arange(1, end - first)))
    return found


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard index of two signature sets; 0 at once if their sizes rule ``least`` out.

    Two empty sets are alike.
    """
    if not len(a) and not len(b):
        return 1.0
    small, large = sorted((len(a), len(b)))
    if small < least * large or not small:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(a) + len(b) - shared)


def encode(signatures: np.ndarray) -> str:
    """A signature set as text: base64 of its sorted 32-bit values."""
    return base64.b64encode(signatures.tobytes()).decode()


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column. Equal texts have equal ones; null counts as empty."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(s) for s in signature_sets(pa.array(texts, pa.large_string()))], dtype=object)

    return run(text.cast("string"))


def similar_by_spots(docs: DataFrame, threshold: float = 0.75, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of documents whose signature sets reach ``threshold``, with ``key, n_signatures, component_id``.

    Sets are partitioned by length, as only lengths within the threshold can match.
    """
    found = similar_documents(docs, threshold, text=text, key=key, kernel=chains)
    return found.withColumnRenamed("n_shingles", "n_signatures")


def neighbour_parts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` cut into ranges of ``key``, each with the first rows of the next as ``ahead``.

    The last range is followed by the first. Only the cuts and one key per range reach the
    driver. Null keys come last.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)
    cuts = docs.approxQuantile(key, [k / parts for k in range(1, parts)], 0.1 / parts)
    bounds = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), side="right"))

    rank = F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1))
    placed = docs.withColumn("_rank", rank).withColumn("_part", part_of("_rank"))
    first = dict(placed.groupBy("_part").agg(F.min("_rank")).collect())
    order = sorted(first)
    before = spark.createDataFrame(
        [(p, first[p], order[k - 1]) for k, p in enumerate(order)], "_own int, _first long, _before int"
    )
    found = placed.join(F.broadcast(before), F.col("_part") == F.col("_own"))
    here = F.struct(F.col("_part").alias("part"), F.lit(False).alias("ahead"))
    there = F.struct(F.col("_before").alias("part"), F.lit(True).alias("ahead"))
    copies = F.explode(F.when(F.col("_rank") == F.col("_first"), F.array(here, there)).otherwise(F.array(here)))
    return found.select(*docs.columns, "_rank", copies.alias("_to")).select(*docs.columns, "_rank", "_to.*")


def fingerprint_edits_job(spark: SparkSession, root: str) -> DataFrame:
    """How fingerprints of ``documents`` stand an edit, and how they tell neighbours apart.

    The edit replaces the last half of a text by the start of the next document's. Rows that
    repeat an id follow each other in text order.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("ahead", "ascending"), ("_rank", "ascending"), ("text", "ascending")])
        own = group.num_rows - int(np.asarray(group["ahead"]).sum())
        texts = group["text"].slice(0, own + 1).to_pylist()
        columns: dict[str, list] = {name: [] for name in ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")}
        step = 512
        for at in range(0, own, step):
            some = texts[at : min(at + step, own) + 1]
            edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(some, some[1:])]
            sets, edited_sets = signature_sets(pa.array(some, pa.large_string())), signature_sets(pa.array(edited, pa.large_string()))
            columns["n_chars"] += [len(t) for t in some[:-1]]
            columns["edited_sha256"] += [hashlib.sha256(t.encode()).hexdigest() for t in edited]
            columns["fingerprint"] += [encode(s) for s in sets[:-1]]
            columns["edited_fingerprint"] += [encode(s) for s in edited_sets]
            columns["near_edited"] += [likeness(a, b) for a, b in zip(sets, edited_sets)]
            columns["near_next"] += [likeness(a, b) for a, b in zip(sets, sets[1:])]
        return pa.table({"doc_id": group["doc_id"].slice(0, own), **columns})

    return (
        neighbour_parts(docs, "doc_id", "text")
        .groupBy("part")
        .applyInArrow(
            compare,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
            " near_edited double, near_next double",
        )
    )
