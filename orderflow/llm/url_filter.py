"""Judge URLs by host and path rules with a cascade of Bloom filters.

A rule such as ``example.net/en/`` fits its host, all subdomains and every path that starts
with its path. So a URL has a short list of keys, host suffix plus path prefix, and the
longest listed key decides.

Whether a key is listed is answered by Bloom filters in a row. The first encodes the listed
keys; the second the keys of the corpus that the first takes for listed by mistake; the
third the listed keys that the second takes for mistakes, and so on until none is left. For
every key that occurs in the corpus the answer is exact, the filters are about as large as
the rule list, and judging is one pass over the URLs without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
DEFAULT = "allow"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and for URLs without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), _CAPITALS, _CAPITALS.lower())
    return host, F.regexp_extract(url, pattern, 2)


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every host suffix with every path prefix of the given lengths, longest first."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.filter(F.array(*[F.lit(n) for n in sorted(set(path_lengths))]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k"))))
    return F.transform(ranked, lambda x: x["k"])


class Bloom:
    """Bits for a set of 64-bit hashes."""

    def __init__(self, hashes: np.ndarray, error: float):
        self.bits = max(64, math.ceil(-len(hashes) * math.log(error) / math.log(2) ** 2))
        self.probes = max(1, round(-math.log2(error)))
        self.words = np.zeros(self.bits // 8 + 1, np.uint8)
        for spot in self._spots(hashes):
            np.bitwise_or.at(self.words, spot >> 3, (1 << (spot & 7)).astype(np.uint8))

    def _spots(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        h = hashes.astype(np.int64).view(np.uint64)
        step = (h >> np.uint64(32)) | np.uint64(1)
        for k in range(self.probes):
            yield ((h + np.uint64(k) * step) % np.uint64(self.bits)).astype(np.int64)

    def test(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for spot in self._spots(hashes):
            found &= (self.words[spot >> 3] >> (spot & 7) & 1).astype(bool)
        return found


def level_hash(level: int, key: Column | str) -> Column:
    """Each level hashes anew, so keys that collide in one part in the next."""
    return F.xxhash64(F.lit(level), key)


def _tester(spark: SparkSession, level: Bloom) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def passes(hashes: pd.Series) -> pd.Series:
        return pd.Series(shared.value.test(hashes.to_numpy(np.int64)))

    return passes


def build_cascade(listed: DataFrame, others: DataFrame, expected_others: int) -> list[Bloom]:
    """Filters that tell ``listed`` from ``others`` (both have a column ``key``) without error.

    ``others`` is the complete universe of unlisted keys; it may hold repeats, and is read
    once. The first filter is sharp enough that about as many of them pass as are listed.
    """
    levels: list[Bloom] = []
    inside, outside = listed, others
    error = min(0.5, max(1e-9, listed.count() / max(1, expected_others)))
    while True:
        level = len(levels)
        hashes = inside.select(level_hash(level, "key").alias("h")).toPandas()["h"].to_numpy(np.int64)
        levels.append(Bloom(hashes, error))
        passes = _tester(outside.sparkSession, levels[-1])
        mistaken = [r[0] for r in outside.where(passes(level_hash(level, "key"))).select("key").distinct().collect()]
        if not mistaken:
            return levels
        inside, outside = outside.sparkSession.createDataFrame([(k,) for k in mistaken], "key string"), inside
        error = 0.5


def is_member(levels: list[Bloom], hashes: list[np.ndarray]) -> np.ndarray:
    """The first level that does not know a key decides: even levels say no, odd ones yes."""
    answer = np.full(len(hashes[0]), len(levels) % 2 == 1)
    open_keys = np.ones(len(hashes[0]), bool)
    for k, (level, h) in enumerate(zip(levels, hashes, strict=True)):
        known = level.test(h)
        answer[open_keys & ~known] = k % 2 == 1
        open_keys &= known
    return answer


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = DEFAULT, url: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` pairs ``host/path`` with ``block`` or ``allow``; the longest that fits wins. A
    URL that no rule fits is not listed: its ``rule`` is null and its verdict ``default``. That
    holds for null and malformed URLs. Columns of these names are replaced.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    lengths = [len(rule) - len(rule.split("/")[0]) for rule, _ in rules]
    parts = pages.withColumn("host", host).withColumn("path", path)
    keyed = parts.withColumn("_keys", url_keys(F.col("host"), F.col("path"), lengths))
    listed = spark.createDataFrame([(r,) for r, _ in rules], "key string")
    # The rule list is in the driver's memory as it is, so it fits a broadcast.
    universe = keyed.select(F.explode("_keys").alias("key")).join(F.broadcast(listed), "key", "left_anti")
    member = build_cascade(listed, universe, 8 * pages.count())
    blocked = spark.createDataFrame([(r,) for r, v in rules if v == "block"], "key string")
    allowed = spark.createDataFrame([(r,) for r, v in rules if v != "block"], "key string")
    action = build_cascade(blocked, allowed, len(rules))
    shared = spark.sparkContext.broadcast((member, action))

    @F.pandas_udf("int")
    def first_listed(*hashes: pd.Series) -> pd.Series:
        sizes = hashes[0].map(len).to_numpy()
        flat = [np.concatenate([np.zeros(0, np.int64), *h]) for h in hashes]
        hit = np.flatnonzero(is_member(shared.value[0], flat)) if len(flat[0]) else np.zeros(0, int)
        rows, at = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit], return_index=True)
        out = np.full(len(sizes), -1)
        out[rows] = hit[at] - (np.cumsum(sizes) - sizes)[rows]
        return pd.Series(out)

    @F.pandas_udf("boolean")
    def is_blocked(*hashes: pd.Series) -> pd.Series:
        return pd.Series(is_member(shared.value[1], [h.to_numpy(np.int64) for h in hashes]))

    def hashed(level: int) -> Column:
        return F.transform("_keys", lambda k: level_hash(level, k))

    found = keyed.withColumn("_at", first_listed(*[hashed(k) for k in range(len(member))]))
    found = found.withColumn("rule", F.when(F.col("_at") >= 0, F.get("_keys", F.col("_at"))))
    block = is_blocked(*[level_hash(k, "rule") for k in range(len(action))])
    return found.withColumn(
        "verdict", F.when(F.col("rule").isNull(), F.lit(default)).when(block, F.lit("block")).otherwise(F.lit("allow"))
    ).drop("_keys", "_at")


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
