"""Exact nearest vectors by inner product, with pivots to rule candidates out.

Vectors and queries meet in cells, one per block of vectors and block of queries. In a cell,
distances to a table of pivots are computed once. For a query ``q`` and a vector ``v`` the
triangle inequality gives ``|d(q,p) - d(v,p)| <= d(q,v)`` for every pivot ``p``, and the largest
of these lower bounds caps the inner product, ``(|q|^2 + |v|^2 - d(q,v)^2) / 2``. Candidates
are scored in the order of that cap, until the next one cannot reach the k-th best score.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm import textblocks as tb
from orderflow.sources.scratch import Scratch

TOP = 5
SCALE = 256
PIVOTS = 32
CELL_VECTORS = 16_384
CELL_QUERIES = 2_048
FIRST_LOOK = 64


def nearest(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, query: np.ndarray, own: int, table: tuple, top: int) -> list:
    """The ``top`` best ``(score, id)`` for one query, ties to the smaller id."""
    pivots, squares, distances = table
    length = float(query @ query)
    to_pivots = np.sqrt(((pivots - query) ** 2).sum(1)).astype(np.float32)
    bound = np.zeros(len(vectors), np.float32)
    for k, column in enumerate(distances):
        np.maximum(bound, np.abs(column - to_pivots[k]), out=bound)
    # Distances are rounded, so the bound gives way a little.
    near = np.maximum(bound.astype(np.float64) * (1 - 1e-5) - 1e-3, 0)
    cap = (length + squares - near**2) / 2 + 0.5
    cap[rows == own] = -np.inf
    look, done = FIRST_LOOK + top, np.zeros(0, np.int64)
    scores = np.zeros(0)
    while True:
        look = min(look, len(cap))
        order = np.argpartition(-cap, look - 1)[:look] if look < len(cap) else np.arange(len(cap))
        order = order[np.isfinite(cap[order])]
        done, scores = order, vectors[order] @ query
        if look == len(cap):
            break
        least = np.partition(scores, len(scores) - top)[len(scores) - top] if len(scores) >= top else -np.inf
        reach = int((cap >= least).sum())
        if reach <= look:
            break
        look = reach
    best = np.lexsort((ids[done], -scores))[:top]
    return [(int(scores[k]), int(ids[done[k]])) for k in best]


def top_vectors(
    table: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For every row where ``is_query`` holds, the ``top`` other rows: ``query_id, rank, key, score``.

    Components count as ``floor(scale * x)``, so scores are whole. Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do rows without a key.
    Repeated rows are rows of their own. Vectors must have one length.
    """
    scratch = Scratch(table.sparkSession, "topk")
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = scratch.store(
        table.where(F.col(key).isNotNull() & (F.size(vector) > 0) & sound).select(
            F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
            whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "rows",
    )
    width = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total, asking = rows.count(), rows.where("asks").count()
    across, down = max(width, -(-total // CELL_VECTORS)), max(1, -(-asking // CELL_QUERIES))
    spot = F.xxhash64("row")
    own_x, own_y = F.pmod(spot, F.lit(across)).cast("int"), F.pmod(spot, F.lit(down)).cast("int")
    data = rows.select(own_x.alias("x"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("y"), "row", "id", "v")
    queries = rows.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("x"), own_y.alias("y"), "row", "id", "v"
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            vectors = tb.flat(left["v"], np.float64)[0].reshape(left.num_rows, -1)
            asked = tb.flat(right["v"], np.float64)[0].reshape(right.num_rows, -1)
            ids, at = left["id"].to_numpy(), left["row"].to_numpy()
            pivots = vectors[np.linspace(0, len(vectors) - 1, min(PIVOTS, len(vectors))).astype(int)]
            squares = (vectors**2).sum(1)
            distances = [np.sqrt(((vectors - p) ** 2).sum(1)).astype(np.float32) for p in pivots]
            for row, query_id, q in zip(right["row"].to_pylist(), right["id"].to_pylist(), asked, strict=True):
                best = nearest(vectors, ids, at, q, row, (pivots, squares, distances), top)
                found += [(row, query_id, vec, score) for score, vec in best]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["row", "query_id", "vec_id", "score"])

    best = data.groupBy("x", "y").cogroup(queries.groupBy("x", "y")).applyInArrow(
        search, "row long, query_id long, vec_id long, score long"
    )
    ranked = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", ranked).where(F.col("rank") <= top).select("query_id", "rank", F.col("vec_id").alias(key), "score")


def top_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings``."""
    return top_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
