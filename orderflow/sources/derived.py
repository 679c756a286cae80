"""Tables that follow an append-only table, extended from its new files only.

A derived table is a set of segments, each computed from some files of its source. A small
published list says which file went into which segment, and only listed segments are read. So a
run that stops halfway leaves the table as it was. Where a listed file has changed or gone, the
table is built anew from all files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.sources.schemas import TABLES
from orderflow.sources.tables import Workspace

MOST_SEGMENTS = 32


def is_followed(ws: Workspace, name: str) -> bool:
    """Whether the derived table ``name`` has been built before."""
    return ws.marts.exists(f"{name}_files")


def follow(
    ws: Workspace,
    source: str,
    name: str,
    derive: Callable[[DataFrame], DataFrame],
    sort_by: list[str],
    mergeable: bool = True,
) -> DataFrame:
    """The derived table ``name``, brought up to date with the workspace's table ``source``.

    ``derive`` turns rows of the source into rows of the derived table, independently of all
    other files. Segments are sorted by ``sort_by``, so lookups skip most of their row groups.
    Beyond ``MOST_SEGMENTS`` they are merged into one, without reading the source again. Where
    that makes no better table, ``mergeable`` is false and the one is derived from all files.
    """
    listing = f"{name}_files"
    files = ws.files(source)
    covered = ws.marts.read(listing) if is_followed(ws, name) else None
    if covered is not None and not covered.join(files, files.columns, "left_anti").isEmpty():
        covered = None
    new = files if covered is None else files.join(covered, files.columns, "left_anti")
    paths = [r["path"] for r in new.select("path").collect()]
    segments = [] if covered is None else [r["segment"] for r in covered.select("segment").distinct().collect()]
    if not paths and segments:
        return ws.marts.read_versions(name, segments)
    if not mergeable and len(segments) >= MOST_SEGMENTS:
        covered, new, segments = None, files, []
        paths = [r["path"] for r in files.select("path").collect()]

    def stage(rows: DataFrame) -> str:
        return ws.marts.stage(name, rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by))[0]

    added = stage(derive(ws.spark.read.schema(TABLES[source]).parquet(*paths)))
    listed = new.withColumn("segment", F.lit(added))
    if covered is not None:
        listed = covered.unionByName(listed)
    segments.append(added)
    if len(segments) > MOST_SEGMENTS:
        segments = [stage(ws.marts.read_versions(name, segments))]
        listed = listed.withColumn("segment", F.lit(segments[0]))
    ws.marts.publish(listing, ws.marts.stage(listing, listed.coalesce(1))[0])
    return ws.marts.read_versions(name, segments)
