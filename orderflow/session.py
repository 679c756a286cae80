"""Spark session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamp text and dates, adaptive
# execution for partition coalescing and skewed joins.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings for a large cluster (hundreds of executors, tables of many terabytes).
# Shuffles start wide and adaptive execution coalesces them to ~256 MB partitions, so
# no single partition count has to fit both the biggest and the smallest stage; skewed
# join partitions over 5x the median are split; scans read 256 MB splits; a join side
# is broadcast only when its measured size is under 64 MB.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
}


def build_session(
    master: str | None = None, app_name: str = "orderflow", large_cluster: bool = False, **conf: str
) -> SparkSession:
    """A session with the required settings; extra settings override them.

    ``large_cluster`` adds ``LARGE_CLUSTER_CONF``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    preset = LARGE_CLUSTER_CONF if large_cluster else {}
    for key, value in {**REQUIRED_CONF, **preset, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_required_conf(spark: SparkSession) -> SparkSession:
    """Apply the required runtime settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark
