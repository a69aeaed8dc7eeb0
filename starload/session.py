"""Session settings the jobs are designed for.

The jobs leave join strategies and partition counts to adaptive query
execution: it broadcasts small dimension snapshots at run time, splits skewed
join partitions (one product holds a large share of order lines) and
coalesces small shuffle partitions. These settings switch that on for a
builder; the checkpoint folder must be a shared one, so it is read from the
configuration and never invented here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    ``shuffle_partitions`` is the starting partition count before adaptive
    coalescing; about one per 128 MiB of the largest shuffled input is a
    good start (for example 8,000 for a 1 TB batch of change rows).
    """
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
