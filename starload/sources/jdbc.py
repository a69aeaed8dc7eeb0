"""Reading change tables from the source database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.schema import EntitySpec, conform


def read_changes_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    spec: EntitySpec,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a change table through a SQL query and bring it to the declared
    change schema.

    Without ``partition_column`` one connection reads everything in one task.
    With a numeric ``partition_column`` of the query (such as the key) and its
    bounds, Spark splits the read into ``num_partitions`` ranges read in
    parallel. Column names are lower-cased before conforming, so the query
    should alias source names to the change schema's (``id``, ``start_lsn``,
    ...).
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is None:
        df = reader.option("query", query).load()
    else:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        df = (
            reader.option("dbtable", f"({query}) src")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
            .load()
        )
    return conform(df.toDF(*[c.lower() for c in df.columns]), spec.change_schema())
