"""Connected components of a link table, and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.sources.storage import scratch_folder


ROW_GROUP_BYTES = 16 << 20  # what a task holds of each file that it writes


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once under the shared checkpoint folder and read back, so
    later steps neither repeat its work nor depend on a lost executor."""
    path = scratch_folder(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's neighbours to the smallest node around it.

    `links` holds (a, b) with a > b. First each node hands its larger
    neighbours to its minimum, then each node does so with its smaller ones;
    repeated, every component becomes one star. The minima are aggregated and
    joined back, so a node with very many links is split over tasks.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.filter("a > b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (two long columns): root is the
    smallest node reachable. Self-links and repeated links do no harm."""
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = stored(_stars(links), "stars")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
