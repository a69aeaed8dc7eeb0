"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every text gets a 64-bit fingerprint: the majority bits of its shingle hashes.
Fingerprints that differ in few bits are linked, and linked documents form one
group.

Each distinct fingerprint is stored with its Hamming distances to reference
fingerprints, the pivots. By the triangle inequality two fingerprints are no
closer than their largest difference in one coordinate, so most pairs are
discarded by subtraction and the rest are verified bit by bit. Pairs meet in an
equality join: fingerprints with at most d different bits agree on two of d + 2
bit blocks.

A large group of near copies has very many links. Fingerprints that stand next
to each other in block order are therefore linked first; the join then only
looks for links between the clusters found so far. No link between different
groups is lost, and the work follows the number of fingerprints.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components, stored
from starload.llm.pieces import text_slices

SEED = 42
PIVOTS = 8
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """SimHash of every text over `size`-word shingles, as unsigned 64-bit
    integers; 0 for a text without words."""
    out = np.zeros(len(texts), np.uint64)
    place = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.translate(LOWER).split()
        if not words:
            continue
        width = min(size, len(words))
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, ">u8").astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones = np.zeros(64)
        for k in range(0, len(bits), 50_000):
            part = bits[k : k + 50_000].astype(np.float32)
            ones += np.ones(len(part), np.float32) @ part
        out[i] = place[2 * ones > len(bits)].sum(dtype=np.uint64)
    return out


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Fingerprint of a text column as a signed long. Null and empty texts have
    fingerprint 0; texts shorter than a shingle are one shingle."""

    @F.arrow_udf("long")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [fingerprints(part, shingle_words) for part in text_slices(batch)]
            yield pa.array(np.concatenate(parts)[: len(batch)].view(np.int64))

    return fingerprint.asNondeterministic()(text)


def _block_masks(max_distance: int) -> list[int]:
    """Bit masks of every two of max_distance + 2 blocks, as signed longs."""
    bounds = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _by_blocks(prints: DataFrame, max_distance: int) -> DataFrame:
    """Every fingerprint once per pair of blocks, with the bits of both."""
    keys = [F.struct(F.lit(i).cast("short").alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(_block_masks(max_distance))]
    return prints.select(F.explode(F.array(*keys)).alias("k"), *prints.columns).select("k.*", *prints.columns)


def _adjacent_links(prints: DataFrame, max_distance: int, reach: int = 2) -> DataFrame:
    """Links between fingerprints up to `reach` places apart in block order."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy()
            for gap in range(1, reach + 1):
                a, b = fp[:-gap], fp[gap:]
                close = (a != b) & (np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(a[close]), pa.array(b[close])], ["a", "b"])

    order = ["blocks", "bits", "fp"]
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = _by_blocks(prints.select("fp"), max_distance)
    return keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(near, "a long, b long")


def _cluster_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links between different clusters of `prints` (fp, cluster)."""
    pivots = [F.bit_count(F.col("fp").bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte").alias(f"p{i}") for i in range(PIVOTS)]
    table = _by_blocks(prints.select("fp", "cluster", *pivots), max_distance)
    a, b = table.alias("a"), table.alias("b")
    close = [F.abs(F.col(f"a.p{i}") - F.col(f"b.p{i}")) <= max_distance for i in range(PIVOTS)]
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("blocks", "bits")]
    verified = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_distance
    condition = reduce(and_, [*meet, F.col("a.cluster") < F.col("b.cluster"), *close, verified])
    return a.join(b, condition).select(F.col("a.cluster").alias("a"), F.col("b.cluster").alias("b"))


def fingerprint_groups(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """(fp, cluster) for distinct fingerprints `prints` (fp): those linked,
    directly or through others, at `max_distance` bits or fewer share a cluster."""

    def merged(prints: DataFrame, links: DataFrame) -> DataFrame:
        roots = connected_components(links)
        joined = prints.join(roots, prints["cluster"] == roots["node"], "left")
        return joined.select("fp", F.coalesce("root", "cluster").alias("cluster"))

    prints = prints.select("fp", F.col("fp").alias("cluster"))
    prints = stored(merged(prints, _adjacent_links(prints, max_distance)), "clusters")
    return merged(prints, _cluster_links(prints, max_distance))


def near_duplicate_groups(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Adds `component_id`, the smallest doc_id of each row's group, to stored
    rows (doc_id, fp). Rows with equal fingerprints are one group; null ids
    never name a group unless all of its ids are null."""
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "prints")
    groups = distinct.join(fingerprint_groups(distinct, max_distance), "fp")
    groups = stored(groups, "groups")
    least = groups.groupBy("cluster").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(least, "cluster").select("fp", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each near-duplicate group of `docs`: that with the smallest
    id (null ids last), and of repeated ids the first stored row."""
    mark = "_" * (1 + max(map(len, docs.columns)))
    fp, row = mark + "fp", mark + "row"
    rows = docs.withColumn(fp, simhash(F.col(text), shingle_words)).withColumn(row, F.monotonically_increasing_id())
    rows = stored(rows, "fingerprinted")
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col(row))
    first = rows.groupBy(F.col(fp).alias("fp")).agg(F.min(order).alias("first"))
    first = stored(first, "prints")
    groups = first.join(fingerprint_groups(first, max_distance), "fp")
    kept = groups.groupBy("cluster").agg(F.min("first").alias("first")).select(F.col("first")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prints = stored(docs.select("doc_id", simhash("text", 4).alias("fp")), "fingerprints")
    grouped = near_duplicate_groups(prints, 4)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
