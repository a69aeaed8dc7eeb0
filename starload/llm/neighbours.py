"""Approximate nearest neighbours by NN-descent and greedy graph search.

A neighbour of a neighbour is likely a neighbour. Starting from neighbours
within blocks of similar projections, every round lets all vectors around a node
meet, keeps each one's nearest, and stores the better graph, until hardly any
link changes. Queries then walk
the graph: from a start node they look at the neighbours of the nearest nodes
found so far until none of those is left to expand.

Equal vectors are one node, which carries the smallest ids it stands for, so a
vector that very many rows share stays one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.components import stored
from starload.operators.ranking import top_k_per_group

LINKS = "node long, other long, d float"


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def distance(a: str, b: str) -> Column:
    """Euclidean distance of two vector columns in double precision."""

    @F.arrow_udf("double")
    def measure(x: pa.Array, y: pa.Array) -> pa.Array:
        gap = _vectors(x).astype(np.float64) - _vectors(y)
        return pa.array(np.sqrt((gap * gap).sum(axis=1)))

    return measure(a, b)


def usable(vector: Column) -> Column:
    """Vectors that are not null, empty or zero and have finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def vector_nodes(vectors: DataFrame, twins: int) -> DataFrame:
    """(node, vector, ids): distinct vectors of `vectors` (vec_id, vector) with
    the `twins` smallest ids that have them."""
    keyed = vectors.filter(usable(F.col("vector"))).withColumn("key", F.xxhash64("vector"))
    few = top_k_per_group(keyed.select("vec_id", "key", "vector").distinct(), ["key", "vector"], [F.col("vec_id")], twins)
    ids = few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    return ids.select(F.col("ids")[0].alias("node"), "vector", "ids")


def _nearest(node: np.ndarray, other: np.ndarray, d: np.ndarray, k: int) -> pa.RecordBatch:
    """Each node's k nearest of some links, without repeats."""
    order = np.lexsort((other, d, node))
    node, other, d = node[order], other[order], d[order]
    new = np.append(True, (node[1:] != node[:-1]) | (other[1:] != other[:-1]))[: len(node)]
    node, other, d = node[new], other[new], d[new]
    first = np.searchsorted(node, node)
    top = np.arange(len(node)) - first < k
    return pa.RecordBatch.from_arrays(
        [pa.array(node[top]), pa.array(other[top]), pa.array(d[top], pa.float32())], ["node", "other", "d"]
    )


def _partitions(spark: SparkSession, rows: int, least: int) -> int:
    """The session's number of partitions, or fewer so that each has about
    `least` rows: vectors only meet within a partition."""
    return max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // least))


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _blocks(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The rows of a partition in slices of `block` to 2 `block` - 1 rows; only
    a partition with fewer rows gives a smaller one."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, start = _joined([*rest, batch]), 0
        while rows.num_rows - start >= 2 * block:
            yield rows.slice(start, block)
            start += block
        rest = [rows.slice(start)]
    yield from rest


def _block_links(nodes: DataFrame, count: int, dim: int, k: int, seed: int, block: int = 500) -> DataFrame:
    """Nearest neighbours within blocks of the `count` vectors that project alike."""
    direction = np.random.default_rng(seed).normal(size=dim)

    @F.arrow_udf("double")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(_vectors(vectors) @ direction)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches, block):
            ids, x = part.column("node").to_numpy(), _vectors(part.column("vector")).astype(np.float32)
            square = (x * x).sum(1)
            d = np.maximum(square[:, None] + square - 2 * x @ x.T, 0)
            np.fill_diagonal(d, np.inf)
            least = np.argsort(d, axis=1)[:, : min(k, len(ids) - 1)]
            rows = np.repeat(np.arange(len(ids)), least.shape[1])
            yield _nearest(ids[rows], ids[least.ravel()], np.sqrt(d[rows, least.ravel()]), k)

    parts = _partitions(nodes.sparkSession, count, 4 * block)  # range bounds are estimates
    placed = nodes.select("node", "vector", project("vector").alias("p"))
    ordered = placed.repartitionByRange(parts, "p", "node").sortWithinPartitions("p", "node")
    return ordered.select("node", "vector").mapInArrow(near, LINKS)


def _meetings(graph: DataFrame, nodes: DataFrame, count: int, k: int, turn: int) -> DataFrame:
    """Links between vectors that meet around a common neighbour.

    Around each node stand its neighbours and those it is a neighbour of, in
    random order, another in each `turn`; each meets the next 2 k. A hub's many vectors thus cost no
    more than their number, and `slot` spreads them over tasks. A node with
    fewer than k neighbours takes any.
    """
    full = graph.groupBy("node").agg(F.max("d").alias("worst"), F.count("*").alias("n")).filter(F.col("n") >= k)
    worst = F.coalesce("worst", F.lit(float("inf")).cast("float")).alias("worst")
    both = graph.select("node", "other").unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other")))
    slot = F.pmod(F.xxhash64("node", "other", F.lit(turn)), F.lit(8 * k))
    carried = nodes.join(full, "node", "left").select(F.col("node").alias("other"), "vector", worst)
    around = both.distinct().join(carried, "other").withColumn("slot", slot)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = _joined([*last, batch])
            last = [batch.slice(max(0, batch.num_rows - 2 * k))]  # they also meet what follows
            hub, ids = batch.column("node").to_numpy(), batch.column("other").to_numpy()
            x, worst = _vectors(batch.column("vector")), batch.column("worst").to_numpy()
            found: list[list[np.ndarray]] = [[], [], []]
            for gap in range(1, min(2 * k, len(ids) - 1) + 1):
                i = np.flatnonzero((hub[gap:] == hub[:-gap]) & (ids[gap:] != ids[:-gap]))
                if not len(i):
                    continue
                j = i + gap
                difference = x[i] - x[j]
                d = np.sqrt(np.einsum("ij,ij->i", difference, difference))
                for a, b in ((i, j), (j, i)):  # only what betters a node's list
                    good = d < worst[a]
                    for column, values in zip(found, (ids[a][good], ids[b][good], d[good]), strict=True):
                        column.append(values)
            if found[0]:
                yield _nearest(*(np.concatenate(column) for column in found), k)

    parts = _partitions(nodes.sparkSession, count, 500)  # of some 2 k rows around each node
    ordered = around.repartitionByRange(parts, "node", "slot").sortWithinPartitions("node", "slot")
    return ordered.select("node", "other", "vector", "worst").mapInArrow(meet, LINKS)


def _best(links: DataFrame, k: int) -> DataFrame:
    """Each node's k nearest of `links` (node, other, d, fresh); a link that is
    there twice is as old as its older copy."""
    once = links.groupBy("node", "other").agg(F.min("d").alias("d"), F.min("fresh").alias("fresh"))
    near = F.slice(F.array_sort(F.collect_list(F.struct("d", "other", "fresh"))), 1, k)
    best = once.groupBy("node").agg(near.alias("near")).select("node", F.explode("near").alias("n"))
    return best.select("node", "n.other", "n.d", "n.fresh")


def neighbour_graph(nodes: DataFrame, k: int = 24, projections: int = 4, still: float = 0.001) -> DataFrame:
    """(node, other, d): about the `k` nearest neighbours of every node of
    `nodes` (node, vector; one dimension for all).

    Rounds go on until one replaces at most a share `still` of all links.
    """
    count, dim = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    links = [_block_links(nodes, count, dim, k, seed) for seed in range(projections)]
    for other in links[1:]:
        links[0] = links[0].unionByName(other)
    graph, turn = stored(_best(links[0].withColumn("fresh", F.lit(True)), k), "graph"), 0
    while True:
        old = graph.withColumn("fresh", F.lit(False))
        met = _meetings(graph, nodes, count, k, turn).withColumn("fresh", F.lit(True))
        graph, turn = stored(_best(old.unionByName(met), k), "graph"), turn + 1
        size, fresh = graph.agg(F.count("*"), F.count_if("fresh")).first()
        if fresh <= still * size:
            return graph.drop("fresh")


def search_graph(queries: DataFrame, nodes: DataFrame, graph: DataFrame, beam: int = 160) -> DataFrame:
    """Greedy search for `queries` (query, vector, start: a node to begin at).

    Returns (query, node, d) for the `beam` nearest nodes met. Every step looks
    at the neighbours, in both directions, of all unexpanded nodes of the beam.
    """
    ways = graph.select("node", "other").unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other")))
    ways = stored(ways.distinct(), "ways")
    target = queries.select("query", F.col("vector").alias("target"))
    points = nodes.select("node", F.col("vector").alias("point"))

    def measured(pairs: DataFrame) -> DataFrame:
        full = pairs.join(points, "node").join(target, "query")
        return full.select("query", "node", distance("target", "point").alias("d"), F.lit(True).alias("open"))

    found = stored(measured(queries.select("query", F.col("start").alias("node"))), "beam")
    nearest = Window.partitionBy("query").orderBy("d", "node")
    while True:
        reached = found.filter("open").join(ways, "node").select("query", F.col("other").alias("node")).distinct()
        new = measured(reached.join(found, ["query", "node"], "left_anti"))
        merged = found.withColumn("open", F.lit(False)).unionByName(new)
        merged = merged.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= beam).drop("place")
        found = stored(merged, "beam")
        if not found.filter("open").limit(1).count():
            return found.select("query", "node", "d")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest other rows found for
    every row of `vectors` (vec_id, vector) that `is_query` selects.

    Scores are Euclidean distances, ties go to the smaller id. Unusable vectors
    (see `usable`) neither ask nor answer.
    """
    vectors = stored(vectors.filter(usable(F.col("vector"))), "vectors")
    nodes = stored(vector_nodes(vectors, k + 1), "nodes")
    graph = neighbour_graph(nodes)
    asked = vectors.filter(is_query).select(F.col("vec_id").alias("query"), "vector").distinct()
    queries = stored(asked.join(nodes.select("vector", F.col("node").alias("start")), "vector"), "queries")
    found = search_graph(queries, nodes, graph, max(160, 4 * k)).join(nodes.select("node", "ids"), "node")
    rows = found.select("query", F.explode("ids").alias("vec_id"), "d").filter("vec_id <> query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("d", "vec_id"))
    ranked = rows.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", "vec_id", F.col("d").alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
