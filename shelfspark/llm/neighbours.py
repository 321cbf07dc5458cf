"""Approximate nearest neighbours by inner product, over sharded graphs.

Distinct vectors are dealt to cells around pivots. Small cells share a shard of
bounded size and large ones are cut into several, each with a graph of its own. A query first searches one
shard of the cell whose pivot is nearest. The worst of the neighbours found there
rules out all cells that are too far away to hold a better one; the rest are
searched as well. So vectors in clusters send their queries to few shards, while
without clusters every shard may matter and is searched.

A coordinate added to each vector makes all of a shard equally long, so that the
nearest by distance, which graphs can search, are those with the largest inner
product. A shard holds vectors of similar length, since next to a far longer one
all others look alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.pruned_graph import PrunedGraph
from shelfspark.session import materialize

SHARD_VECTORS = 8192
BLOCK_QUERIES = 2048
BEAM = 128
# Pivots of vectors of one length, and the sample that they are chosen from.
PIVOTS = 256
PIVOT_SAMPLE = 4096
CELLS_PER_SHARD = 8


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rows(column: pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    flat = np.asarray(column.combine_chunks().flatten(), kind)
    return flat.reshape(len(column), -1)


def _level(vectors: np.ndarray) -> np.ndarray:
    """Vectors with the coordinate that makes them all as long as the longest."""
    squares = np.einsum("id,id->i", vectors, vectors, dtype=np.float64)
    return np.column_stack((vectors, np.sqrt(squares.max() - squares)))


class Cells(NamedTuple):
    """All cells with vectors of one size: their pivots, how far they reach, and the shards that hold them."""

    pivots: np.ndarray
    reach: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    def home(self, point: np.ndarray, key: int) -> int:
        """A shard of the cell with the pivot nearest to a query."""
        cell = int(np.argmax(self.pivots @ point))
        return int(self.first[cell] + key % self.parts[cell])

    def others(self, point: np.ndarray, key: int, least: float | None) -> list[int]:
        """All other shards that may hold an inner product of `least` or more."""
        most = self.pivots @ point + np.linalg.norm(point) * self.reach * (1 + 1e-6)
        near = np.flatnonzero(most >= (-np.inf if least is None else least - 1e-6 * abs(least)))
        shards = {s for c in near for s in range(self.first[c], self.first[c] + self.parts[c])}
        return sorted(shards - {self.home(point, key)})


def _spread_out(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to `n` of the vectors, each the farthest from all before it."""
    chosen, far = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(n, len(vectors)):
        far = np.minimum(far, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
        chosen.append(int(far.argmax()))
    return vectors[chosen]


def _in_shards(distinct: DataFrame) -> tuple[DataFrame, dict[int, Cells]]:
    """Deal vectors (vector, ids, size, band) to shards, and describe the cells by the size of their vectors."""
    pivots = {}
    for size, band, count in distinct.groupBy("size", "band").count().collect():
        own = distinct.where((F.col("size") == size) & (F.col("band") == band))
        some = own.where(F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(count)) < PIVOT_SAMPLE).limit(2 * PIVOT_SAMPLE).select("vector").toArrow()
        sample = _rows(some["vector"], np.float64) if len(some) else np.zeros((1, size))
        pivots[size, band] = _spread_out(sample, min(PIVOTS, CELLS_PER_SHARD * (count // SHARD_VECTORS) + 1))

    @F.arrow_udf("struct<cell: int, far: double>")
    def cell_of(vectors: pa.Array, sizes: pa.Array, bands: pa.Array) -> pa.Array:
        cell, far = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        sizes, bands = sizes.to_numpy(), bands.to_numpy()
        for size, band in set(zip(sizes.tolist(), bands.tolist(), strict=True)):
            rows, own = np.flatnonzero((sizes == size) & (bands == band)), pivots[size, band]
            points = _rows(pa.chunked_array([vectors.take(pa.array(rows))]), np.float64)
            cell[rows] = np.argmin(np.einsum("id,id->i", own, own) - 2 * points @ own.T, axis=1)
            far[rows] = np.linalg.norm(points - own[cell[rows]], axis=1)
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(far)], ["cell", "far"])

    dealt = distinct.select("*", cell_of("vector", "size", "band").alias("place")).select("*", "place.*").drop("place")
    dealt = materialize(dealt, "vector-cells")
    shards, found, last, group, room = [], {}, -1, None, 0
    # The first pivots are farthest apart; cells near the same one of them follow each other.
    near = {g: np.argmin(np.linalg.norm(p[:, None] - p[None, : 1 + len(p) // 4], axis=2), axis=1) for g, p in pivots.items()}
    counts = dealt.groupBy("size", "band", "cell").agg(F.count("*"), F.max("far")).collect()
    for size, band, cell, n, reach in sorted(counts, key=lambda r: (r[0], r[1], near[r[0], r[1]][r[2]], r[2])):
        parts = -(-n // SHARD_VECTORS)
        if parts > 1 or n > room or (size, band) != group:  # small cells share a shard
            first, last, group, room = last + 1, last + parts, (size, band), SHARD_VECTORS if parts == 1 else 0
        room -= n
        shards.append((size, band, cell, first, parts))
        found.setdefault(size, []).append((pivots[size, band][cell], reach, first, parts))
    # A row for each cell, of which vectors of one size and band have PIVOTS at most.
    shards = F.broadcast(dealt.sparkSession.createDataFrame(shards, "size int, band int, cell int, first bigint, parts bigint"))
    shard = F.col("first") + F.pmod(F.xxhash64("vector"), F.col("parts"))
    placed = dealt.join(shards, ["size", "band", "cell"]).select("vector", "ids", "size", shard.alias("shard"))
    return placed, {size: Cells(*map(np.array, zip(*rows, strict=True))) for size, rows in found.items()}


def _build(group: pa.Table) -> pa.Table:
    index = PrunedGraph(_level(_rows(group["vector"])))
    nodes = np.arange(len(index.edges))
    group = group.append_column("node", pa.array(nodes)).append_column("start", pa.array(np.isin(nodes, index.starts)))
    return group.append_column("edges", pa.array(index.edges.tolist(), pa.list_(pa.int64())))


GRAPH = "vector array<float>, ids array<bigint>, size int, shard bigint, node bigint, start boolean, edges array<bigint>"


def _search(graphs: DataFrame, asked: DataFrame, k: int, beam: int) -> DataFrame:
    """Vectors near each query in the shards that it asks: query_id, score, vec_id.

    `asked` has query_id, vector, size and shards. A shard's queries come in
    blocks of bounded size, and its graph is sent to as many tasks.
    """

    def search(graph: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "ids", "score"]
        if not graph.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.list_(pa.int64()), pa.float64())], names)
        graph = graph.sort_by("node")
        vectors, points = _rows(graph["vector"]), _rows(asked["vector"])
        index = PrunedGraph(_level(vectors), _rows(graph["edges"], np.int64), np.flatnonzero(graph["start"]))
        found = index.search(np.column_stack((points, np.zeros(len(points)))), beam)
        row, at = np.nonzero(found >= 0)
        node = found[row, at]
        score = np.einsum("id,id->i", vectors[node].astype(float), points[row].astype(float))
        best = np.lexsort((-score, row))
        best = best[np.arange(len(row)) - np.searchsorted(row, row) <= k]
        return pa.table([asked["query_id"].take(row[best]), graph["ids"].take(node[best]), pa.array(score[best])], names)

    asked = materialize(asked.select("query_id", "vector", "size", F.explode("shards").alias("shard")), "asked-shards")
    blocks = asked.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    blocks = materialize(blocks, "query-blocks")
    copies = graphs.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    asked = asked.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("query_id", "vector"), F.col("blocks")))
    by = ("shard", "size", "block")
    found = copies.drop("blocks").groupBy(*by).cogroup(asked.drop("blocks").groupBy(*by)).applyInArrow(
        search, "query_id bigint, ids array<bigint>, score double"
    )
    # A query is not its own neighbour.
    found = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    return materialize(found, "found-neighbours")


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20, beam: int = BEAM) -> DataFrame:
    """The k vectors nearest to each query: query_id, rank, vec_id, score.

    `embeddings` has vec_id and embedding, and `is_query`, a condition on its
    columns, picks the rows that are searched for. Every other row is a
    candidate, equal vectors included. The score is the inner product in double
    precision; the larger is nearer, and of equal ones the smaller vec_id.
    Vectors without a direction take no part, and only vectors of the same
    length are compared. Rows that repeat a vec_id are candidates of their own for all other queries.
    """
    rows = embeddings.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"), is_query.alias("is_query"))
    # Of equal vectors, no more than the k with the smallest ids, and one for the query itself, can be in a result.
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    distinct = distinct.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # Lengths of one band differ by a factor of two at most.
    band = F.coalesce(F.round(F.log2(square) / 2).cast("int"), F.lit(0))
    distinct = materialize(distinct.select("*", F.size("vector").alias("size"), band.alias("band")), "distinct-vectors")
    shards, cells = _in_shards(distinct)
    graphs = materialize(shards.groupBy("shard", "size").applyInArrow(_build, GRAPH), "vector-graphs")

    @F.arrow_udf("array<bigint>")
    def home(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        points = zip(ids.to_pylist(), (np.array(v.values, float) for v in vectors), strict=True)
        return pa.array([[cells[len(p)].home(p, key)] for key, p in points], pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def others(ids: pa.Array, vectors: pa.Array, least: pa.Array) -> pa.Array:
        points = zip(ids.to_pylist(), (np.array(v.values, float) for v in vectors), least.to_pylist(), strict=True)
        return pa.array([cells[len(p)].others(p, key, score) for key, p, score in points], pa.list_(pa.int64()))

    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("size"))
    at_home = _search(graphs, queries.withColumn("shards", home("query_id", "vector")), k, beam)
    # With k neighbours found, none with a smaller inner product than the last of them is of use.
    least = _nearest(at_home, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    more = queries.join(least, "query_id", "left").withColumn("shards", others("query_id", "vector", "least"))
    return _nearest(at_home.union(_search(graphs, more, k, beam)), k).select("query_id", "rank", "vec_id", "score")
