"""Exact search for the vectors with the highest inner product.

Candidates are dealt to shards, queries to blocks, and each pair of them is one
task. A shard's vectors form a ball tree. For a query the node with the highest
upper bound (center's product plus radius times the query's length) is opened
first, and the search ends when no bound reaches the k-th best score. A first
round searches each query's own shard alone; its k-th score then prunes all
the others from the start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpricer.session import shared_dir

LEAF = 128
EXACT = 2.0**53  # up to here doubles hold every whole number


class BallTree:
    """Halves the vectors at the middle of their widest component until leaves are small."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, wide: bool = False):
        """``wide``: products may exceed what doubles hold exactly, so compute scores in 64-bit whole numbers."""
        self.ids, self.vectors = ids, vectors
        self.scored = vectors.astype(np.int64) if wide else vectors
        self.nodes: list[tuple[np.ndarray, float, int, np.ndarray | tuple[int, int]]] = []
        self.root = self.add(np.arange(len(ids)))

    def add(self, rows: np.ndarray) -> int:
        part = self.vectors[rows]
        center = part.mean(0)
        radius = float(np.sqrt(((part - center) ** 2).sum(1).max()))
        if len(rows) <= LEAF or radius == 0:
            inside = rows[np.argsort(self.ids[rows], kind="stable")]
        else:
            order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)
            inside = tuple(self.add(rows[x]) for x in np.split(order, [len(rows) // 2]))
        self.nodes.append((center, radius, int(self.ids[rows].min()), inside))
        return len(self.nodes) - 1

    def search(self, own: int, query: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """The best (score, id) of the shard; those below ``floor`` may be missing."""
        length = float(np.sqrt(query @ query))

        def bound(node: int) -> float:
            center, radius, _, _ = self.nodes[node]
            return float(np.floor((query @ center + radius * length) * (1 + 1e-12) + 1e-3 + 1e-12 * length * radius))

        best: list[tuple[float, int]] = []  # a heap with the worst on top; ids negated, as smaller ones win ties
        open_nodes = [(-bound(self.root), self.root)]
        while open_nodes:
            reach, node = heapq.heappop(open_nodes)
            _, _, least_id, inside = self.nodes[node]
            if -reach < floor or len(best) == k and -reach < best[0][0]:
                break
            if len(best) == k and (-reach, -least_id) <= best[0]:
                continue
            if isinstance(inside, tuple):
                for child in inside:
                    heapq.heappush(open_nodes, (-bound(child), child))
                continue
            scores = self.scored[inside] @ query.astype(self.scored.dtype)
            limit = max(floor, best[0][0]) if len(best) == k else floor
            for row in np.flatnonzero(scores >= limit):
                found = (scores[row].item(), -int(self.ids[inside[row]]))
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
                elif found[0] == best[0][0] and scores.max() == found[0]:
                    break  # ids ascend, so the other ties lose as well
        return [(score, -negated) for score, negated in best]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def search_cells(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each cell: the candidates and queries that share ``shard``, ``block`` and ``size``."""

    def run(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            vectors, asked = matrix(left["vector"]), matrix(right["vector"])
            longest = (vectors**2).sum(1).max() * (asked**2).sum(1).max()
            tree = BallTree(left["id"].to_numpy(), vectors, wide=longest >= EXACT**2)
            for own, query, floor in zip(right["id"].to_pylist(), asked, right["floor"].to_pylist(), strict=True):
                found += [(own, other, int(score)) for score, other in tree.search(own, query, k, floor)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "id", "score"])

    cell = ["shard", "block", "size"]
    queries = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # both sides stem from one table
    return candidates.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(run, "query_id long, id long, score long")


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def whole_vectors(df: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """Vectors in whole numbers, floor(scale * x), one per id; those with null or non-finite parts are left out."""
    wide = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & sound).groupBy(F.col(key).alias("id")).agg(F.min(wide).alias("vector"))


def top_products(
    df: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    scale: float = 256.0,
    shard_rows: int = 8_192,
    block_rows: int = 4_096,
) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner product, ties to the smaller id.

    Returns query_id, rank (from 1), the other row's key and the score, a whole
    number. ``is_query`` is a condition on the key column. Only vectors of one
    length are compared. Of rows that share an id, the one with the smallest
    vector counts. Vectors so long that a product could leave the 64-bit whole
    numbers raise an error.
    """
    vectors = whole_vectors(df, key, vector, scale).withColumn("size", F.size("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    asked = F.col("asked")
    shared_dir(df.sparkSession)  # where checkpoints go
    vectors = vectors.withColumn(key, F.col("id")).withColumn("asked", is_query).drop(key).checkpoint()
    rows, queries, longest = vectors.agg(F.count("*"), F.count_if(asked), F.coalesce(F.max(length), F.lit(0.0))).first()
    if longest**2 >= 2.0**63:
        raise ValueError("vectors are too long for 64-bit products; lower the scale")
    shards = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // shard_rows))
    blocks = max(1, -(-queries // block_rows))
    mine = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = vectors.select("id", "size", "vector", mine.alias("shard"))
    wanted = vectors.filter(asked).select("id", "size", "vector", block.alias("block"), mine.alias("own"))
    spread = candidates.select("*", every(blocks).alias("block"))
    first = best_of(search_cells(spread, wanted.select("*", F.col("own").alias("shard"), F.lit(float("-inf")).alias("floor")), k), k).checkpoint()
    kth = F.col("score").cast("double")
    floors = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), (kth - F.abs(kth) * 1e-15).alias("floor"))  # never rounded up
    others = wanted.join(floors, "id", "left").select("*", every(shards).alias("shard")).filter("shard != own").fillna(float("-inf"), ["floor"])
    found = first.drop("rank").unionByName(search_cells(spread, others, k))
    return best_of(found, k).select("query_id", "rank", F.col("id").alias(key), "score")
