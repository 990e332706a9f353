"""Exact search for the vectors with the largest inner product, by KD-trees per shard.

Vectors are dealt to shards by their id; each shard builds a KD-tree by median
splits and keeps the tight bounding box of every node.  A query walks the tree
best box first and stops once no box can beat its k-th best score so far.  That
k-th score is carried from shard to shard within a task, and starts from the best
scores among some of the vectors searched, so most boxes are never opened when the
data have structure.  Scores are exact integers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm.shared import saved

#: Vectors in a shard, vectors in a leaf, queries searched together, and vectors that give the first bounds.
SHARD_ROWS, LEAF_ROWS, BLOCK_QUERIES, BOUND_ROWS = 20_000, 256, 2048, 2048

#: Sums below this are exact in double precision.
EXACT = 2.0 ** 53


def scaled(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Add ``_v``: floor(scale * x) of every component; rows without a usable vector go.

    NULL vectors and vectors that hold NULL, NaN or infinite components are not usable.
    """
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf"))), F.lit(False)))
    return (df.filter(F.col(vector).isNotNull() & finite)
            .withColumn("_v", F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))))


def scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers."""
    limit = np.abs(vectors).max(initial=0) * float(np.abs(query).sum())
    if limit < EXACT:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


class KdTree:
    """Median splits along the widest side of each box, with the boxes kept tight."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.vectors = ids, vectors
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.parts: list[np.ndarray | tuple[int, int]] = []
        self._grow(np.arange(len(ids)), leaf_rows)
        self.centre = (np.array(self.high) + np.array(self.low)) / 2
        self.half = (np.array(self.high) - np.array(self.low)) / 2

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> int:
        box, node = self.vectors[rows], len(self.parts)
        low, high = box.min(axis=0), box.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.parts.append(rows)
        side = int(np.argmax(high - low)) if len(low) else 0
        if len(rows) > leaf_rows and len(low) and high[side] > low[side]:
            order = np.argpartition(box[:, side], len(rows) // 2)
            halves = order[:len(rows) // 2], order[len(rows) // 2:]
            self.parts[node] = tuple(self._grow(rows[half], leaf_rows) for half in halves)
        return node

    def best(self, query_id: int, query: np.ndarray, k: int, found: list[tuple[int, int]],
             floor: float) -> list[tuple[int, int]]:
        """``found`` and this tree's vectors, cut to the k best (score, -id) pairs.

        ``floor`` is a score that the k-th best result is known to reach.
        """
        bounds = self.centre @ query + self.half @ np.abs(query)
        slack = 1e-9 * (1 + float(np.abs(bounds).max()))
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound + slack < (max(found[0][0], floor) if len(found) == k else floor):
                break
            part = self.parts[node]
            if isinstance(part, tuple):
                for child in part:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            got, ids = scores(self.vectors[part], query), self.ids[part]
            fit = (got >= (max(found[0][0], floor) if len(found) == k else floor)) & (ids != query_id)
            for pair in zip(got[fit].tolist(), (-ids[fit]).tolist()):
                if len(found) < k:
                    heapq.heappush(found, pair)
                elif pair > found[0]:
                    heapq.heapreplace(found, pair)
        return found


def some_rows(shards: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of up to ``BOUND_ROWS`` rows whose vectors have this length."""
    rows = shards.filter(F.size("_v") == length).limit(BOUND_ROWS).toPandas()
    return rows["_id"].to_numpy(np.int64), np.array(rows["_v"].tolist(), np.float64).reshape(len(rows), length)


def known_floor(ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query the k-th best score among ``rows`` with other ids, all of them rows that are searched."""
    if len(rows) < k or np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(rows.shape[1], 1) >= EXACT:
        return np.full(len(ids), -np.inf)
    products = queries @ rows.T
    products[ids[:, None] == row_ids] = -np.inf
    return np.partition(products, -k, axis=1)[:, -k]


def search_block(shards: DataFrame, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> DataFrame:
    """The k best of every task for each query of one block (``query_id, vec_id, score``)."""
    block = shards.sparkSession.sparkContext.broadcast((ids, queries, floors))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, vectors, floors = block.value
        found: list[list] = [[] for _ in own]
        for batch in batches:
            same = batch[batch["_v"].map(len) == vectors.shape[1]]
            for first in range(0, len(same), SHARD_ROWS):
                part = same.iloc[first:first + SHARD_ROWS]
                tree = KdTree(part["_id"].to_numpy(), np.stack(part["_v"].to_numpy()).astype(np.float64))
                for q, query_id in enumerate(own.tolist()):
                    found[q] = tree.best(query_id, vectors[q], k, found[q], floors[q])
        rows = [(own[q], -minus_id, score) for q, pairs in enumerate(found) for score, minus_id in pairs]
        yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    return shards.mapInPandas(search, "query_id long, vec_id long, score long")


def top_inner_products(df: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row the ``k`` rows of ``df`` with other ids and the highest scores.

    The score is the inner product of the vectors scaled and rounded down; ties go
    to the smaller id, and vectors of another length than the query's are passed
    over.  A query id that repeats is searched once, with its smallest vector; rows of
    ``df`` that repeat each count.  Rows without an id take no part.

    Queries are searched in blocks of bounded size, each broadcast to all shards, so
    neither side is ever held whole.
    """
    rows = scaled(df.filter(F.col(key).isNotNull()), vector, scale).select(F.col(key).cast("long").alias("_id"), "_v")
    n_rows = rows.count()
    shards = saved(rows.repartition(max(1, -(-n_rows // SHARD_ROWS), min(n_rows // 2000, 64)), "_id"), "vector-shards")
    wanted = (scaled(queries.filter(F.col(key).isNotNull()), vector, scale)
              .groupBy(F.col(key).cast("long").alias("_id")).agg(F.min("_v").alias("_v"))
              .withColumn("_length", F.size("_v")))
    lengths = {r["_length"]: r["count"] for r in wanted.groupBy("_length").count().collect()}
    results = []
    for length, count in lengths.items():
        blocks = -(-count // BLOCK_QUERIES)
        row_ids, some = some_rows(shards, length)
        for b in range(blocks):
            block = wanted.filter((F.col("_length") == length) & (F.pmod(F.xxhash64("_id"), F.lit(blocks)) == b)).toPandas()
            if len(block):
                ids = block["_id"].to_numpy()
                vectors = np.stack(block["_v"].to_numpy()).astype(np.float64).reshape(len(block), length)
                floors = known_floor(ids, vectors, row_ids, some, k)
                results.append(saved(search_block(shards, ids, vectors, floors, k), "vector-hits"))
    if not results:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    hits = results[0]
    for more in results[1:]:
        hits = hits.unionAll(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
