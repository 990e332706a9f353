"""k-means over integer vectors with an exact search for the nearest centroid.

For a vector x and a centroid c of n components with sums Sx, Sc and deviations Vx, Vc
(the length of the vector less its mean), the squared distance is at least
(Sx - Sc)² / n + (Vx - Vc)².  Each vector tries the centroids outward from its own mean.
It stops at the first whose mean alone is too far, passes over those whose deviation
rules them out, and takes the distance of the others in integers.

Every task sums up its own vectors by cluster, so a cluster of any size costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatledger.llm.shared import saved

#: Components from here on are refused, so that squared distances fit into 64 bits.
LARGEST = 2 ** 24


class Centroids:
    """Centroids in the order of their means, for exact nearest-neighbour search."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.sums, self.deviations = self.measured(rows)

    @staticmethod
    def measured(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and deviation of every row."""
        sums = x.sum(axis=1)
        return sums, np.sqrt(np.maximum((x * x).sum(axis=1) - sums.astype(float) ** 2 / x.shape[1], 0))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of every row's nearest centroid; ties go to the smaller number."""
        sums, deviations = self.measured(x)
        gaps = np.abs(sums[:, None] - self.sums)
        outward = np.argsort(gaps, axis=1, kind="stable")
        best = np.full(len(x), np.iinfo(np.int64).max)
        found = np.full(len(x), len(self.rows))
        searching = np.arange(len(x))
        for step in range(len(self.rows)):
            number = outward[searching, step]
            by_mean = gaps[searching, number].astype(float) ** 2 / x.shape[1]
            slack = 1 + 1e-9 * best[searching]  # rounding errors must not rule out the nearest
            near = by_mean <= best[searching] + slack
            searching, number, by_mean, slack = searching[near], number[near], by_mean[near], slack[near]
            by_deviation = (deviations[searching] - self.deviations[number]) ** 2
            likely = by_mean + by_deviation <= best[searching] + slack
            rows, number = searching[likely], number[likely]
            distance = ((x[rows] - self.rows[number]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], number[better]
        return found, best


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, dims)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    count, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, total = Centroids(centroids), np.zeros((count, dims + 1), np.int64)
        for batch in batches:
            x = matrix(batch["_vector"], dims)
            cluster, _ = search.nearest(x)
            for number in np.unique(cluster):
                own = x[cluster == number]
                total[number] += [*own.sum(axis=0), len(own)]
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(total.tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "sums"])

    parts = vectors.select("_vector").mapInArrow(sums, "cluster int, sums array<bigint>")
    total = np.zeros((count, dims + 1), object)
    for r in (parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos")
              .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()):
        total[r.cluster, r.pos] = int(r.total)
    return np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old for row, old in zip(total, centroids.tolist())], np.int64)


def clustered(df: DataFrame, key: str = "vec_id", vector: str = "embedding", dims: int = 64, scale: int = 64,
              count: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every vector.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the
    ``count`` vectors whose ids have the least hashes, or all if there are fewer; after
    ``rounds`` rounds vectors are assigned once more.  ``distance`` is squared; the inertias
    sum it over the cluster and over all.  Vectors that are NULL, do not have ``dims``
    components, or hold one that is NULL, not finite or of 2^24 and more after scaling,
    have no row.  Rows that repeat an id each have their own.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == dims) & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    vectors = saved(df.filter(usable).select(F.col(key).alias("_key"), F.transform(scaled, lambda x: F.floor(x)).alias("_vector")), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_key").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(digest, "_vector").select("_vector").limit(count).collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            cluster, distance = search.nearest(matrix(batch["_vector"], dims))
            yield pa.RecordBatch.from_arrays([batch["_key"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["_key", "cluster", "distance"])

    schema = StructType([vectors.schema["_key"], *StructType.fromDDL("cluster int, distance long")])
    assigned = saved(vectors.mapInArrow(assign, schema), "assigned-vectors")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = df.sparkSession.createDataFrame([(k, i, names[k]) for k, i in inertia.items()],
                                               "cluster int, cluster_inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(clusters), "cluster")  # at most ``count`` rows
            .select(F.col("_key").alias(key), "cluster", "distance", "cluster_inertia",
                    F.lit(sum(inertia.values())).cast("long").alias("inertia"), "centroid_sha256"))
