"""Clusters of vectors around centroids, with distances that are updated, not computed anew."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.store import unstage

#: The greatest component after scaling whose squared distances still add up in 64 bits.
MOST = 1 << 27
STATE = "vec_id long, vector array<int>, dots array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """vec_id and vector, each component being floor(scale * component).

    Vectors of another length, with a null or non-finite component, or with one beyond ``MOST`` after
    scaling are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * F.lit(float(scale))) < MOST))
    return (vectors.select("vec_id", "embedding").where((F.size("embedding") == width) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector")))


def _update(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """``state`` after its centroids moved from ``old`` to ``new``.

    A vector's dot product with a centroid changes by its product with the centroid's change, of
    which only the components that aren't zero are read.
    """
    changes = [(c, parts, (new - old)[c, parts]) for c in range(len(new)) if len(parts := np.flatnonzero(new[c] != old[c]))]
    lengths = (new * new).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, new.shape[1]).astype(np.int64)
            dots = batch.column("dots").flatten().to_numpy().reshape(-1, len(new)).copy()
            for c, parts, change in changes:
                dots[:, c] += vectors[:, parts] @ change
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(axis=1)  # the first of equal ones
            ends = pa.array(np.arange(len(dots) + 1, dtype=np.int32) * len(new))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(dots.ravel())),
                 pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(len(dots)), nearest])],
                ["vec_id", "vector", "dots", "cluster", "distance"])

    return state.select("vec_id", "vector", "dots").mapInArrow(run, STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each cluster's vectors; a centroid without vectors stays."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():  # one row a centroid
        moved[cluster] = [t // n for t in total]
    return moved


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: float = 256,
            seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign each vector to the nearest of ``k`` centroids, which move ``rounds`` times to the mean of
    their vectors.

    ``vectors`` needs vec_id and embedding; see ``whole_vectors`` for those left out.  All arithmetic is
    in whole numbers, so every run gives the same clusters.  The first centroids are the vectors whose
    'seed:vec_id' has the smallest SHA-256; a null vec_id counts as empty text, and equal ids are ordered by
    their vectors.  With fewer vectors than ``k``, each starts a cluster.  At equal distance the smaller
    cluster number wins, repeated rows count as often as they occur.

    Returns vec_id, cluster and distance (squared) of every vector, and the centroids; for an empty table,
    no rows and no centroids.

    Each vector's products with all centroids are stored in the shared folder after every round, so a lost
    executor costs part of one round; only the latest stay.  One row a centroid reaches the driver.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = whole.orderBy(order, "vector").limit(k).collect()
    centroids = np.array([r.vector for r in starts], np.int64).reshape(-1, width)
    if not starts:
        return spark.createDataFrame([], STATE).drop("vector", "dots"), centroids
    state = whole.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    old, path = np.zeros_like(centroids), None
    for moves in range(rounds + 1):
        before, path = path, run_dir(spark, "distances")
        _update(state, old, centroids).write.option("compression", "zstd").parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        if before:
            unstage(spark, before)
        if moves < rounds:
            old, centroids = centroids, _means(state, centroids)
    return state.drop("vector", "dots"), centroids
