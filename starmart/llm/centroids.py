"""Cluster vectors around moving centroids, in integers, so every run gives the same clusters.

Comparing a vector with every centroid in full is the costly part. The vectors
are therefore rotated to the principal axes of the whole table, and the leading
coordinates are stored with the length of what remains. The distance between two
vectors is at least that between these short forms. Only centroids that this
bound leaves in question are compared component by component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_work_dir

LEADING = 16
# Largest component in steps: with more, a squared distance might not fit in 64 bits.
MAX_STEPS = 1 << 27
BLOCK_ROWS = 2000
# Share of the lengths by which rounding may raise a bound, with a wide margin.
ROUNDING = 1e-9


@dataclass
class Clustering:
    """``assigned``: id, ``cluster`` and ``distance`` (squared) of every vector; ``centroids``: their components."""

    assigned: DataFrame
    centroids: list[list[int]]


def _steps(vector: Column, dimensions: int, steps: int) -> Column:
    """The components in whole steps of 1/``steps``; null unless all are there and finite."""
    limit = F.lit(MAX_STEPS / steps)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < limit))
    return F.when((F.size(vector) == dimensions) & sound,
                  F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("int")))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _rows(values: np.ndarray) -> pa.RecordBatch:
    """A small integer or decimal matrix as rows: i, j, value."""
    i, j = np.indices(values.shape)
    return pa.RecordBatch.from_arrays([pa.array(i.ravel().astype(np.int32)), pa.array(j.ravel().astype(np.int32)),
                                       pa.array(values.ravel())], names=["i", "j", "value"])


def _principal_axes(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all vectors, and their axes from the widest spread to the least."""

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            values = np.hstack([_matrix(batch, "vector"), np.ones((batch.num_rows, 1))]).astype(np.float64)
            total += values.T @ values
        yield _rows(total)

    total = np.zeros((dimensions + 1, dimensions + 1))
    for i, j, value in (vectors.select("vector").mapInArrow(moments, "i int, j int, value double")
                        .groupBy("i", "j").agg(F.sum("value")).collect()):
        total[i, j] = value
    count = max(1.0, total[-1, -1])
    mean = total[-1, :-1] / count
    return mean, np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))[1][:, ::-1]


def _short_form(vectors: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading rotated coordinates, and the length of the rest as the last one."""
    rotated = (vectors - mean) @ axes
    rest = np.sqrt((rotated[:, LEADING:] ** 2).sum(axis=1, keepdims=True))
    return np.hstack([rotated[:, :LEADING], rest])


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray,
            short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and the squared distance."""
    lengths = (short ** 2).sum(axis=1)[:, None] + (short_centroids ** 2).sum(axis=1)
    bound = lengths - 2 * short @ short_centroids.T
    guess = bound.argmin(axis=1)
    reached = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    open_ = bound - ROUNDING * (lengths + 1) <= reached[:, None]
    open_[np.arange(len(vectors)), guess] = True
    row, cluster = np.nonzero(open_)
    distance = ((vectors[row] - centroids[cluster]) ** 2).sum(axis=1)
    starts = np.searchsorted(row, np.arange(len(vectors)))
    least = np.minimum.reduceat(distance, starts)
    hits = np.flatnonzero(distance == least[row])
    return cluster[hits[np.searchsorted(row[hits], np.arange(len(vectors)))]], least


def _blocks(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, short_centroids: np.ndarray):
    """(rows, their vectors, clusters and distances) of a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            vectors = _matrix(part, "vector").astype(np.int64)
            yield part, vectors, *nearest(vectors, _matrix(part, "short"), centroids, short_centroids)


def cluster_vectors(table: DataFrame, first: Column, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Move ``clusters`` centroids for ``rounds`` rounds, then assign every vector to the nearest.

    Components count in whole steps of 1/``steps``, rounded down. The centroids
    start as the vectors that come first by ``first``. A round assigns all vectors
    and moves every centroid to the mean of its own, rounded down; one without
    vectors stays. Vectors of another length, or with a component that is null, not
    finite or beyond 2^27 steps, are left out. Rows that repeat an id are clustered like any
    other, and with fewer vectors than ``clusters`` each starts a centroid.
    """
    spark = table.sparkSession
    work_dir = new_work_dir(spark, "centroids")
    kept = table.select(F.col(id_col).alias("id"), first.alias("first"),
                        _steps(F.col(vector_col), dimensions, steps).alias("vector")).where("vector IS NOT NULL")
    starts = kept.orderBy(F.asc_nulls_last("first"), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in starts], np.int64).reshape(-1, dimensions)
    id_type = kept.schema["id"].dataType.simpleString()
    mean, axes = _principal_axes(kept, dimensions)

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = _short_form(_matrix(batch, "vector"), mean, axes)
            ends = pa.array(np.arange(0, short.size + 1, short.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.ListArray.from_arrays(ends, pa.array(short.ravel()))],
                names=["id", "vector", "short"])

    schema = f"id {id_type}, vector array<int>, short array<double>"
    kept.select("id", "vector").mapInArrow(shorten, schema).write.parquet(f"{work_dir}/vectors")
    vectors = spark.read.schema(schema).parquet(f"{work_dir}/vectors")

    for _ in range(rounds if len(centroids) else 0):
        short_centroids = _short_form(centroids, mean, axes)

        def sums(batches, centroids=centroids, short_centroids=short_centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for _, values, cluster, _ in _blocks(batches, centroids, short_centroids):
                member = np.arange(len(centroids))[:, None] == cluster
                total += member @ np.hstack([values, np.ones((len(values), 1), np.int64)])
            yield _rows(total)

        total = np.zeros((len(centroids), dimensions + 1), object)
        for i, j, value in (vectors.select("vector", "short").mapInArrow(sums, "i int, j int, value bigint")
                            .groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect()):
            total[i, j] = int(value)
        centroids = np.array([[s // held[-1] for s in held[:-1]] if held[-1] else old
                              for held, old in zip(total.tolist(), centroids.tolist())], np.int64)

    short_centroids = _short_form(centroids, mean, axes)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _blocks(batches, centroids, short_centroids):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=[id_col, "cluster", "distance"])

    schema = f"`{id_col}` {id_type}, cluster int, distance bigint"
    vectors.mapInArrow(assign, schema).write.parquet(f"{work_dir}/assigned")
    return Clustering(spark.read.schema(schema).parquet(f"{work_dir}/assigned"), centroids.tolist())
