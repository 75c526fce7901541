"""Exact k-means of integer vectors with Shallot search.

Vectors are scaled and rounded down to integers, so distances, sums and means are exact and
do not depend on how Spark deals the rows. In every round each vector goes to its nearest centroid
(ties: the smaller number), then each centroid with vectors moves to their mean, rounded down.

Every vector remembers its nearest and second-nearest centroid, an upper bound of the distance to the
first and a lower bound of the distance to all others. While these bounds stay apart nothing is
computed. Otherwise the search starts from the closer of the two and visits the other centroids in
the order of their distance from that one. It ends where they are too far away to come
second, a ball that shrinks with every better centroid found. Bounds only rule centroids out;
what is left is compared by integer distances.

Vectors of another length and those with NULL, NaN or infinite components are left
out, as are NULL vectors. Repeated rows count as often as they occur. With fewer vectors than
centroids each one starts a centroid; an empty table gives an empty result. A component
beyond ``LARGEST`` after scaling stops the job, since squared distances would not fit 64 bits. Columns other than
id and vector are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbrand.runtime import materialize

LARGEST = 1 << 25
# Relative slack for rounding in the bounds.
SLACK = 1e-12
# Vectors compared at once.
ROWS_AT_ONCE = 4096


def integer_vectors(df: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the complete and finite vectors, each component scaled and rounded down."""
    vector = df[vector_col]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(whole, lambda x: x.between(-LARGEST, LARGEST))
    checked = F.when(fits, whole).otherwise(F.raise_error(F.lit(f"vector component beyond {LARGEST} after scaling")).cast("array<bigint>"))
    return df.where((F.size(vector) == size) & finite).select(df[id_col].alias("id"), checked.cast("array<int>").alias("vector"))


@dataclass
class Centroids:
    """The centroids of one round, how far each moved since the last, and their neighbours."""

    at: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        k = len(self.at)
        gaps = np.sqrt(((self.at[:, None, :] - self.at[None, :, :]) ** 2).sum(axis=2))
        np.fill_diagonal(gaps, -1.0)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)
        self.half_gap = self.gaps[:, 1] / 2 if k > 1 else np.full(k, np.inf)
        # The largest move among all others than each centroid.
        self.others_moved = np.array([np.delete(self.moved, c).max(initial=0.0) for c in range(k)])

    def distance(self, vectors: np.ndarray, c: np.ndarray | int) -> np.ndarray:
        """Squared distance of each vector to its centroid ``c``."""
        gap = vectors - self.at[c]
        return np.einsum("ij,ij->i", gap, gap)

    def assign(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Update, in place, the two nearest centroids and the bounds of each vector."""
        upper += (upper + self.moved[first]) * SLACK + self.moved[first]
        lower -= (lower + self.others_moved[first]) * SLACK + self.others_moved[first]
        apart = np.maximum(lower, self.half_gap[first] * (1 - SLACK))
        rows = np.flatnonzero(upper >= apart)
        d1 = self.distance(vectors[rows], first[rows])
        upper[rows] = np.sqrt(d1) * (1 + SLACK)
        near = upper[rows] >= apart[rows]
        rows, d1 = rows[near], d1[near]
        if len(rows) and len(self.at) > 1:
            self._search(vectors[rows], rows, d1, first, second, upper, lower)

    def _search(self, x: np.ndarray, rows: np.ndarray, d1: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        a, b = first[rows], second[rows]
        d2 = self.distance(x, b)
        swap = (d2 < d1) | ((d2 == d1) & (b < a))
        a, b, d1, d2 = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, d2, d1), np.where(swap, d1, d2)
        start, reach = a.copy(), np.sqrt(d1)
        open_ = np.arange(len(rows))
        for step in range(1, len(self.at)):
            # Further neighbours of the start are further from the vector than its second-nearest centroid.
            inside = self.gaps[start[open_], step] <= (reach[open_] + np.sqrt(d2[open_])) * (1 + SLACK)
            open_ = open_[inside]
            if not len(open_):
                break
            c = self.neighbours[start[open_], step]
            d = self.distance(x[open_], c)
            nearer = (d < d1[open_]) | ((d == d1[open_]) & (c < a[open_]))
            next_ = ~nearer & (d < d2[open_])
            at = open_[nearer]
            b[at], d2[at] = a[at], d1[at]
            a[at], d1[at] = c[nearer], d[nearer]
            at = open_[next_]
            b[at], d2[at] = c[next_], d[next_]
        first[rows], second[rows] = a, b
        upper[rows], lower[rows] = np.sqrt(d1) * (1 + SLACK), np.sqrt(d2) * (1 - SLACK)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _assign_all(state: DataFrame, centroids: Centroids, size: int) -> DataFrame:
    """The next state: every vector with its two nearest centroids, bounds and squared distance."""
    shared = state.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                vectors = _matrix(part.column(1), size)
                bounds = [part.column(c).to_numpy().copy() for c in ("first", "second", "upper", "lower")]
                known.assign(vectors, *bounds)
                columns = [part.column(0), part.column(1), *map(pa.array, bounds), pa.array(known.distance(vectors, bounds[0]))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "first", "second", "upper", "lower", "distance"])

    kind = state.schema["id"].dataType.simpleString()
    rows = state.select("id", "vector", "first", "second", "upper", "lower")
    return rows.mapInArrow(run, f"id {kind}, vector array<int>, first int, second int, upper double, lower double, distance long")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors, owner = _matrix(batch.column(1), size), batch.column(0).to_numpy()
            for c in np.unique(owner):
                sums[c] += vectors[owner == c].sum(axis=0)
                counts[c] += np.count_nonzero(owner == c)
        some = np.flatnonzero(counts)
        columns = [np.repeat(some, size), np.tile(np.arange(size), len(some)), sums[some].ravel(), np.repeat(counts[some], size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])

    parts = state.select("first", "vector").mapInArrow(run, "cluster long, place long, total long, n long")
    out = centroids.copy()
    # One row per centroid and component.
    for cluster, place, total, n in parts.groupBy("cluster", "place").agg(F.sum("total"), F.sum("n")).collect():
        out[cluster, place] = total // n
    return out


def cluster_vectors(
    df: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(id, cluster, distance, centroid) of every kept vector; ``distance`` is squared, in scaled units.

    The first centroids are the vectors with the smallest SHA-256 of seed and id, in that
    order. After ``rounds`` rounds all vectors are assigned once more.
    """
    spark = df.sparkSession
    vectors = materialize(integer_vectors(df, size, scale, id_col, vector_col), spark, "cluster-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = vectors.orderBy(order, "vector").limit(clusters).collect()
    if not chosen:
        return vectors.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("vector").cast("array<bigint>").alias("centroid"))
    at = np.array([row["vector"] for row in chosen], np.int64)
    # Bounds that rule nothing out yet.
    start = {"first": F.lit(0), "second": F.lit(min(1, len(at) - 1)), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    state, centroids = vectors.withColumns(start), Centroids(at, np.zeros(len(at)))
    for last in range(rounds + 1):
        # Written in every round, so that a lost executor costs one round at most.
        state = materialize(_assign_all(state, centroids, size), spark, "cluster-round")
        if last < rounds:
            at = _means(state, centroids.at)
            centroids = Centroids(at, np.sqrt(((at - centroids.at) ** 2).sum(axis=1)))
    ends = spark.createDataFrame([(c, row) for c, row in enumerate(centroids.at.tolist())], "cluster int, centroid array<bigint>")
    # One row per centroid.
    return state.withColumnRenamed("first", "cluster").join(F.broadcast(ends), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "centroid")
