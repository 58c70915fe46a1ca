"""Clustering embeddings around centroids, in exact integers.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps distances (times the
number of components) and stays in integers.  Its coefficients are ordered from coarse to fine,
by their number of sign changes.  Squared differences add up in that order; they can only grow,
so a centroid whose sum has passed the full distance of another is out.  Those left at the end
have all their coefficients summed, and the nearest one wins.

Each round reads the vectors once.  A task adds up its vectors by cluster, so only one row per
task and cluster is shuffled, and the driver gets one row per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm.tables import stored
from tillstack.sources.tables import read_table

COMPONENTS = 64
CENTROIDS = 16
ROUNDS = 3
# Components become whole numbers of this many steps to one.
STEPS = 64
# Up to here all sums of squares fit 64 bits.
LARGEST = 1 << 24
# How many coefficients are summed before centroids are ruled out, each time.
STAGES = (4, 8, 16, 32, 64)


def transformed(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of every row, its length a power of 2, coarse to fine."""
    return _butterflies(vectors)[:, _coarse_to_fine(vectors.shape[1])]


def _butterflies(vectors: np.ndarray) -> np.ndarray:
    rows, size = vectors.shape
    width = 1
    while width < size:
        pairs = vectors.reshape(rows, size // (2 * width), 2, width)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        width *= 2
    return vectors


def _coarse_to_fine(size: int) -> np.ndarray:
    return np.argsort((np.diff(_butterflies(np.eye(size, dtype=np.int64)), axis=1) != 0).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number in a tie, and its squared distance."""
    size = vectors.shape[1]
    points, centres = transformed(vectors), transformed(centroids)
    row, centre = (x.ravel() for x in np.indices((len(points), len(centres))))
    total = np.zeros(len(row), np.int64)
    limit, done = None, 0
    for upto in (*[s for s in STAGES if s < size], size):
        total += ((points[row, done:upto] - centres[centre, done:upto]) ** 2).sum(axis=1)
        done = upto
        if limit is None:
            likely = total.reshape(len(points), len(centres)).argmin(axis=1)
            limit = ((points - centres[likely]) ** 2).sum(axis=1)
        left = total <= limit[row]
        row, centre, total = row[left], centre[left], total[left]
    sums = np.full((len(points), len(centres)), np.iinfo(np.int64).max)
    sums[row, centre] = total
    cluster = sums.argmin(axis=1)
    return cluster, sums[np.arange(len(points)), cluster] // size


def whole_vectors(embeddings: pa.Array, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Which embeddings count, and those as whole numbers.

    An embedding counts if it has exactly so many components, none of them null or not finite.
    """
    lengths = embeddings.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == components)
    values = embeddings.take(pa.array(right)).flatten().cast(pa.float64())
    values = values.to_numpy(zero_copy_only=False).reshape(-1, components)
    finite = np.isfinite(values).all(axis=1)
    steps = np.floor(values[finite] * STEPS)
    if (np.abs(steps) > LARGEST).any():
        raise ValueError(f"an embedding has a component beyond {LARGEST // STEPS}")
    return right[finite], steps.astype(np.int64)


def _batches(components: int, work: Callable) -> Callable:
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = whole_vectors(batch.column("embedding"), components)
            yield work(batch.column("vec_id").take(pa.array(rows)), vectors)

    return over


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, components: int = COMPONENTS) -> np.ndarray:
    """The vectors that come first by a hash of their id; rows that repeat an id go by content."""

    def keep(ids: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        values = pa.FixedSizeListArray.from_arrays(pa.array(whole.ravel()), components).cast(pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([ids, values], ["vec_id", "whole"])

    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    kept = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(
        _batches(components, keep), "vec_id bigint, whole array<bigint>")
    # As a job of its own behind the limit, no task sends its first rows to the driver.
    rows = kept.orderBy(order.asc_nulls_last(), "whole").limit(count).coalesce(1).collect()
    return np.array([r["whole"] for r in rows], np.int64).reshape(-1, components)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    count, components = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, components), np.int64)
        for batch in batches:
            _, whole = whole_vectors(batch.column("embedding"), components)
            cluster, _ = nearest(whole, centroids)
            sizes += np.bincount(cluster, minlength=count)
            np.add.at(sums, cluster, whole)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "size": sizes[used], "sums": list(sums[used])})

    parts = vectors.select("embedding").mapInArrow(add, "cluster int, size bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(
        F.sum("size").alias("size"), *[F.sum(F.get("sums", F.lit(k))).alias(f"sum_{k}") for k in range(components)])
    moved = centroids.copy()
    for r in totals.collect():
        moved[r["cluster"]] = [r[f"sum_{k}"] // r["size"] for k in range(components)]
    return moved


def cluster_vectors(
    vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector that counts, and the final centroids.

    ``vectors`` has (vec_id, embedding).  Components are rounded down to 1/64.  ``distance`` is
    the squared distance in those steps.  Null embeddings and those with another number of
    components, nulls or values that are not finite have no row; repeated rows count each time.
    With fewer vectors than centroids there are only so many clusters.  Components beyond 262,144
    raise an error, as their distances would not fit 64 bits.
    """
    centroids = first_centroids(vectors, count, components)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(vectors, centroids)

    def assign(ids: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        cluster, distance = nearest(whole, centroids) if len(whole) else (np.empty(0), np.empty(0))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(cluster.astype(np.int32)), pa.array(distance.astype(np.int64))], ["vec_id", "cluster", "distance"])

    assigned = vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(
        _batches(components, assign), "vec_id bigint, cluster int, distance bigint")
    return assigned, centroids


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its cluster, its distance, and how tight its cluster and all are."""
    assigned, centroids = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    assigned = stored(assigned, "vector-clusters")
    # At most one row for each centroid.
    spread = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list, kind: str):
        return F.get(F.array(*[F.lit(v).cast(kind) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select(
        "vec_id", "cluster", "distance",
        of_cluster([spread.get(k, 0) for k in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("bigint").alias("inertia"),
        of_cluster(hashes, "string").alias("centroid_sha256"))
