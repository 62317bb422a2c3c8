"""K-means over whole-number vectors, with distances summed from tables of squared differences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metropanel.llm.components import checkpoint
from metropanel.llm.workers import ship_library

#: Each component is multiplied by SCALE and rounded down. Beyond LARGEST, sums of squares
#: could leave 64 bits, so such a vector counts as one without a usable number.
SCALE, LARGEST = 256, 1 << 26


def whole_vectors(vectors: DataFrame, size: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Return (id, values) of the vectors that have ``size`` finite components, as whole numbers."""
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.where((F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) <= F.lit(LARGEST / SCALE)))
    return usable.select("id", F.transform("vector", lambda x: F.floor(x * F.lit(float(SCALE))).cast("int")).alias("values"))


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return for each row the nearest centroid, the first of equally near ones, and its squared distance.

    For every dimension the squared difference of each value that occurs there from each
    centroid is tabulated once; the rows then only look theirs up and add them.
    """
    distances = np.zeros((len(values), len(centroids)), np.int64)
    for column, middle in zip(values.T, centroids.T):
        occurring, at = np.unique(column, return_inverse=True)
        distances += ((occurring.astype(np.int64)[:, None] - middle) ** 2)[at]
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(values)), found]


def _values(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("values").flatten().to_numpy().reshape(-1, size)


def _sum_up(centroids: np.ndarray):
    """Each task adds up its vectors by centroid and passes on one row a centroid and dimension."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            values = _values(batch, size)
            found, _ = nearest(values, centroids)
            order = np.argsort(found, kind="stable")
            here, first = np.unique(found[order], return_index=True)
            if len(here):
                sums[here] += np.add.reduceat(values[order].astype(np.int64), first, axis=0)
                counts += np.bincount(found, minlength=k)
        cluster, dimension = np.divmod(np.arange(k * size), size)
        full = counts[cluster] > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[full]) for x in (cluster, dimension, counts[cluster], sums.ravel())], ["cluster", "dimension", "n", "total"]
        )

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(_values(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return (id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    Vectors of another length than ``size``, null ones, and those with a component that is
    null, not finite or beyond LARGEST / SCALE are left out. The centroids start as the
    vectors whose ``seed:id`` has the smallest SHA-256, rows without an id last; fewer vectors
    give fewer clusters. In each round every vector goes to its nearest centroid (of equally
    near ones the first), and each centroid becomes the mean of its vectors, rounded down; one
    without vectors stays. Distances are squared, and inertia is their sum. All figures are
    exact. Repeated rows count and come back as often as they are there, an empty table gives
    an empty one, and further columns aren't read.

    A round moves ``clusters`` * ``size`` sums a task, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    whole = checkpoint(whole_vectors(vectors, size, id_column, vector_column))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "values").limit(clusters).collect()
    centroids = np.array([row["values"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        sums = whole.mapInArrow(_sum_up(centroids), "cluster bigint, dimension bigint, n bigint, total bigint")
        for row in sums.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            centroids[row.cluster, row.dimension] = row.total // row.n

    assigned = checkpoint(whole.mapInArrow(_assign(centroids), "id bigint, cluster int, distance bigint")) if first else whole.selectExpr("id", "0 AS cluster", "0L AS distance")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest() for middle in centroids.tolist()]
    known = [(k, own, sum(inertia.values()), digests[k]) for k, own in inertia.items()]
    table = spark.createDataFrame(known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
