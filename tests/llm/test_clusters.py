import hashlib
import math

import numpy as np

from metropanel.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, values int, cluster string"


def plain(rows: list[tuple], k: int, rounds: int) -> dict:
    """The same clustering by comparing every vector with every centroid, in Python's whole numbers."""
    kept = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]
    centroids = [vector for _, vector in sorted(kept, key=lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest())[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, vector in kept:
            groups.setdefault(near(vector)[1], []).append(vector)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = {key: near(vector) for key, vector in kept}
    total = sum(distance for distance, _ in found.values())
    own = {n: sum(d for d, m in found.values() if m == n) for n in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {key: (n, distance, own[n], total, digest[n]) for key, (distance, n) in found.items()}


def test_clusters_equal_a_plain_comparison(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 64))
    vectors = [(centres[k % 6] + random.normal(size=64) * 0.3).astype(np.float32).tolist() for k in range(300)]
    vectors += [vectors[0], vectors[0], [0.0] * 64, [-1000.5] * 64]
    rows = list(enumerate(vectors))
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [1.0] * 63), (904, [float("nan")] * 64), (905, [float("inf")] * 64), (906, [1e30] * 64)]
    table = spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows + odd], SCHEMA)
    found = clusters.cluster_vectors(table.repartition(5), clusters=8, rounds=4).collect()
    assert {row.vec_id: tuple(row)[1:] for row in found} == plain(rows, 8, 4)
    assert len(found) == len(rows)


def test_few_vectors_repeated_rows_and_none(spark):
    one = [0.25] * 64
    rows = [(1, one), (1, one), (None, [0.5] * 64)]
    found = clusters.cluster_vectors(spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows], SCHEMA)).collect()
    assert sorted((row.vec_id or 0, row.distance) for row in found) == [(0, 0), (1, 0), (1, 0)]
    assert {row.cluster for row in found if row.vec_id == 1} == {0}
    empty = clusters.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns[-1] == "centroid_sha256"
