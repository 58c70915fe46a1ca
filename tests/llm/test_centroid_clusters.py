"""Clusters of embeddings against plain k-means in whole numbers, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tillstack.llm import centroid_clusters


def plain_clusters(rows, count, rounds):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]
    centres = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            own = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(((i, k, d) for (i, _), (d, k) in zip(kept, assign())), key=repr), centres


def test_clusters_equal_plain_ones(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss((i % 5) / 10 * (k % 3), 0.1) for k in range(64)]) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(60)] + [rows[3], (3, rows[9][1]), (None, rows[1][1])]
    rows += [(300, None), (301, []), (302, [0.1] * 63), (303, [0.1] * 63 + [None]), (304, [0.1] * 63 + [math.inf]),
             (305, [math.nan] * 64), (306, [0.0] * 64), (307, [-1.0] * 64)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3)
    for count, some in ((6, table), (16, table), (16, table.where("vec_id in (1, 2, 300)"))):
        want, centres = plain_clusters([tuple(r) for r in some.collect()], count, 3)
        assigned, got = centroid_clusters.cluster_vectors(some, count)
        assert got.tolist() == centres
        assert sorted(map(tuple, assigned.collect()), key=repr) == want


def test_ties_go_to_the_smaller_number():
    vectors = np.zeros((3, 64), np.int64)
    centroids = np.stack([np.full(64, 2), np.full(64, 1), np.full(64, -1), np.full(64, 1)])
    cluster, distance = centroid_clusters.nearest(vectors, centroids)
    assert cluster.tolist() == [1, 1, 1] and distance.tolist() == [64, 64, 64]


def test_tables_without_vectors(spark, tmp_path):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, cluster int")
    assigned, centroids = centroid_clusters.cluster_vectors(none)
    assert assigned.count() == 0 and len(centroids) == 0
    for name, table in (("none", none), ("null", spark.createDataFrame([(1, None, 2)], none.schema))):
        table.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert centroid_clusters.vector_clusters(spark, f"{tmp_path}/{name}").count() == 0
