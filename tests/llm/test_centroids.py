"""Clustering against whole-number arithmetic in plain Python."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np

from alignkit.llm import centroids


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int) -> dict[int, tuple]:
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    centres = [points[i] for i in sorted(points, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:clusters]]

    def assign() -> dict[int, tuple[int, int]]:
        near = {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres)) for i, p in points.items()}
        return {i: (n, distance) for i, (distance, n) in near.items()}

    for _ in range(rounds):
        members = assign()
        for n in range(len(centres)):
            own = [points[i] for i, (m, _) in members.items() if m == n]
            if own:
                centres[n] = [sum(column) // len(own) for column in zip(*own)]
    members = assign()
    total = Counter()
    for n, distance in members.values():
        total[n] += distance
    return {i: (n, d, total[n], sum(total.values()), sha256(",".join(map(str, centres[n])).encode()).hexdigest())
            for i, (n, d) in members.items()}


def test_clusters_match_plain_arithmetic(spark):
    draw = np.random.default_rng(5)
    hubs = draw.normal(0, 0.3, (6, 64))
    vectors = {i: (hubs[i % 6] + draw.normal(0, 0.05 + 0.1 * (i % 5), 64)).astype("f4").tolist() for i in range(300)}
    vectors |= {300 + i: vectors[0] for i in range(40)} | {400: [0.0] * 64, 401: [-0.001] * 64, 2**60 + 1: [90.5] * 64}
    odd = [(500, None), (501, []), (502, [0.5] * 63), (503, [0.5] * 65), (504, [None] + [0.5] * 63),
           (505, [float("nan")] + [0.5] * 63), (506, [float("-inf")] + [0.5] * 63)]
    rows = [(i, v, 7, "x") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int, id string").repartition(5)
    got = centroids.cluster_vectors(table, clusters=12)
    assert {row[0]: row[1:] for row in got.collect()} == plain_clusters(vectors, 12, 5)


def test_rows_without_ids_and_small_tables(spark):
    rows = [(None, [0.5] * 64), (None, [0.5] * 64), (1, [0.25] * 64)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in got) == [(0, 1, 0), (0, 1, 0), (1, 0, 0)]
    none = spark.createDataFrame(rows, "vec_id long, embedding array<float>").limit(0)
    assert centroids.cluster_vectors(none).columns == got[0].__fields__ and centroids.cluster_vectors(none).count() == 0
