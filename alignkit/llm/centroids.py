"""Clustering of integer vectors around centroids, exact and independent of partitioning.

Vectors are scaled and rounded down to integers, so sums, means and distances
are whole numbers and come out the same however rows are spread over tasks.

Most centroids are ruled out without a full distance. All vectors are rotated
to the principal axes of the table; each row keeps its leading coordinates and
the length r of the rest. For a centroid with leading coordinates z and rest s,

    |x - c|^2  >=  |y - z|^2 + (r - s)^2,

so only centroids whose bound is within the best exact distance found are
compared in integers. Each round sends the driver one row per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.session import scratch_path, ship_package
from alignkit.sources.tables import table_path

EMBEDDINGS = "vec_id long, embedding array<float>"
# Rotated coordinates stored beside each vector.
LEADING = 16
# Largest component after scaling: a squared distance over 64 of them still fits a long.
LARGEST = 1 << 27
# Rows compared with all centroids at once.
ROWS_AT_ONCE = 2048


class Rotation:
    """The principal axes of a table of vectors, from its sums of components and of their products."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray, leading: int):
        self.mean = sums / count
        _, axes = np.linalg.eigh(products / count - np.outer(self.mean, self.mean))
        self.axes, self.leading = axes[:, ::-1], leading

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading rotated coordinates, and the length of the other ones."""
        turned = (vectors - self.mean) @ self.axes
        return turned[:, :self.leading], np.linalg.norm(turned[:, self.leading:], axis=1)


def nearest(
    vectors: np.ndarray, heads: np.ndarray, rests: np.ndarray, centroids: np.ndarray, rotation: Rotation,
) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller of equals) and the exact squared distance."""
    head, rest = rotation.apply(centroids)
    sizes = (heads**2).sum(1)[:, None] + (head**2).sum(1)
    bounds = sizes - 2 * heads @ head.T + (rests[:, None] - rest) ** 2
    # Far above the rounding error of the bound, far below any difference worth pruning.
    bounds -= 1e-9 * (sizes + rests[:, None] ** 2 + rest**2) + 1e-6
    likely = bounds.argmin(1)
    reach = ((vectors - centroids[likely]) ** 2).sum(1)
    rows, left = np.nonzero(bounds <= reach[:, None])
    exact = np.full(bounds.shape, np.iinfo(np.int64).max)
    exact[rows, left] = ((vectors[rows] - centroids[left]) ** 2).sum(1)
    exact[np.arange(len(vectors)), likely] = reach
    number = exact.argmin(1)
    return number, exact[np.arange(len(vectors)), number]


def whole_vectors(table: DataFrame, size: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """Rows with ``size`` finite components, as ``id, vector`` with components floor(scale * x)."""
    vector = F.col(vector_col)
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = F.lit(float(LARGEST))
    whole = F.transform(
        vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, F.lit(float(scale)) * x.cast("double")))).cast("int"))
    return table.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).alias("id"), whole.alias("vector"))


def fit_rotation(vectors: DataFrame, size: int, leading: int) -> Rotation | None:
    """Principal axes over all rows: each task sums products, and Spark adds up one row per component."""
    names = [f"c{i}" for i in range(size)]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"]).astype(float)
                rows = np.column_stack([rows, np.ones(len(rows))])
                total += rows.T @ rows
        if total[-1, -1]:
            yield pd.DataFrame(total, columns=[*names, "total"]).assign(part=np.arange(size + 1))

    schema = ", ".join(f"{name} double" for name in [*names, "total"])
    summed = vectors.select("vector").mapInPandas(products, f"{schema}, part int").groupBy("part").agg(
        *[F.sum(name).alias(name) for name in [*names, "total"]])
    total = np.array([row[1:] for row in sorted(summed.collect())])
    return Rotation(total[-1, -1], total[-1, :-1], total[:-1, :-1], leading) if len(total) else None


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def with_nearest(
    vectors: pd.Series, heads: pd.Series, rests: pd.Series, centroids: np.ndarray, rotation: Rotation,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a batch as an integer array, with their nearest centroids and squared distances."""
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        rows = np.stack(vectors[part]).astype(np.int64)
        yield rows, *nearest(rows, np.stack(heads[part]), rests[part].to_numpy(), centroids, rotation)


def move_centroids(turned: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """One round: every centroid moves to the floor of its vectors' mean; one without vectors stays."""
    count, size = centroids.shape
    names = ["members", *(f"c{i}" for i in range(size))]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((count, size + 1), np.int64)
        for batch in batches:
            for vectors, numbers, _ in with_nearest(batch["vector"], batch["head"], batch["rest"], centroids, rotation):
                for number in np.unique(numbers):
                    members = vectors[numbers == number]
                    total[number] += [len(members), *members.sum(0)]
        yield pd.DataFrame(total, columns=names).assign(number=np.arange(count)).query("members > 0")

    schema = ", ".join(f"{name} long" for name in [*names, "number"])
    moved = centroids.copy()
    summed = turned.select("vector", "head", "rest").mapInPandas(sums, schema).groupBy("number").agg(
        *[F.sum(name).alias(name) for name in names])
    for number, members, *total in summed.collect():
        moved[number] = [value // members for value in total]
    return moved


def cluster_vectors(
    table: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: float = 256, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Vectors with another number of components than ``size``, or with a null or
    non-finite one, are left out. The others become integers floor(scale * x),
    held within +-2^27. Returns per vector: ``id_col, cluster, distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256`` (of the centroid's components
    as decimal integers joined by commas). Equal vectors share a cluster; of
    equally near centroids the smaller number wins. Fewer vectors than
    ``clusters`` make as many centroids, an empty table gives no rows, repeated
    rows count each time, and other columns are ignored.
    """
    spark = table.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "centroids")
    vectors = whole_vectors(table, size, scale, id_col, vector_col)
    rotation = fit_rotation(vectors, size, min(LEADING, size - 1))
    schema = f"{id_col} long, cluster int, distance long"
    if rotation is None:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")

    @F.pandas_udf("head array<double>, rest double")
    def turn(vectors: pd.Series) -> pd.DataFrame:
        heads, rests = rotation.apply(np.stack(vectors)) if len(vectors) else ([], [])
        return pd.DataFrame({"head": list(heads), "rest": rests})

    vectors.select("id", "vector", turn("vector").alias("turned")).select("id", "vector", "turned.*").write.parquet(
        f"{folder}/turned")
    turned = spark.read.schema("id long, vector array<int>, head array<double>, rest double").parquet(f"{folder}/turned")
    centroids = first_centroids(turned, clusters, seed)
    for _ in range(rounds):
        centroids = move_centroids(turned, centroids, rotation)

    @F.pandas_udf("cluster int, distance long")
    def assign(vectors: pd.Series, heads: pd.Series, rests: pd.Series) -> pd.DataFrame:
        parts = [(number, distance) for _, number, distance in with_nearest(vectors, heads, rests, centroids, rotation)]
        number, distance = map(np.concatenate, zip(*parts)) if parts else ([], [])
        return pd.DataFrame({"cluster": number, "distance": distance})

    turned.select(F.col("id").alias(id_col), assign("vector", "head", "rest").alias("nearest")).select(
        id_col, "nearest.*").write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema(schema).parquet(f"{folder}/assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = spark.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid, so its size is bounded by ``clusters``.
    return assigned.join(F.broadcast(about), "cluster").select(id_col, "cluster", "distance", *about.columns[1:])


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All usable vectors of the ``embeddings`` table in 40 clusters."""
    return cluster_vectors(spark.read.schema(EMBEDDINGS).parquet(table_path(root, "embeddings")))
