"""k-means clusters of vectors in whole numbers, assigned by way of a vector approximation file.

Every vector is stored beside its approximation: a byte a component that names the cell its value
lies in. In each round, tables looked up by these bytes give the least and the greatest distance the
vector can have from every centroid. Where one interval ends before all others begin, the nearest
centroid is certain; only where they overlap is the vector itself decoded.

Distances are taken less the vector's own squared length, seen from the middle of all centroids.
That share is the same for every centroid, so the order stays and the intervals are much shorter.

All sums are exact, so reruns agree. A round carries over each cluster's sum and corrects it by the
vectors that changed their cluster. Nothing but these sums (one row per centroid and component)
reaches the driver, and no vector is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifeed.llm.text import documents, written

CELLS = 256
# Greatest size of a scaled component: keeps squared distances of 64 components within 64 bits.
LIMIT = 2 ** 26
_MOVES = "cluster int, dim int, total bigint"


class Approximation:
    """Cells of every component: equal steps over its middle range, open up to its extremes."""

    def __init__(self, low: np.ndarray, high: np.ndarray, mean: np.ndarray, spread: np.ndarray):
        steps = mean[:, None] + spread[:, None] * np.linspace(-2.5, 2.5, CELLS - 1)
        inner = np.clip(np.ceil(steps).astype(np.int64), low[:, None], high[:, None] + 1)
        self.edges = np.column_stack([low, inner, high + 1])  # cell v holds edges[v] to edges[v + 1] - 1

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e[1:-1], v, side="right")
                                for e, v in zip(self.edges, vectors.T)]).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance from each centroid, by component and cell."""
        middle = centroids.sum(axis=0) // len(centroids)
        centre = (centroids - middle).T[:, None, :]
        ends = [centre ** 2 - 2 * centre * (edge - middle[:, None])[:, :, None]
                for edge in (self.edges[:, :-1], self.edges[:, 1:] - 1)]
        return np.minimum(*ends), np.maximum(*ends)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector from every centroid."""
    return np.column_stack([((vectors - c) ** 2).sum(axis=1) for c in centroids])


class Nearest:
    """The nearest centroid by approximation alone, or -1 where the intervals overlap."""

    def __init__(self, cells: Approximation, centroids: np.ndarray):
        self.centroids = centroids
        self.least, self.greatest = cells.tables(centroids)

    def certain(self, codes: np.ndarray) -> np.ndarray:
        least = sum(table[column] for table, column in zip(self.least, codes.T))
        greatest = sum(table[column] for table, column in zip(self.greatest, codes.T))
        best, rows = greatest.argmin(axis=1), np.arange(len(codes))
        end = greatest[rows, best]
        least[rows, best] = np.iinfo(np.int64).max
        return np.where(end < least.min(axis=1), best, -1)

    def exact(self, vectors: np.ndarray) -> np.ndarray:
        return distances(vectors, self.centroids).argmin(axis=1)  # ties: the smaller number


def whole_vectors(table: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """Rows of ``table`` whose vector is usable, as (vec_id, vector): floor(scale * component).

    Vectors that are null, of another size, or hold null or non-finite components are left out. A
    component beyond 2 ** 26 after scaling counts as that limit.
    """
    fit = (F.size(column) == size) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return (table.where(F.coalesce(fit, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def _statistics(vectors: DataFrame, size: int) -> list:
    """Per component: count, sum, sum of squares and extremes over all vectors."""
    schema = "dim int, n bigint, total bigint, squares double, low bigint, high bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(0), size)
                yield pa.record_batch(
                    [np.arange(size, dtype=np.int32), np.full(size, len(v)), v.sum(axis=0),
                     (v.astype(float) ** 2).sum(axis=0), v.min(axis=0), v.max(axis=0)],
                    names=["dim", "n", "total", "squares", "low", "high"])

    return (vectors.select("vector").mapInArrow(run, schema).groupBy("dim")
            .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                 F.sum("squares").alias("squares"), F.min("low").alias("low"),
                 F.max("high").alias("high"))
            .orderBy("dim").collect())


def _moves(table: DataFrame, size: int, old: Nearest | None, new: Nearest) -> dict[int, list[int]]:
    """By cluster: change of its count, then of its sum in every component, since the last round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((len(new.centroids), size + 1), np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8)
            codes = codes.reshape(batch.num_rows, -1)
            before = old.certain(codes) if old else np.zeros(len(codes), np.int64)
            after = new.certain(codes)
            look = np.flatnonzero((before != after) | (after < 0))
            if not len(look):
                continue
            vectors = _matrix(batch.column(1).take(pa.array(look)), size)
            before, after = before[look], after[look]
            for found, nearest in ((before, old), (after, new)):
                open_ = found < 0
                if open_.any():
                    found[open_] = nearest.exact(vectors[open_])
            moved = before != after
            rows = np.column_stack([np.ones(moved.sum(), np.int64), vectors[moved]])
            np.add.at(change, after[moved], rows)
            np.subtract.at(change, before[moved], rows)
        cluster, dim = np.nonzero(change)
        yield pa.record_batch([cluster.astype(np.int32), dim.astype(np.int32), change[cluster, dim]],
                              names=["cluster", "dim", "total"])

    found: dict[int, list[int]] = {}
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    for row in (table.select("code", "vector").mapInArrow(run, _MOVES)
                .groupBy("cluster", "dim").agg(total).collect()):
        found.setdefault(row["cluster"], [0] * (size + 1))[row["dim"]] = int(row["total"])
    return found


def cluster_vectors(table: DataFrame, column: str = "embedding", size: int = 64, clusters: int = 8,
                    rounds: int = 10, scale: int = 1024, seed: str = "3") -> DataFrame:
    """Cluster, squared distance and inertia of every usable vector (see :func:`whole_vectors`).

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; equal ones are
    taken in the order of their components. Each round assigns all vectors to the nearest centroid
    (ties: the smaller number) and moves every centroid that has vectors to the floor of their mean.
    Fewer vectors than ``clusters`` give as many centroids as there are vectors, none gives no rows.
    A repeated vec_id is one vector per row; a null one hashes as an empty id. An inertia beyond 64
    bits is null. Other columns of ``table`` are not read.
    """
    vectors = written(whole_vectors(table, column, size, scale), "vectors")
    spark = vectors.sparkSession
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = vectors.orderBy(F.sha2(named, 256), "vector").limit(clusters).collect()
    schema = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
              "centroid_sha256 string")
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([row["vector"] for row in first], np.int64)

    stats = _statistics(vectors, size)
    count, mean = stats[0]["n"], np.array([float(r["total"]) / r["n"] for r in stats])
    spread = np.sqrt(np.maximum(0, [r["squares"] / r["n"] for r in stats] - mean ** 2))
    cells = Approximation(np.array([r["low"] for r in stats]), np.array([r["high"] for r in stats]),
                          mean, spread)
    coded = written(_with_codes(vectors, cells, size), "approximations")

    # All vectors start in cluster 0; the first round moves them to where they belong.
    sums = [[0] * (size + 1) for _ in centroids]
    sums[0] = [count, *(int(r["total"]) for r in stats)]
    last = None
    for _ in range(rounds):
        nearest = Nearest(cells, centroids)
        for cluster, change in _moves(coded, size, last, nearest).items():
            sums[cluster] = [a + b for a, b in zip(sums[cluster], change)]
        last = nearest
        centroids = np.array([[t // s[0] for t in s[1:]] if s[0] else list(c)
                              for s, c in zip(sums, centroids.tolist())], np.int64)
    return _assigned(vectors, centroids, size, schema)


def _with_codes(vectors: DataFrame, cells: Approximation, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.encode(_matrix(batch.column(0), size))
            yield pa.record_batch([pa.array([c.tobytes() for c in codes], pa.binary()), batch.column(0)],
                                  names=["code", "vector"])

    return vectors.select("vector").mapInArrow(run, "code binary, vector array<int>")


def _assigned(vectors: DataFrame, centroids: np.ndarray, size: int, schema: str) -> DataFrame:
    """Every vector's nearest centroid with the inertia of its cluster and of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(_matrix(batch.column(1), size), centroids)
            best = far.argmin(axis=1)
            yield pa.record_batch([batch.column(0), best.astype(np.int32), far[np.arange(len(far)), best]],
                                  names=["vec_id", "cluster", "distance"])

    found = written(vectors.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda n: n if n < 2 ** 63 else None
    facts = [(i, fits(inertia.get(i, 0)), fits(sum(inertia.values())),
              hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    about = found.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # One row per centroid, however many vectors there are.
    joined = found.join(F.broadcast(about), "cluster")
    return joined.select(*[part.split()[0] for part in schema.split(", ")])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters over all embeddings of the folder."""
    return cluster_vectors(documents(spark, data_dir, "embeddings"))
