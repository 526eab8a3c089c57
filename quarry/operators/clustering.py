"""Clustering operators: point validation, seeded loads, k-means, BFR summaries and assignment.

Points are ``id bigint, features array<double>`` frames. Cluster statistics
are kept as additive summaries (count, per-dimension sums and sums of
squares), so the summary of a union is the element-wise sum of the parts'
summaries and a load never needs to re-read earlier points.

Nearest-cluster search never emits point-cluster pairs. The summaries of a
set of clusters are folded into one row holding an array of clusters; that
row is broadcast and every point computes its distances with array
higher-order functions inside the generated code. The number of clusters in
one broadcast row is checked against ``MAX_CLUSTERS_PER_ROW``; more clusters
are split over several rows whose per-point minima are combined, so the
plan stays exact at any cluster count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.hashing import seeded_bucket
from quarry.session import cut_lineage

# Variances are floored here before they divide a distance.
VARIANCE_FLOOR = 1e-12
# Most clusters folded into one broadcast row (each holds two arrays of d doubles).
MAX_CLUSTERS_PER_ROW = 20_000
# K-means has converged when no centre moves farther; sums in another order move them by less.
CENTRE_TOLERANCE = 1e-9
# Groups under this part of an even share of the points are tiny.
TINY_SHARE = 0.3
# Cells of the distance matrix that cluster merging holds at a time.
DISTANCE_CELLS = 1 << 22


# ------------------------------------------------------------------ points


def vector_length(raw: DataFrame) -> int:
    """d: the most common feature-vector length (ties: the longer one)."""
    row = (
        raw.groupBy(F.size("features").alias("d"))
        .count()
        .orderBy(F.col("count").desc(), F.col("d").desc())
        .first()
    )
    if row is None:
        raise ValueError("no points")
    return int(row["d"])


def validate_points(raw: DataFrame, d: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """``(points, quarantine, d)``.

    A point is valid when its vector holds exactly ``d`` non-null values.
    Valid rows give ``id, features``, repeated ids once (rows equal in id
    are copies). Invalid rows give ``id, features, reason``.
    """
    d = d or vector_length(raw)
    n_null = F.size(F.filter("features", lambda x: x.isNull()))
    reason = (
        F.when(F.col("features").isNull(), F.lit("missing vector"))
        .when(F.size("features") != d, F.concat(F.lit(f"length != {d}: "), F.size("features").cast("string")))
        .when(n_null > 0, F.concat(F.lit("null values: "), n_null.cast("string")))
    )
    tagged = raw.withColumn("reason", reason)
    points = (
        tagged.where(F.col("reason").isNull())
        .select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<double>").alias("features"))
        .dropDuplicates(["id"])
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select("id", "features", "reason")
    return points, quarantine, d


def split_chunks(points: DataFrame, n: int = 5, seed: int = 0) -> DataFrame:
    """``id, chunk``: chunk 0..n-1 decided by the seed and the id alone."""
    return points.select("id", seeded_bucket(F.col("id"), seed, n).alias("chunk"))


# ------------------------------------------------------------------ k-means


def kmeans_fit(points: DataFrame, k: int, seed: int = 0, max_iter: int = 1000):
    """An MLlib k-means model over ``features``, run until no centre moves; raises if ``max_iter`` rounds don't suffice."""
    vectors = points.select("id", array_to_vector("features").alias("vec"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=CENTRE_TOLERANCE, featuresCol="vec", predictionCol="cluster")
    model = km.fit(vectors)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means with k={k} has not converged after {max_iter} rounds")
    return model, vectors


def kmeans_assign(points: DataFrame, k: int, seed: int = 0, max_iter: int = 1000) -> DataFrame:
    """``id, cluster``: Euclidean k-means labels 0..k-1.

    Fewer distinct points than ``k`` lowers k to the number of points; a
    single point is cluster 0.
    """
    n = points.count()
    if n == 0 or k <= 1 or n == 1:
        return points.select("id", F.lit(0).alias("cluster"))
    model, vectors = kmeans_fit(points, min(k, n), seed, max_iter)
    return model.transform(vectors).select("id", F.col("cluster").cast("int"))


def small_cluster_outliers(points: DataFrame, groups: int, tiny_share: float = TINY_SHARE, seed: int = 0) -> DataFrame:
    """``id, is_outlier``: members of tiny groups in a ``groups``-means.

    A group is tiny when it holds less than ``tiny_share`` of an even share of
    the points, so the same distribution gives the same outliers at any size.
    Points as few as the groups have no outliers.
    """
    labels = cut_lineage(kmeans_assign(points, groups, seed))
    sizes = labels.groupBy("cluster").count()
    even = labels.count() / max(groups, 1)
    return labels.join(F.broadcast(sizes), "cluster").select("id", (F.col("count") < tiny_share * even).alias("is_outlier"))


def balanced_kmeans(
    points: DataFrame, k: int, ratio: float = 1.8, seed: int = 0, max_tries: int = 10
) -> tuple[DataFrame, int, bool]:
    """``(labels, tries, balanced)``: refit with seeds ``seed, seed+1, ...`` while the largest
    cluster holds more than ``ratio`` times an even share; keep the most balanced fit."""
    n = points.count()
    limit = ratio * n / k
    best, best_size = None, None
    for t in range(max_tries):
        labels = kmeans_assign(points, k, seed + t)
        largest = labels.groupBy("cluster").count().agg(F.max("count")).first()[0] or 0
        if best is None or largest < best_size:
            best, best_size = labels, largest
        if largest <= limit:
            return labels, t + 1, True
    return best, max_tries, False


# ------------------------------------------------------------------ summaries


def cluster_summaries(assigned: DataFrame, d: int, cluster: str = "cluster") -> DataFrame:
    """``cluster, n, sum, sumsq, centroid, variance`` per cluster of ``id, features, <cluster>``.

    One hash aggregation with ``2 d`` sums (partial aggregation before the
    shuffle, so a hot cluster costs one row per map task).
    """
    x = [F.col("features")[i] for i in range(d)]
    agg = assigned.groupBy(F.col(cluster).alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(x[i]).alias(f"s{i}") for i in range(d)],
        *[F.sum(x[i] * x[i]).alias(f"q{i}") for i in range(d)],
    )
    summed = agg.select(
        "cluster",
        "n",
        F.array(*[F.col(f"s{i}") for i in range(d)]).alias("sum"),
        F.array(*[F.col(f"q{i}") for i in range(d)]).alias("sumsq"),
    )
    return with_moments(summed)


def with_moments(summed: DataFrame) -> DataFrame:
    """Adds ``centroid = sum / n`` and ``variance = max(sumsq / n - centroid^2, 0)``."""
    n = F.col("n").cast("double")
    centroid = F.transform("sum", lambda s: s / n)
    return summed.withColumn("centroid", centroid).withColumn(
        "variance",
        F.zip_with("sumsq", "centroid", lambda q, c: F.greatest(q / n - c * c, F.lit(0.0))),
    )


def add_summaries(parts: DataFrame, d: int) -> DataFrame:
    """Sum summaries (``cluster, n, sum, sumsq``) that share a cluster; recompute the moments."""
    agg = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col("sum")[i]).alias(f"s{i}") for i in range(d)],
        *[F.sum(F.col("sumsq")[i]).alias(f"q{i}") for i in range(d)],
    )
    return with_moments(
        agg.select(
            "cluster",
            "n",
            F.array(*[F.col(f"s{i}") for i in range(d)]).alias("sum"),
            F.array(*[F.col(f"q{i}") for i in range(d)]).alias("sumsq"),
        )
    )


# ------------------------------------------------------------------ distances


def scale_of(variance: Column, scale: str = "stddev") -> Column:
    """Per-dimension divisor: ``sqrt(max(var, eps))`` or, with ``scale='variance'``, ``max(var, eps)``."""
    floored = F.transform(variance, lambda v: F.greatest(v, F.lit(VARIANCE_FLOOR)))
    if scale == "stddev":
        return F.transform(floored, lambda v: F.sqrt(v))
    if scale == "variance":
        return floored
    raise ValueError(f"unknown scale {scale!r}")


def mahalanobis(x: Column, centroid: Column, divisor: Column) -> Column:
    """Diagonal Mahalanobis distance ``sqrt(sum(((x - c) / s)^2))``."""
    diffs = F.zip_with(x, centroid, lambda a, b: a - b)
    terms = F.zip_with(diffs, divisor, lambda t, s: (t / s) * (t / s))
    return F.sqrt(F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v))


def _cluster_rows(summaries: DataFrame, scale: str) -> list[DataFrame]:
    """Summaries folded into one-row frames of ``clusters array<struct<cluster, centroid, divisor>>``."""
    n = summaries.count()
    entry = F.struct(
        F.col("cluster").cast("string").alias("cluster"),
        F.col("centroid").alias("centroid"),
        scale_of(F.col("variance"), scale).alias("divisor"),
    )
    if n <= MAX_CLUSTERS_PER_ROW:
        return [summaries.agg(F.collect_list(entry).alias("clusters"))]
    parts = math.ceil(n / MAX_CLUSTERS_PER_ROW)
    numbered = summaries.withColumn("part", F.pmod(F.xxhash64("cluster"), F.lit(parts)))
    return [
        numbered.where(F.col("part") == i).agg(F.collect_list(entry).alias("clusters")) for i in range(parts)
    ]


def _with_nearest(table: DataFrame, summaries: DataFrame, scale: str, distance: Callable[[Column], Column]) -> DataFrame:
    """Adds ``distance, cluster`` of the summary with the least ``distance(summary)`` (ties: least name)."""
    out, found = table, []
    for i, row in enumerate(_cluster_rows(summaries, scale)):
        entry = lambda c: F.struct(distance(c).alias("distance"), c["cluster"].alias("cluster"))
        found.append(f"_nearest{i}")
        out = out.crossJoin(F.broadcast(row)).withColumn(found[-1], F.array_min(F.transform("clusters", entry))).drop("clusters")
    best = F.least(*found) if len(found) > 1 else F.col(found[0])
    out = out.withColumn("_best", best).drop(*found)
    return out.withColumn("distance", F.col("_best.distance")).withColumn("cluster", F.col("_best.cluster")).drop("_best")


def nearest_cluster(points: DataFrame, summaries: DataFrame, scale: str = "stddev") -> DataFrame:
    """Points with ``distance, cluster`` of their nearest summary (ties: least cluster name).

    ``points`` carry ``features``; ``summaries`` carry ``cluster, centroid,
    variance``. A point with no summary to measure gets nulls.
    """
    return _with_nearest(points, summaries, scale, lambda c: mahalanobis(F.col("features"), c["centroid"], c["divisor"]))


def threshold(d: int, alpha: float = 2.0) -> float:
    """``alpha * sqrt(d)``: the largest distance (exclusive) that joins a cluster."""
    return alpha * math.sqrt(d)


def mahalanobis_assign(
    points: DataFrame,
    summaries: DataFrame,
    d: int,
    alpha: float = 2.0,
    kind: str = "DS",
    scale: str = "stddev",
) -> DataFrame:
    """``id, kind, cluster, distance``: the nearest summary if closer than ``alpha * sqrt(d)``,
    else ``kind = 'RS'`` with a null cluster and the least distance."""
    near = nearest_cluster(points.select("id", "features"), summaries, scale)
    close = F.col("distance") < F.lit(threshold(d, alpha))
    return near.select(
        "id",
        F.when(close, F.lit(kind)).otherwise(F.lit("RS")).alias("kind"),
        F.when(close, F.col("cluster")).alias("cluster"),
        "distance",
    )


# ------------------------------------------------------------------ compression clusters


def compress_retained(retained: DataFrame, k: int, prefix: str, seed: int = 0) -> DataFrame:
    """``id, kind, cluster`` for retained points: k-means groups of two or more points become
    compression clusters named ``<prefix><label>``; singletons stay retained (``kind='RS'``).

    ``k`` is lowered to one less than the number of points; under two points
    nothing is grouped.
    """
    n = retained.count()
    if n < 2:
        return retained.select("id", F.lit("RS").alias("kind"), F.lit(None).cast("string").alias("cluster"))
    labels = kmeans_assign(retained, min(k, n - 1), seed)
    sized = labels.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("cluster")))
    grouped = F.col("size") >= 2
    return sized.select(
        "id",
        F.when(grouped, F.lit("CS")).otherwise(F.lit("RS")).alias("kind"),
        F.when(grouped, F.concat(F.lit(prefix), F.col("cluster").cast("string"))).alias("cluster"),
    )


def _nearest_others(centroid: np.ndarray, divisor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cluster's nearest other one and its distance; ties go to the first. Works on blocks of bounded size."""
    n, d = centroid.shape
    nearest, least = np.empty(n, np.int64), np.empty(n)
    step = max(1, DISTANCE_CELLS // (n * d))
    for at in range(0, n, step):
        rows = slice(at, min(n, at + step))
        gap = centroid[rows, None, :] - centroid[None, :, :]
        # The smaller of both directions: each centroid measured under the other's spread.
        distance = np.sqrt(np.minimum(((gap / divisor[None, :, :]) ** 2).sum(axis=2), ((gap / divisor[rows, None, :]) ** 2).sum(axis=2)))
        distance[np.arange(len(distance)), np.arange(rows.start, rows.stop)] = np.inf
        nearest[rows] = distance.argmin(axis=1)
        least[rows] = distance.min(axis=1)
    return nearest, least


def merge_close_clusters(summaries: DataFrame, d: int, alpha: float = 2.0, scale: str = "stddev") -> tuple[DataFrame, DataFrame]:
    """``(merged_summaries, merge_map)``: merge mutual-nearest pairs closer than ``alpha * sqrt(d)``
    until no pair is that close.

    Each round pairs every cluster with its nearest other cluster (ties by
    name); a pair merges when each is the other's nearest, into the lesser
    name, by summing its summaries. ``merge_map`` is ``cluster, merged_into``
    for every input cluster (itself when never merged).

    Summaries are model state, not data: their number is bounded by the
    callers' parameters (a few compression clusters per cluster and load), so
    the driver keeps them, as MLlib's k-means keeps its centres.
    """
    if scale not in ("stddev", "variance"):
        raise ValueError(f"unknown scale {scale!r}")
    spark = summaries.sparkSession
    rows = sorted(summaries.select("cluster", "n", "sum", "sumsq").collect(), key=lambda r: r["cluster"])
    names = [r["cluster"] for r in rows]
    n = np.array([r["n"] for r in rows], np.int64)
    sums = np.array([r["sum"] for r in rows], np.float64).reshape(len(rows), d)
    sumsqs = np.array([r["sumsq"] for r in rows], np.float64).reshape(len(rows), d)
    into = np.arange(len(rows))  # the cluster that each input cluster is part of now
    left = np.arange(len(rows))
    while len(left) > 1:
        size = n[left, None].astype(np.float64)
        centroid = sums[left] / size
        divisor = np.maximum(sumsqs[left] / size - centroid * centroid, VARIANCE_FLOOR)
        nearest, distance = _nearest_others(centroid, np.sqrt(divisor) if scale == "stddev" else divisor)
        here = np.arange(len(left))
        merging = (nearest[nearest] == here) & (distance < threshold(d, alpha)) & (here > nearest)
        if not merging.any():
            break
        gone, kept = left[merging], left[nearest[merging]]
        for total in (n, sums, sumsqs):
            total[kept] += total[gone]
        target = np.arange(len(rows))
        target[gone] = kept
        into, left = target[into], left[~merging]
    merged = [(names[i], int(n[i]), sums[i].tolist(), sumsqs[i].tolist()) for i in left]
    mapping = [(name, names[i]) for name, i in zip(names, into)]
    return (
        with_moments(spark.createDataFrame(merged, "cluster string, n long, sum array<double>, sumsq array<double>")),
        spark.createDataFrame(mapping, "cluster string, merged_into string"),
    )


def absorb_clusters(
    cs: DataFrame, ds: DataFrame, d: int, alpha: float = 2.0, scale: str = "stddev"
) -> DataFrame:
    """``cluster, merged_into, distance``: each compression cluster with its nearest discard
    cluster (smaller directed distance), ``merged_into`` null unless closer than ``alpha * sqrt(d)``."""
    me = cs.select(F.col("cluster").alias("_cs"), "centroid", scale_of(F.col("variance"), scale).alias("divisor"))
    either = lambda c: F.least(
        mahalanobis(F.col("centroid"), c["centroid"], c["divisor"]),
        mahalanobis(c["centroid"], F.col("centroid"), F.col("divisor")),
    )
    return _with_nearest(me, ds, scale, either).select(
        F.col("_cs").alias("cluster"),
        F.when(F.col("distance") < F.lit(threshold(d, alpha)), F.col("cluster")).alias("merged_into"),
        "distance",
    )
