"""Point clustering jobs: ingest, seeded loads, k-means and BFR with outliers.

Each job takes a folder holding the ``points`` table and returns a DataFrame.
BFR (Bradley, Fayyad and Reina) reads the points in ``n_loads`` seeded loads
and keeps three sets:

- discard set (DS): points folded into one of the k main clusters, which
  live on only as additive summaries;
- compression set (CS): small groups of outliers, also kept as summaries;
- retained set (RS): single outliers, kept as points.

Load 1 flags points in tiny groups of a ``25 k``-means as retained, seeds the
k clusters with k-means on the rest, and compresses the retained points.
Every later load assigns each point to the nearest DS cluster by diagonal
Mahalanobis distance when it is under ``alpha * sqrt(d)``, else to the
nearest CS cluster on the same test, else to the RS; then re-compresses the
RS and merges close CS clusters. After the last load each CS cluster close
enough to a DS cluster is folded into it. Points left in CS or RS get -1.

Summaries are frozen within a load, so the result does not depend on the
order of points inside a load. Each load's assignments are written as a
reliable checkpoint, so a lost executor recomputes at most one load.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_bucket
from quarry.operators import clustering as C
from quarry.session import cut_lineage, table_path, work_dir
from quarry.sources import readers, sinks

K = 10
SEED = 7
N_LOADS = 5
ALPHA = 2.0
# Groups of the first-load outlier search per main cluster.
OUTLIER_FACTOR = 25
# Groups per main cluster when the retained points are re-clustered.
RS_FACTOR = 5


def load_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Valid points (``id, features``, repeated ids once) and their dimension d."""
    points, _, d = C.validate_points(readers.points_raw(spark, table_path(tables_dir, "points")))
    return points, d


def _write_points(raw: DataFrame, out: str) -> DataFrame:
    points, quarantine, _ = C.validate_points(raw)
    sinks.write_table(quarantine, f"{out}/quarantine")
    sinks.write_table(points, f"{out}/points")
    return raw.sparkSession.read.parquet(f"{out}/points")


def ingest_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the points, write the point table and a quarantine table of malformed vectors.

    Writes ``<out>/points`` (``id, features``) and ``<out>/quarantine``
    (``id, features, reason``); returns the written point table.
    """
    return _write_points(readers.points_raw(spark, table_path(tables_dir, "points")), out_dir or work_dir(spark, "points"))


def load_raw_points(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same from CSV files without a header: id, a tag that is not used, then the features of each point."""
    return _write_points(readers.points_raw(spark, raw_dir, "csv"), out_dir or work_dir(spark, "raw-points"))


def split_chunks(spark: SparkSession, tables_dir: str, n: int = N_LOADS, seed: int = SEED) -> DataFrame:
    """``id, chunk``: the seeded split of the valid points into ``n`` loads."""
    points, _ = load_points(spark, tables_dir)
    return C.split_chunks(points, n, seed)


def kmeans_assign(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """``id, cluster``: Euclidean k-means of all valid points."""
    points, _ = load_points(spark, tables_dir)
    return C.kmeans_assign(cut_lineage(points), k, seed)


def small_cluster_outliers(
    spark: SparkSession, tables_dir: str, k: int = K, factor: int = OUTLIER_FACTOR, seed: int = SEED
) -> DataFrame:
    """``id, is_outlier``: points in tiny groups of a ``factor * k``-means of all valid points."""
    points, _ = load_points(spark, tables_dir)
    return C.small_cluster_outliers(cut_lineage(points), factor * k, seed=seed)


def first_load(spark: SparkSession, tables_dir: str, n_loads: int = N_LOADS, seed: int = SEED) -> tuple[DataFrame, int]:
    """The valid points of load 0 and d."""
    points, d = load_points(spark, tables_dir)
    chunks = C.split_chunks(points, n_loads, seed).where(F.col("chunk") == 0)
    return cut_lineage(points.join(chunks, "id", "left_semi")), d


def balanced_kmeans(spark: SparkSession, tables_dir: str, k: int = K, ratio: float = 1.8, seed: int = SEED) -> DataFrame:
    """``id, cluster, balanced``: k-means of the first load, refitted with new seeds while the
    largest cluster exceeds ``ratio`` times an even share.

    Some distributions have no such fit; the most even one of ten is then
    returned with ``balanced`` false.
    """
    load, _ = first_load(spark, tables_dir, seed=seed)
    labels, _, balanced = C.balanced_kmeans(load, k, ratio, seed)
    return labels.withColumn("balanced", F.lit(balanced))


def compress_retained(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """``id, kind, cluster``: the outliers among all valid points re-clustered into compression
    clusters (``kind='CS'``) and singletons left retained (``kind='RS'``)."""
    points, _ = load_points(spark, tables_dir)
    points = cut_lineage(points)
    flags = C.small_cluster_outliers(points, OUTLIER_FACTOR * k, seed=seed)
    retained = cut_lineage(points.join(flags.where("is_outlier"), "id", "left_semi"))
    return C.compress_retained(retained, RS_FACTOR * k, "c0-", seed)


# ------------------------------------------------------------------ BFR


@dataclass
class BfrResult:
    labels: DataFrame  # id, cluster (-1 for points left in CS or RS)
    assignments: DataFrame  # id, kind, cluster after the last load
    rounds: DataFrame  # round, n_ds, n_cs_clusters, n_cs, n_rs
    merges: DataFrame  # cluster, merged_into: every CS cluster to the CS cluster it ended in
    absorbed: DataFrame  # cluster, merged_into, distance: CS clusters against the DS
    ds: DataFrame  # DS summaries
    cs: DataFrame  # CS summaries before absorption


def _summaries_of(members: DataFrame, d: int) -> DataFrame:
    """Summaries of ``features`` per ``cluster``."""
    return C.cluster_summaries(members, d).select("cluster", "n", "sum", "sumsq")


def _counts(rnd: int, ds: DataFrame, cs: DataFrame, retained: DataFrame) -> tuple[int, int, int, int, int]:
    """A load's figures, read off the summaries."""
    clusters = cs.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return (rnd, ds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], *clusters, retained.count())


def _follow(maps: list[DataFrame]) -> DataFrame:
    """``cluster, merged_into``: every compression cluster with the one it ended in, after all loads' merges."""
    found = maps[0]
    for later in maps[1:]:
        moved = F.broadcast(later.toDF("merged_into", "_later"))
        known = found.join(moved, "merged_into", "left").select("cluster", F.coalesce("_later", "merged_into").alias("merged_into"))
        found = known.unionByName(later.join(found.select("cluster"), "cluster", "left_anti"))
    return found


def bfr(
    points: DataFrame,
    d: int,
    k: int = K,
    n_loads: int = N_LOADS,
    seed: int = SEED,
    alpha: float = ALPHA,
    scale: str = "stddev",
    absorb: bool = True,
    outlier_factor: int = OUTLIER_FACTOR,
) -> BfrResult:
    """Run BFR over ``points`` (``id, features``) of dimension ``d``.

    Each load is read once. What it leaves behind are summaries, the few
    retained points with their features, and each point's first cluster; later
    merges of clusters are looked up at the end. The first load should hold
    several points for each of the ``outlier_factor * k`` groups of its outlier
    search.
    """
    spark = points.sparkSession
    folder = work_dir(spark, "loads")
    points.select("id", "features", seeded_bucket(F.col("id"), seed, n_loads).alias("chunk")).write.partitionBy("chunk").parquet(folder)
    # The schema is given, as a folder without points holds no files to take it from.
    loads = spark.read.schema("id long, features array<double>, chunk int").parquet(folder)
    placed: list[DataFrame] = []  # id, kind, cluster of the points that left the retained set
    maps, rounds = [], []
    cs = spark.createDataFrame([], "cluster string, n long, sum array<double>, sumsq array<double>")
    ds = retained = None
    for rnd in range(n_loads):
        load = loads.where(F.col("chunk") == rnd).select("id", "features")
        if rnd == 0:
            # Outliers of a fine k-means are retained, k-means of the rest seeds the discard set.
            load = cut_lineage(load)
            flags = cut_lineage(C.small_cluster_outliers(load, outlier_factor * k, seed=seed))
            inliers = cut_lineage(load.join(flags.where(~F.col("is_outlier")), "id", "left_semi"))
            members = inliers.join(C.kmeans_assign(inliers, k, seed), "id").withColumn("cluster", F.col("cluster").cast("string"))
            members = cut_lineage(members)
            retained = load.join(flags.where("is_outlier"), "id", "left_semi")
            ds = cut_lineage(_summaries_of(members, d))
        else:
            close = F.col("distance") < C.threshold(d, alpha)
            near = cut_lineage(C.nearest_cluster(load, C.with_moments(ds), scale).withColumn("close", F.coalesce(close, F.lit(False))))
            members = near.where("close")
            far = near.where("not close").select("id", "features")
            near = cut_lineage(C.nearest_cluster(far, C.with_moments(cs), scale).withColumn("close", F.coalesce(close, F.lit(False))))
            compressed = near.where("close")
            placed.append(compressed.select("id", F.lit("CS").alias("kind"), "cluster"))
            retained = retained.unionByName(near.where("not close").select("id", "features"))
            ds = cut_lineage(C.add_summaries(ds.unionByName(_summaries_of(members, d)), d).select("cluster", "n", "sum", "sumsq"))
            cs = cs.unionByName(_summaries_of(compressed, d))
        placed.append(members.select("id", F.lit("DS").alias("kind"), "cluster"))
        # Few points: a shuffle leaves them in few partitions, and every round of k-means starts a task for each.
        retained = cut_lineage(retained.repartition("id"))
        grouped = cut_lineage(retained.join(C.compress_retained(retained, RS_FACTOR * k, f"c{rnd}-", seed + rnd), "id"))
        placed.append(grouped.where("kind = 'CS'").select("id", "kind", "cluster"))
        retained = grouped.where("kind = 'RS'").select("id", "features")
        parts = cs.unionByName(_summaries_of(grouped.where("kind = 'CS'"), d))
        cs, mapping = C.merge_close_clusters(C.add_summaries(parts, d), d, alpha, scale)
        cs = cs.select("cluster", "n", "sum", "sumsq")
        maps.append(mapping)
        rounds.append(_counts(rnd + 1, ds, cs, retained))

    merges = cut_lineage(_follow(maps))
    cs_final, ds_final = C.with_moments(cs), C.with_moments(ds)
    absorbed = cut_lineage(C.absorb_clusters(cs_final, ds_final, d, alpha, scale))
    placed.append(retained.select("id", F.lit("RS").alias("kind"), F.lit(None).cast("string").alias("cluster")))
    assign = reduce(DataFrame.unionByName, placed).join(F.broadcast(merges), "cluster", "left").select("id", "kind", F.coalesce("merged_into", "cluster").alias("cluster"))
    if absorb:
        fold = absorbed.where(F.col("merged_into").isNotNull()).select("cluster", F.col("merged_into").alias("ds"))
        assign = assign.join(F.broadcast(fold), (F.col("kind") == "CS") & (assign["cluster"] == fold["cluster"]), "left").select(
            "id", F.when(F.col("ds").isNotNull(), F.lit("DS")).otherwise(F.col("kind")).alias("kind"), F.coalesce("ds", assign["cluster"]).alias("cluster")
        )
        # The last load's counts include the fold.
        folded = cs.join(fold, "cluster").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        rnd, n_ds, n_clusters, n_cs, n_rs = rounds[-1]
        rounds[-1] = (rnd, n_ds + folded[1], n_clusters - folded[0], n_cs - folded[1], n_rs)
    labels = assign.select("id", F.when(F.col("kind") == "DS", F.col("cluster").cast("int")).otherwise(F.lit(-1)).alias("cluster"))
    rounds_df = spark.createDataFrame(rounds, "round int, n_ds long, n_cs_clusters long, n_cs long, n_rs long")
    return BfrResult(labels, assign, rounds_df, merges, absorbed, ds_final, cs_final)


def bfr_run(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED, absorb: bool = True) -> BfrResult:
    points, d = load_points(spark, tables_dir)
    return bfr(points, d, k, N_LOADS, seed, ALPHA, absorb=absorb)


def bfr_clustering(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """``id, cluster``: BFR clusters 0..k-1 of every valid point, -1 for outliers.

    Also writes the labels as CSV and the per-load counts.
    """
    result = bfr_run(spark, tables_dir, k, seed)
    out_dir = out_dir or work_dir(spark, "bfr-clustering")
    sinks.write_csv(result.labels, f"{out_dir}/labels", order_by=[F.col("id")])
    sinks.write_csv(result.rounds, f"{out_dir}/rounds", order_by=[F.col("round")])
    return result.labels


def write_bfr_report(result: BfrResult, path: str) -> None:
    """The text report: the counts after each load, then ``id,label`` of every point by id."""
    spark = result.labels.sparkSession
    titles = spark.createDataFrame([(0, "The intermediate results:"), (2, ""), (3, "The clustering results:")], "section int, line string")
    counts = F.concat_ws(",", "n_ds", "n_cs_clusters", "n_cs", "n_rs")
    parts = [
        titles.select("section", F.lit(0).cast("long").alias("at"), "line"),
        result.rounds.select(F.lit(1), F.col("round").cast("long"), F.concat(F.lit("Round "), "round", F.lit(": "), counts)),
        result.labels.select(F.lit(4), "id", F.concat_ws(",", "id", "cluster")),
    ]
    sinks.write_lines(reduce(DataFrame.union, parts), path, [F.col("section"), F.col("at")])


def bfr_labels_report(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """``line, text``: the lines of the written BFR report."""
    out_dir = out_dir or work_dir(spark, "bfr-report")
    write_bfr_report(bfr_run(spark, tables_dir, k, seed), out_dir)
    return readers.report_lines(spark, out_dir)


def bfr_round_counts(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """``round, n_ds, n_cs_clusters, n_cs, n_rs`` after each load, the last one after the final fold."""
    return bfr_run(spark, tables_dir, k, seed).rounds


def merge_close_clusters(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """``cluster, merged_into``: every compression cluster BFR made, with the cluster it was
    merged into (itself when it stayed apart)."""
    return bfr_run(spark, tables_dir, k, seed, absorb=False).merges


def absorb_clusters(spark: SparkSession, tables_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """``cluster, merged_into, distance``: the compression clusters left after the last load,
    each with the discard cluster it folds into (null when none is close enough)."""
    return bfr_run(spark, tables_dir, k, seed).absorbed
