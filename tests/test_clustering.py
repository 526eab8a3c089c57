"""Clustering operators on small point sets built here, and BFR on planted clusters."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering as C
from quarry.plans import points as P

RAW = "id bigint, batch_tag string, features array<double>"


def test_validate_points_quarantines_and_dedups(spark):
    rows = [
        (1, "a", [1.0, 2.0, 3.0]),
        (1, "a", [1.0, 2.0, 3.0]),  # a repeated row
        (2, "a", [0.0, None, 1.0]),  # a null element
        (3, "b", [5.0, 6.0]),  # short vector
        (4, "b", [7.0, 8.0, 9.0]),
    ]
    points, quarantine, d = C.validate_points(spark.createDataFrame(rows, RAW))
    assert d == 3
    assert sorted(r["id"] for r in points.collect()) == [1, 4]
    reasons = {r["id"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {2, 3}
    assert "null" in reasons[2] and "length" in reasons[3]


def test_split_chunks_is_seeded_and_balanced(spark):
    pts = spark.range(20000).select(F.col("id"), F.array(F.lit(0.0)).alias("features"))
    a = {r["id"]: r["chunk"] for r in C.split_chunks(pts, 5, 3).collect()}
    b = {r["id"]: r["chunk"] for r in C.split_chunks(pts.repartition(7), 5, 3).collect()}
    assert a == b
    sizes = [sum(1 for c in a.values() if c == i) for i in range(5)]
    sd = math.sqrt(20000 * 0.2 * 0.8)
    assert all(abs(s - 4000) <= 3 * sd for s in sizes)


def test_summaries_and_additivity(spark):
    rows = [(1, "x", [0.0, 0.0]), (2, "x", [4.0, 4.0]), (3, "y", [1.0, 3.0])]
    df = spark.createDataFrame(rows, "id bigint, cluster string, features array<double>")
    whole = {r["cluster"]: r for r in C.cluster_summaries(df, 2).collect()}
    assert whole["x"]["n"] == 2
    assert whole["x"]["centroid"] == [2.0, 2.0]
    assert whole["x"]["variance"] == [4.0, 4.0]
    parts = C.cluster_summaries(df.where("id = 1"), 2).unionByName(C.cluster_summaries(df.where("id != 1"), 2))
    added = {r["cluster"]: r for r in C.add_summaries(parts.select("cluster", "n", "sum", "sumsq"), 2).collect()}
    for c in whole:
        assert added[c]["n"] == whole[c]["n"]
        assert added[c]["sum"] == pytest.approx(whole[c]["sum"])
        assert added[c]["sumsq"] == pytest.approx(whole[c]["sumsq"])


def test_mahalanobis_case(spark):
    df = spark.createDataFrame([(1, "c", [0.0, 0.0]), (2, "c", [4.0, 4.0])], "id bigint, cluster string, features array<double>")
    summ = C.cluster_summaries(df, 2)
    probe = spark.createDataFrame([(9, [8.0, 2.0]), (10, [2.0, 2.0])], "id bigint, features array<double>")
    out = {r["id"]: r for r in C.mahalanobis_assign(probe, summ, 2, alpha=2.0).collect()}
    assert out[9]["distance"] == pytest.approx(3.0)
    assert out[9]["kind"] == "RS" and out[9]["cluster"] is None  # 3.0 is not under 2*sqrt(2)
    assert out[10]["kind"] == "DS" and out[10]["cluster"] == "c"


def test_nearest_cluster_split_over_rows_equals_one_row(spark, monkeypatch):
    rnd = random.Random(5)
    cl = [(i, f"k{i % 7}", [rnd.uniform(-9, 9), rnd.uniform(-9, 9)]) for i in range(70)]
    df = spark.createDataFrame(cl, "id bigint, cluster string, features array<double>")
    summ = C.cluster_summaries(df, 2)
    probe = df.select("id", "features")
    one = {r["id"]: (r["cluster"], r["distance"]) for r in C.nearest_cluster(probe, summ).collect()}
    monkeypatch.setattr(C, "MAX_CLUSTERS_PER_ROW", 2)
    split = {r["id"]: (r["cluster"], r["distance"]) for r in C.nearest_cluster(probe, summ).collect()}
    assert one == split


def _planted(spark, n_per=(300, 200, 100), outliers=6, seed=1):
    rnd = random.Random(seed)
    centres = [(0.0, 0.0, 0.0), (40.0, 0.0, 0.0), (0.0, 40.0, 40.0)]
    rows, truth = [], {}
    i = 0
    for c, n in zip(centres, n_per):
        for _ in range(n):
            rows.append((i, [x + rnd.gauss(0, 1.0) for x in c]))
            truth[i] = c
            i += 1
    for j in range(outliers):
        rows.append((i, [200.0 + 60 * j, -300.0, 500.0 - 90 * j]))
        truth[i] = None
        i += 1
    return spark.createDataFrame(rows, "id bigint, features array<double>"), truth


def test_kmeans_law(spark):
    pts, _ = _planted(spark, outliers=0)
    labels = C.kmeans_assign(pts, 3, seed=2)
    joined = pts.join(labels, "id")
    means = {r["cluster"]: r["centroid"] for r in C.cluster_summaries(joined, 3).collect()}
    for r in joined.collect():
        own = math.dist(r["features"], means[r["cluster"]])
        best = min(math.dist(r["features"], m) for m in means.values())
        assert own <= best * (1 + 1e-6) + 1e-9


def test_merge_close_clusters(spark):
    summ = spark.createDataFrame(
        [("a", [0.0, 0.0]), ("a", [2.0, 2.0]), ("b", [0.5, 0.5]), ("b", [2.5, 2.5]), ("c", [90.0, 90.0]), ("c", [92.0, 92.0])],
        "cluster string, features array<double>",
    )
    s = C.cluster_summaries(summ, 2)
    merged, mapping = C.merge_close_clusters(s, 2)
    m = {r["cluster"]: r["merged_into"] for r in mapping.collect()}
    assert m == {"a": "a", "b": "a", "c": "c"}
    sizes = {r["cluster"]: r["n"] for r in merged.collect()}
    assert sizes == {"a": 4, "c": 2}


def _merged_by_hand(members, limit):
    """Merges mutual-nearest clusters one round at a time; ``members`` maps each name to its points."""
    members = {name: list(points) for name, points in members.items()}
    into = {name: name for name in members}

    def moments(points):
        mean = [sum(x) / len(points) for x in zip(*points)]
        spread = [sum(v * v for v in x) / len(points) - m * m for x, m in zip(zip(*points), mean)]
        return mean, [math.sqrt(max(v, C.VARIANCE_FLOOR)) for v in spread]

    while True:
        known = {name: moments(points) for name, points in members.items()}

        def distance(a, b):
            (x, s), (y, t) = known[a], known[b]
            return min(math.dist([v / w for v, w in zip(x, u)], [v / w for v, w in zip(y, u)]) for u in (s, t))

        near = {a: min((distance(a, b), b) for b in known if b != a) for a in known}
        pairs = [(a, b) for a, (far, b) in near.items() if a > b and near[b][1] == a and far < limit]
        if not pairs:
            return members, into
        for gone, kept in pairs:
            members[kept] += members.pop(gone)
            into = {name: kept if now == gone else now for name, now in into.items()}


@pytest.mark.parametrize("cells", [1, 1 << 22])
def test_merge_close_clusters_equals_merging_by_hand(spark, monkeypatch, cells):
    monkeypatch.setattr(C, "DISTANCE_CELLS", cells)  # one cluster at a time, or all at once
    rnd = random.Random(3)
    members = {}
    for c in range(30):
        centre = [rnd.choice([0.0, 4.0, 9.0, 30.0]) + rnd.random() * 2 for _ in range(3)]
        members[f"c{c:02d}"] = [[x + rnd.gauss(0, 0.5) for x in centre] for _ in range(rnd.randint(3, 6))]
    rows = [(name, point) for name, points in members.items() for point in points]
    summaries = C.cluster_summaries(spark.createDataFrame(rows, "cluster string, features array<double>"), 3)
    merged, mapping = C.merge_close_clusters(summaries, 3)
    left, into = _merged_by_hand(members, C.threshold(3))
    assert {r["cluster"]: r["merged_into"] for r in mapping.collect()} == into
    assert {r["cluster"]: r["n"] for r in merged.collect()} == {name: len(points) for name, points in left.items()}
    assert 1 < len(left) < 30


def test_merge_without_clusters(spark):
    none = C.cluster_summaries(spark.createDataFrame([], "cluster string, features array<double>"), 3)
    merged, mapping = C.merge_close_clusters(none, 3)
    assert merged.count() == mapping.count() == 0


def test_absorb_clusters_takes_the_nearest_close_one(spark, monkeypatch):
    def summaries(centres):
        rows = [(name, [x + step, y - step]) for name, (x, y) in centres.items() for step in (-1.0, 1.0)]
        return C.cluster_summaries(spark.createDataFrame(rows, "cluster string, features array<double>"), 2)

    ds = summaries({"0": (0.0, 0.0), "1": (50.0, 0.0), "2": (3.0, 0.0)})
    cs = summaries({"near": (1.0, 0.0), "far": (20.0, 20.0)})
    for most in (20_000, 1):  # one broadcast row, or one for each cluster or so
        monkeypatch.setattr(C, "MAX_CLUSTERS_PER_ROW", most)
        found = {r["cluster"]: (r["merged_into"], r["distance"]) for r in C.absorb_clusters(cs, ds, 2).collect()}
        assert found["near"] == ("0", pytest.approx(1.0))
        assert found["far"][0] is None and found["far"][1] > C.threshold(2)
    alone = C.absorb_clusters(cs, ds.limit(0), 2).collect()
    assert [(r["merged_into"], r["distance"]) for r in alone] == [(None, None)] * 2


def test_compress_retained_groups_neighbours(spark):
    points = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.1, 0.0]), (3, [90.0, 0.0]), (4, [0.0, 90.0])], "id bigint, features array<double>")
    found = {r["id"]: (r["kind"], r["cluster"]) for r in C.compress_retained(points, 50, "c-").collect()}
    assert found[1] == found[2] and found[1][0] == "CS" and found[1][1].startswith("c-")
    assert found[3] == found[4] == ("RS", None)
    assert [r["kind"] for r in C.compress_retained(points.where("id = 3"), 50, "c-").collect()] == ["RS"]


@pytest.mark.parametrize("copies", [1, 20])
def test_outliers_do_not_depend_on_the_number_of_rows(spark, copies):
    points, truth = _planted(spark)
    many = points.select((F.col("id") * 100).alias("id"), "features", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    flags = C.small_cluster_outliers(many.select((F.col("id") + F.col("copy")).alias("id"), "features"), 15).collect()
    assert len(flags) == copies * len(truth)
    assert all(r["is_outlier"] for r in flags if truth[r["id"] // 100] is None)
    assert sum(r["is_outlier"] for r in flags if truth[r["id"] // 100]) < 0.1 * len(flags)


def test_unfinished_kmeans_is_an_error(spark):
    points, _ = _planted(spark)
    with pytest.raises(RuntimeError, match="not converged"):
        C.kmeans_assign(points, 20, max_iter=1)


def test_bfr_recovers_planted_clusters(spark):
    pts, truth = _planted(spark, n_per=(3000, 2000, 1000))
    result = P.bfr(pts, 3, k=3, n_loads=5, seed=4)
    labels = {r["id"]: r["cluster"] for r in result.labels.collect()}
    assert set(labels) == set(truth)
    # Planted outliers are labelled -1; each planted cluster keeps one label for
    # almost all of its points (points in the far tail may stay outliers).
    groups = {}
    for i, c in truth.items():
        groups.setdefault(c, Counter())[labels[i]] += 1
    assert set(groups[None]) == {-1}
    majority = []
    for c, counts in groups.items():
        if c is None:
            continue
        label, n = counts.most_common(1)[0]
        assert label != -1 and n >= 0.97 * sum(counts.values())
        majority.append(label)
    assert len(set(majority)) == 3
    rounds = result.rounds.orderBy("round").collect()
    assert [r["round"] for r in rounds] == [1, 2, 3, 4, 5]
    last = rounds[-1]
    assert last["n_ds"] + last["n_cs"] + last["n_rs"] == len(truth)
    assert last["n_ds"] == sum(c != -1 for c in labels.values())
