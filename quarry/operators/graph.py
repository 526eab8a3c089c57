"""Graph operators on edge tables: overlap graphs, traversal, betweenness, communities.

Graphs are undirected and unweighted: an edge table holds ``src < dst``
(binary string order) once per edge, and vertices are the ids that occur in
it. Traversals are level-synchronous joins over an adjacency table holding
both directions; every level is checkpointed so lineage stays short and a
lost executor recomputes one level, not the whole search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.ordering import global_rank
from quarry.operators.components import component_labels
from quarry.operators.itemsets import basket_rows, pairs_sharing_counts
from quarry.session import cut_lineage


# ---------------------------------------------------------------- building graphs


def overlap_edges(pairs: DataFrame, node: str, item: str, threshold: int) -> DataFrame:
    """``src, dst, overlap``: node pairs sharing at least ``threshold`` distinct items.

    The nodes of an item are a basket. Only pairs that share some of their less
    popular items are formed, so a popular item never fans out into all pairs
    of its visitors.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    return pairs_sharing_counts(basket_rows(pairs, item, node), threshold).toDF("src", "dst", "overlap")


def canonical_edges(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``src, dst``: distinct undirected edges as (lesser, greater), self-loops dropped."""
    return (
        edges.select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def directed(edges: DataFrame) -> DataFrame:
    """``id, nbr``: both directions of every edge."""
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("nbr")).unionByName(
        edges.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
    )


def vertices(edges: DataFrame) -> DataFrame:
    """``id``: every endpoint."""
    return directed(edges).select("id").distinct()


def adjacency(edges: DataFrame) -> DataFrame:
    """``id, neighbors, degree``: sorted distinct neighbours per vertex."""
    return (
        directed(edges)
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("nbr")).alias("neighbors"))
        .select("id", "neighbors", F.size("neighbors").alias("degree"))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """``id, degree`` for every endpoint."""
    return directed(edges).groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("degree"))


# ---------------------------------------------------------------- components


def connected_components(edges: DataFrame, vertex_ids: DataFrame | None = None) -> DataFrame:
    """``id, community``: each vertex labelled by the least id it can reach.

    ``vertex_ids`` adds isolated vertices as their own components.
    """
    verts = vertices(edges)
    if vertex_ids is not None:
        verts = verts.unionByName(vertex_ids.select("id")).distinct()
    labels = component_labels(edges.select("src", "dst")).withColumnRenamed("node", "id")
    return verts.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("community"))


def label_propagation(edges: DataFrame, rounds: int = 5) -> DataFrame:
    """``id, community`` after synchronous rounds of label propagation.

    Every vertex starts with its own id; in each round all vertices at once
    take the label most frequent among their neighbours' previous labels
    (their own does not count), ties to the least label.
    """
    adj = cut_lineage(directed(edges))
    labels = cut_lineage(vertices(edges).select("id", F.col("id").alias("label")))
    for _ in range(rounds):
        seen = adj.join(labels.withColumnRenamed("id", "nbr"), "nbr").groupBy("id", "label").agg(
            F.count(F.lit(1)).alias("n")
        )
        best = seen.groupBy("id").agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("label"))
        labels = cut_lineage(best)
    return labels.select("id", F.col("label").alias("community"))


def community_list(labels: DataFrame) -> DataFrame:
    """``rank, size, members``: one row per community, by size then members."""
    groups = labels.groupBy("community").agg(F.array_sort(F.collect_list("id")).alias("members"))
    ranked = global_rank(groups.select(F.size("members").alias("size"), "members"), ["size", "members"])
    return ranked.select("rank", "size", "members")


def modularity_terms(original: DataFrame, current: DataFrame, labels: DataFrame) -> DataFrame:
    """``community, L, K, S, D``: inner edges of ``original``, sum and sum of squares of ``current`` degrees,
    and sum of ``original`` degrees.

    Vertices absent from ``current`` (isolated by cuts) have degree 0.
    """
    lab_src = labels.select(F.col("id").alias("src"), F.col("community").alias("c1"))
    lab_dst = labels.select(F.col("id").alias("dst"), F.col("community").alias("c2"))
    inner = (
        original.join(lab_src, "src").join(lab_dst, "dst").where(F.col("c1") == F.col("c2"))
        .groupBy(F.col("c1").alias("community")).agg(F.count(F.lit(1)).cast("double").alias("L"))
    )
    first = degrees(original).withColumnRenamed("degree", "first_degree")
    deg = labels.join(degrees(current), "id", "left").join(first, "id", "left").select(
        "community", *[F.coalesce(c, F.lit(0)).cast("double").alias(k) for c, k in (("degree", "k"), ("first_degree", "d"))]
    )
    sums = deg.groupBy("community").agg(F.sum("k").alias("K"), F.sum(F.col("k") * F.col("k")).alias("S"), F.sum("d").alias("D"))
    return sums.join(inner, "community", "left").select("community", F.coalesce("L", F.lit(0.0)).alias("L"), "K", "S", "D")


def modularity(original: DataFrame, current: DataFrame, labels: DataFrame, m: int) -> DataFrame:
    """One row ``q_residual, q_standard`` for a partition of a graph of ``m`` edges, of which ``current`` are left.

    Both set a community's inner edges in the original graph against those
    expected by chance: the residual form from the degrees left, the standard
    form from the original ones.
    """
    terms = modularity_terms(original, current, labels)
    two_m = 2.0 * m
    return terms.agg(
        (F.sum(F.col("L") - (F.col("K") * F.col("K") - F.col("S")) / F.lit(2.0 * two_m)) / F.lit(two_m)).alias("q_residual"),
        F.sum(F.col("L") / F.lit(float(m)) - F.pow(F.col("D") / F.lit(two_m), 2)).alias("q_standard"),
    )


# ---------------------------------------------------------------- shortest paths


def bfs(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """``root, id, level, parents, sigma`` for every root and every vertex it reaches.

    Level-synchronous breadth-first search from all roots at once. A
    neighbour of a level-L vertex lies at level L-1, L or L+1, so new vertices
    are found by removing only the last two levels, not everything visited.
    ``sigma`` counts shortest paths: 1 at the root, else the sum over parents.
    """
    adj = cut_lineage(directed(edges))
    if roots is None:
        roots = vertices(edges)
    start = roots.select(
        F.col("id").alias("root"), "id", F.lit(0).alias("level"),
        F.array().cast("array<string>").alias("parents"), F.lit(1.0).alias("sigma"),
    )
    frontier = cut_lineage(start)
    previous = frontier.limit(0)
    found = [frontier]
    level = 0
    while not frontier.isEmpty():
        level += 1
        step = frontier.select("root", F.col("id").alias("parent"), F.col("sigma").alias("ps")).join(
            adj.withColumnRenamed("id", "parent"), "parent"
        ).select("root", F.col("nbr").alias("id"), "parent", "ps")
        seen = frontier.select("root", "id").unionByName(previous.select("root", "id"))
        fresh = step.join(seen, ["root", "id"], "left_anti")
        nxt = fresh.groupBy("root", "id").agg(
            F.array_sort(F.collect_list("parent")).alias("parents"), F.sum("ps").alias("sigma")
        ).select("root", "id", F.lit(level).alias("level"), "parents", "sigma")
        previous, frontier = frontier, cut_lineage(nxt)
        found.append(frontier)
    out = found[0]
    for lv in found[1:]:
        out = out.unionByName(lv)
    return out


def edge_credits(paths: DataFrame) -> DataFrame:
    """``root, src, dst, credit`` from a :func:`bfs` table, deepest level first.

    Each reached vertex holds 1 plus what its children passed to it and
    passes the share ``sigma(parent) / sigma(vertex)`` of that to each parent.
    """
    paths = cut_lineage(paths)
    depth = paths.agg(F.max("level")).first()[0] or 0
    spark = paths.sparkSession
    inbox = spark.createDataFrame([], "root string, id string, got double")
    credits = []
    for level in range(depth, 0, -1):
        here = paths.where(F.col("level") == level).join(inbox, ["root", "id"], "left").select(
            "root", "id", "parents", "sigma", (F.lit(1.0) + F.coalesce("got", F.lit(0.0))).alias("held")
        )
        parent_sigma = paths.where(F.col("level") == level - 1).select(
            "root", F.col("id").alias("parent"), F.col("sigma").alias("psigma")
        )
        shares = here.select("root", "id", "sigma", "held", F.explode("parents").alias("parent")).join(
            parent_sigma, ["root", "parent"]
        ).select(
            "root", "parent", "id", (F.col("held") * F.col("psigma") / F.col("sigma")).alias("credit")
        )
        shares = cut_lineage(shares)
        credits.append(shares)
        inbox = shares.groupBy("root", F.col("parent").alias("id")).agg(F.sum("credit").alias("got"))
    if not credits:
        return spark.createDataFrame([], "root string, src string, dst string, credit double")
    out = credits[0]
    for c in credits[1:]:
        out = out.unionByName(c)
    return out.select(
        "root", F.least("parent", "id").alias("src"), F.greatest("parent", "id").alias("dst"), "credit"
    )


def edge_betweenness(edges: DataFrame) -> DataFrame:
    """``src, dst, betweenness``: per-root credits summed over all roots and halved."""
    return edge_betweenness_from_paths(edges, bfs(edges))


def edge_betweenness_from_paths(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Betweenness of ``edges`` from a :func:`bfs` table over them."""
    credits = edge_credits(paths)
    scores = credits.groupBy("src", "dst").agg((F.sum("credit") / 2.0).alias("betweenness"))
    return edges.select("src", "dst").join(scores, ["src", "dst"], "left").select(
        "src", "dst", F.coalesce("betweenness", F.lit(0.0)).alias("betweenness")
    )


def rank_edges(scores: DataFrame) -> DataFrame:
    """Adds ``rank``: betweenness rounded to 9 places descending, then src, then dst."""
    keyed = scores.withColumn("_neg", -F.bround("betweenness", 9))
    ranked = global_rank(keyed, ["_neg", "src", "dst"])
    return ranked.select("rank", "src", "dst", "betweenness")


def top_edge(scores: DataFrame):
    """The single highest edge (ties: rounded score, then src, dst) as a Row, or None."""
    return scores.orderBy(F.bround("betweenness", 9).desc(), "src", "dst").select("src", "dst").first()


def cut_edge(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``edges`` without the one edge (src, dst)."""
    return edges.where(~((F.col("src") == src) & (F.col("dst") == dst)))


EDGE_SCHEMA = T.StructType([T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())])
