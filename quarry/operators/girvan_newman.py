"""Girvan-Newman communities: cut the edge of highest betweenness, again and again, and keep the best partition.

A cut changes shortest paths only inside the connected piece that held the
edge, so all pieces of the graph are worked on at once, each as a group of its
own. A task stops after TASK_VISITS edge visits and hands its open pieces to
the next round, so no task holds a long search. A piece that needs more visits
for a single scoring is scored in batches of roots on many tasks, then cut. The
rounds are written to the shared work folder, from which a lost task is
repeated.

The next cut of the whole graph is always the best one on offer in any piece.
Every cut carries a text by which sorting puts all cuts in that order: the keys
of the cuts before it in its own pieces, without those that a later, greater
key made irrelevant.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import global_rank, running_totals
from quarry.operators import graph as G
from quarry.session import cut_lineage, work_dir

#: Edge visits of one task in one round: some ten seconds.
TASK_VISITS = 1 << 28
#: Edge visits whose numbers are held in memory at once.
BLOCK_VISITS = 1 << 20

#: Edges of open pieces, with ``betweenness`` null, and cuts, with ``live`` null.
ROUND = (
    "piece string, src string, dst string, src_degree long, dst_degree long, live boolean, first boolean, visits long,"
    " place string, betweenness double, splits int, residual long, standard long"
)


def edge_credits(a: np.ndarray, b: np.ndarray, roots: Iterable[int] | None = None) -> np.ndarray:
    """Share of the shortest paths from ``roots`` (default: all vertices) that runs over each edge a-b."""
    n, m = int(max(a.max(), b.max())) + 1, len(a)
    roots = np.arange(n) if roots is None else np.asarray(roots, np.int64)
    by_start = np.argsort(np.concatenate([a, b]), kind="stable")
    to, edge = np.concatenate([b, a])[by_start], by_start % m
    degree = np.bincount(np.concatenate([a, b]), minlength=n)
    begin = np.cumsum(degree) - degree
    credit = np.zeros(m)
    together = max(1, BLOCK_VISITS // (2 * m))
    for some in (roots[k : k + together] for k in range(0, len(roots), together)):
        # Places in these arrays stand for a root and a vertex that it reaches.
        seen, paths = np.zeros(len(some) * n, bool), np.zeros(len(some) * n)
        front = np.arange(len(some)) * n + some
        seen[front], paths[front] = True, 1
        steps = []
        while len(front):
            vertex = front % n
            times = degree[vertex]
            parent = np.repeat(front, times)
            at = np.arange(len(parent)) + np.repeat(begin[vertex] - np.cumsum(times) + times, times)
            child = parent - parent % n + to[at]
            new = ~seen[child]
            parent, child, over = parent[new], child[new], edge[at][new]
            np.add.at(paths, child, paths[parent])
            seen[child] = True
            steps.append((parent, child, over))
            front = np.unique(child)
        held = np.ones(len(some) * n)
        for parent, child, over in reversed(steps):
            share = held[child] * paths[parent] / paths[child]
            np.add.at(held, parent, share)
            credit += np.bincount(over, share, m)
    return credit


def _numbered(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vertex names in binary order, and the number of each edge's ends among them."""
    names, ends = np.unique(group[["src", "dst"]].to_numpy(str).T.ravel(), return_inverse=True)
    return names, ends[: len(group)], ends[len(group) :]


def _reached(a: np.ndarray, b: np.ndarray, start: int, n: int) -> np.ndarray:
    inside = np.zeros(n, bool)
    inside[start] = True
    while True:
        crossing = inside[a] != inside[b]
        if not crossing.any():
            return inside
        inside[a[crossing]] = inside[b[crossing]] = True


def _continue_cuts(group: pd.DataFrame, m: int, task_visits: int, stop_early: bool) -> pd.DataFrame:
    """Cuts a piece's edges until the task's visits are spent; returns the cuts and the pieces left open."""
    names, a, b = _numbered(group)
    full = np.zeros(len(names), np.int64)
    full[a], full[b] = group["src_degree"], group["dst_degree"]
    live = group["live"].to_numpy(bool)
    scores = group["score"].to_numpy(float) if group["score"].notna().any() else None
    words = group["place"].iloc[0].split("\0")
    place = [f"{a}\0{b}\0" for a, b in zip(words[:-1:2], words[1::2], strict=True)]

    def terms(members: np.ndarray, inner: np.ndarray) -> tuple[int, int]:
        """4m(inner edges) - K*K + S of the degrees left, and 4m(inner edges) - D*D of the first degrees."""
        own = inner[live[inner]]
        left = np.bincount(a[own], minlength=len(names)) + np.bincount(b[own], minlength=len(names))
        edges = 4 * m * len(inner)
        return edges - int(left.sum()) ** 2 + int((left * left).sum()), edges - int(full[members].sum()) ** 2

    open_pieces = [(np.arange(len(group)), place, bool(group["first"].iloc[0]))]
    rows, spent = [], 0
    while open_pieces:
        inner, place, first = open_pieces.pop()
        own = inner[live[inner]]
        if not len(own):
            continue
        if scores is None:
            local, ends = np.unique(np.concatenate([a[own], b[own]]), return_inverse=True)
            visits = 2 * len(own) * len(local)
            if spent + visits > task_visits:
                piece = names[local[0]]
                columns = [group[c].to_numpy()[inner] for c in ("src", "dst", "src_degree", "dst_degree")]
                rows += [(piece, *edge, alive, first, visits, "".join(place), None, None, None, None) for *edge, alive in zip(*columns, live[inner].tolist(), strict=True)]
                continue
            spent += visits
            own_scores = edge_credits(ends[: len(own)], ends[len(own) :]) / 2
        else:
            own_scores, scores = scores[own], None
        rounded = np.rint(own_scores * 1e9).astype(np.int64)
        best = np.lexsort((b[own], a[own], -rounded))[0]
        cut = own[best]
        members = np.zeros(len(names), bool)
        members[a[own]] = members[b[own]] = True
        before = terms(members, inner)
        live[cut] = False
        rest = np.delete(own, best)
        side = _reached(a[rest], b[rest], a[cut], len(names))
        parts = [(members, inner)]
        if not side[b[cut]]:
            parts = [(part, inner[part[a[inner]] & part[b[inner]]]) for part in (members & side, members & ~side)]
        residual, standard = (sum(x) - y for x, y in zip(zip(*[terms(*p) for p in parts], strict=True), before, strict=True))
        # Higher scores come first, then lesser names; a null character ends a name.
        key = f"{2**63 - int(rounded[best]):019d}{names[a[cut]]}\0{names[b[cut]]}\0"
        while place and place[-1] < key:
            place = place[:-1]
        place = [*place, key]
        rows.append((None, names[a[cut]], names[b[cut]], None, None, None, None, None, "".join(place), own_scores[best], len(parts) - 1, residual, standard))
        if not stop_early or first or residual > 0:
            open_pieces += [(inner_part, place, False) for _, inner_part in parts]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in ROUND.split(",")], dtype=object)


def _batch_credits(group: pd.DataFrame) -> pd.DataFrame:
    """Edge credits of one batch of a piece's roots."""
    names, a, b = _numbered(group)
    roots = np.arange(len(names))[group["batch"].iloc[0] :: group["batches"].iloc[0]]
    return pd.DataFrame({"src": group["src"], "dst": group["dst"], "credit": edge_credits(a, b, roots)})


def cut_sequence(edges: DataFrame, stop_early: bool = False, task_visits: int = TASK_VISITS) -> DataFrame:
    """Every cut of the graph, in order: ``cut`` (from 1), ``src, dst, betweenness`` (just before it),
    ``splits`` (1 if it parts a community), ``residual`` and ``standard``.

    The last two are the cut's change of the residual modularity in units of
    1 / (8 m m), and of the standard one in units of 1 / (4 m m), for m edges.
    With ``stop_early`` no cuts follow, in its pieces, on one that doesn't raise
    the residual modularity, unless it is its component's first.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges.select("src", "dst"))
    m = edges.count()
    degree = G.degrees(edges)
    state = (
        edges.join(G.connected_components(edges).select(F.col("id").alias("src"), F.col("community").alias("piece")), "src")
        .join(degree.select(F.col("id").alias("src"), F.col("degree").alias("src_degree")), "src")
        .join(degree.select(F.col("id").alias("dst"), F.col("degree").alias("dst_degree")), "dst")
        .select("*", F.lit(True).alias("live"), F.lit(True).alias("first"), F.lit(0).cast("long").alias("visits"), F.lit("").alias("place"))
    )
    folder = work_dir(spark, "edge-cuts")
    run = lambda group: _continue_cuts(group, m, task_visits, stop_early)
    rounds = 0
    while True:
        large = state.where((F.col("visits") > task_visits) & F.col("live"))
        batches = F.ceil(F.col("visits") / task_visits).cast("int")
        dealt = large.select("piece", "src", "dst", batches.alias("batches"), F.explode(F.sequence(F.lit(0), batches - 1)).alias("batch"))
        credits = dealt.groupBy("piece", "batch").applyInPandas(_batch_credits, "src string, dst string, credit double")
        scores = credits.groupBy("src", "dst").agg((F.sum("credit") / 2).alias("score"))
        state = state.join(scores, ["src", "dst"], "left") if rounds else state.withColumn("score", F.lit(None).cast("double"))
        path = f"{folder}/round={rounds}"
        state.groupBy("piece").applyInPandas(run, ROUND).write.parquet(path)
        state = spark.read.schema(ROUND).parquet(path).where("betweenness is null")
        rounds += 1
        if state.isEmpty():
            break
    cuts = spark.read.schema(ROUND).parquet(*[f"{folder}/round={k}" for k in range(rounds)]).where("betweenness is not null")
    return global_rank(cuts.select("place", "src", "dst", "betweenness", "splits", "residual", "standard"), ["place"], "cut").drop("place")


def scored_cuts(edges: DataFrame, stop_early: bool = False, task_visits: int = TASK_VISITS) -> DataFrame:
    """``cut, src, dst, betweenness, n_communities, q_residual, q_standard``: each cut with the partition after it.

    The partition is the connected components, lone vertices included. Both
    modularities count the uncut graph's edges inside a community; the residual
    one sets them against the degrees left after the cuts, the standard one
    against those of the uncut graph.
    """
    edges = cut_lineage(edges.select("src", "dst"))
    m = edges.count()
    labels = cut_lineage(G.connected_components(edges))
    start = G.modularity(edges, edges, labels, m).first()
    n = labels.select("community").distinct().count()
    totals = running_totals(cut_sequence(edges, stop_early, task_visits), "cut", ["splits", "residual", "standard"])
    unit = float(max(m, 1)) ** 2
    return totals.select(
        "cut", "src", "dst", "betweenness",
        (F.col("splits") + n).alias("n_communities"),
        (F.col("residual") / (8 * unit) + F.lit(start["q_residual"])).alias("q_residual"),
        (F.col("standard") / (4 * unit) + F.lit(start["q_standard"])).alias("q_standard"),
    )


def components_after(edges: DataFrame, cuts: DataFrame, last: int) -> DataFrame:
    """``id, community`` of the graph without its first ``last`` cuts."""
    gone = cuts.where(F.col("cut") <= last).select("src", "dst")
    return G.connected_components(edges.join(gone, ["src", "dst"], "left_anti"), G.vertices(edges))


@dataclass
class SearchResult:
    labels: DataFrame  # id, community of the best partition
    best_q: float | None
    cuts: int
    stopped_by_limit: bool


def girvan_newman(edges: DataFrame, max_cuts: int | None = None, task_visits: int = TASK_VISITS) -> SearchResult:
    """The partition before the first cut, from the second on, that doesn't raise the residual modularity.

    With ``max_cuts`` the search ends after so many cuts at the latest, which
    ``stopped_by_limit`` reports.
    """
    edges = cut_lineage(edges.select("src", "dst"))
    m = edges.count()
    cuts = cut_lineage(cut_sequence(edges, True, task_visits))
    found = cuts.agg(F.count("*").alias("n"), F.min(F.expr("case when cut > 1 and residual <= 0 then cut end")).alias("stop")).first()
    best = found["n"] if found["stop"] is None else found["stop"] - 1
    limited = max_cuts is not None and best > max_cuts
    if limited:
        best = max_cuts
    made = best if found["stop"] is None or limited else best + 1
    gain = cuts.where(F.col("cut") <= best).agg(F.sum("residual")).first()[0]
    start = G.modularity(edges, edges, G.connected_components(edges), m).first()["q_residual"]
    q = None if gain is None else start + gain / (8.0 * m * m)
    return SearchResult(components_after(edges, cuts, best), q, made, limited)


def best_standard_partition(edges: DataFrame, task_visits: int = TASK_VISITS) -> DataFrame:
    """``id, community`` after the cut of highest standard modularity among all cuts; of equal ones the earliest."""
    edges = cut_lineage(edges.select("src", "dst"))
    cuts = cut_lineage(scored_cuts(edges, task_visits=task_visits))
    best = cuts.orderBy(F.round("q_standard", 9).desc(), "cut").select("cut").first()
    return components_after(edges, cuts, best["cut"] if best else 0)
