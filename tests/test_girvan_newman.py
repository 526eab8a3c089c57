"""Girvan-Newman search against a brute-force version on small graphs built here."""

from __future__ import annotations

import itertools
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from quarry.operators import girvan_newman as gn


def _paths(adj, s):
    """Distance and number of shortest paths from s to every reachable vertex."""
    dist, count, q = {s: 0}, {s: 1}, deque([s])
    while q:
        v = q.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w], count[w] = dist[v] + 1, 0
                q.append(w)
            if dist[w] == dist[v] + 1:
                count[w] += count[v]
    return dist, count


def brute_betweenness(adj):
    """Share of shortest paths over each edge, summed over unordered vertex pairs."""
    info = {v: _paths(adj, v) for v in adj}
    scores = {}
    for a in adj:
        for b in adj[a]:
            if a < b:
                total = 0.0
                for s, t in itertools.combinations(sorted(adj), 2):
                    ds, cs = info[s]
                    if t not in ds:
                        continue
                    dt, ct = info[t]
                    for x, y in ((a, b), (b, a)):
                        if x in ds and y in dt and ds[x] + 1 + dt[y] == ds[t]:
                            total += cs[x] * ct[y] / cs[t]
                scores[(a, b)] = total
    return scores


def components(adj):
    seen, out = set(), []
    for v in sorted(adj):
        if v not in seen:
            dist, _ = _paths(adj, v)
            seen |= set(dist)
            out.append(frozenset(dist))
    return out


def residual_q(orig, adj, parts, m):
    q = 0.0
    for p in parts:
        inner = sum(1 for v in p for w in orig[v] if w in p) / 2
        k = sum(len(adj[v]) for v in p)
        sq = sum(len(adj[v]) ** 2 for v in p)
        q += inner - (k * k - sq) / (4 * m)
    return q / (2 * m)


def brute_girvan_newman(edges):
    """Cut the globally top edge, rescore everything, stop at the first non-increase."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    orig = {v: set(n) for v, n in adj.items()}
    m = len(edges)
    best_q, best_parts = None, components(adj)
    while True:
        scores = brute_betweenness(adj)
        if not scores:
            break
        a, b = min(scores, key=lambda e: (-round(scores[e], 9), e[0], e[1]))
        adj[a].discard(b)
        adj[b].discard(a)
        parts = components(adj)
        q = residual_q(orig, adj, parts, m)
        if best_q is None or q > best_q:
            best_q, best_parts = q, parts
        else:
            break
    return set(best_parts), best_q


def _random_graph(seed, groups=3, size=5, p_in=0.7, p_out=0.08):
    rnd = random.Random(seed)
    names = [f"v{g}{i:02d}" for g in range(groups) for i in range(size)]
    edges = []
    for a, b in itertools.combinations(names, 2):
        p = p_in if a[1] == b[1] else p_out
        if rnd.random() < p:
            edges.append((a, b))
    return edges


def test_two_triangles_and_a_bridge(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "e"), ("d", "f"), ("e", "f")]
    result = gn.girvan_newman(spark.createDataFrame(edges, "src string, dst string"))
    groups = {frozenset(r["members"]) for r in _lists(result.labels)}
    assert groups == {frozenset("abc"), frozenset("def")}


def _lists(labels):
    return labels.groupBy("community").agg({"id": "collect_list"}).withColumnRenamed("collect_list(id)", "members").collect()


def test_matches_brute_force_on_random_graphs(spark):
    for seed in range(4):
        edges = _random_graph(seed)
        want_parts, want_q = brute_girvan_newman(edges)
        result = gn.girvan_newman(spark.createDataFrame(edges, "src string, dst string"))
        got = {frozenset(r["members"]) for r in _lists(result.labels)}
        assert got == want_parts, seed
        assert abs(result.best_q - want_q) < 1e-9, seed


def brute_cuts(edges):
    """All cuts until no edge is left: edge, score, number of communities and both modularities after it."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    orig = {v: set(n) for v, n in adj.items()}
    m = len(edges)
    out = []
    while scores := brute_betweenness(adj):
        a, b = min(scores, key=lambda e: (-round(scores[e], 9), e[0], e[1]))
        adj[a].discard(b)
        adj[b].discard(a)
        parts = components(adj)
        inner = [sum(1 for v in p for w in orig[v] if w in p) / 2 for p in parts]
        standard = sum(n / m - (sum(len(orig[v]) for v in p) / (2 * m)) ** 2 for n, p in zip(inner, parts))
        out.append((a, b, round(scores[(a, b)], 6), len(parts), round(residual_q(orig, adj, parts, m), 9), round(standard, 9), parts))
    return out


@pytest.mark.parametrize("task_visits", [gn.TASK_VISITS, 150, 60])
def test_whole_sequence_matches_brute_force(spark, task_visits):
    """However little a task may do: single scorings in many batches, or many rounds, give the same cuts."""
    edges = _random_graph(5, groups=2, size=4) + [("x1", "x2")]
    want = brute_cuts(edges)
    graph = spark.createDataFrame(edges, "src string, dst string").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    found = gn.scored_cuts(graph, task_visits=task_visits).orderBy("cut").collect()
    assert [r["cut"] for r in found] == list(range(1, len(edges) + 1))
    assert [(r["src"], r["dst"], round(r["betweenness"], 6), r["n_communities"], round(r["q_residual"], 9), round(r["q_standard"], 9)) for r in found] == [w[:6] for w in want]


def test_best_standard_partition(spark):
    for seed in range(2):
        edges = _random_graph(seed)
        cuts = brute_cuts(edges)
        best = max(cuts, key=lambda c: c[5])
        found = gn.best_standard_partition(spark.createDataFrame(edges, "src string, dst string"))
        assert {frozenset(r["members"]) for r in _lists(found)} == set(best[6])


def test_cut_limit(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "e"), ("d", "f"), ("e", "f"), ("f", "g"), ("g", "h")]
    graph = spark.createDataFrame(edges, "src string, dst string")
    whole = gn.girvan_newman(graph)
    assert not whole.stopped_by_limit and whole.cuts > 1
    limited = gn.girvan_newman(graph, max_cuts=1)
    assert limited.stopped_by_limit and limited.cuts == 1 and limited.labels.select("community").distinct().count() == 2


def test_no_edges(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert gn.scored_cuts(empty).count() == 0
    assert gn.best_standard_partition(empty).count() == 0
    assert gn.girvan_newman(empty).labels.count() == 0
