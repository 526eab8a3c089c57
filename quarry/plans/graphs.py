"""Graph jobs over the user overlap graph built from the visit pairs.

Two users are linked when they visited at least ``threshold`` of the same
businesses (header lines ignored, repeated pairs once). On that graph the
jobs compute adjacency, breadth-first levels and shortest-path counts,
edge credits and betweenness, connected components and their modularity,
label-propagation communities and Girvan-Newman communities.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import girvan_newman as gn
from quarry.operators import graph as G
from quarry.plans.baskets import visit_pairs
from quarry.session import cut_lineage, work_dir
from quarry.sources import readers, sinks

THRESHOLD = 6
LABEL_ROUNDS = 5

log = logging.getLogger(__name__)


def overlap_graph(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``src, dst, overlap`` of the user overlap graph, materialised once."""
    return cut_lineage(G.overlap_edges(visit_pairs(spark, tables_dir), "user_id", "business_id", threshold))


def _edges(spark, tables_dir, threshold):
    return overlap_graph(spark, tables_dir, threshold).select("src", "dst")


def overlap_edges(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """User pairs sharing at least ``threshold`` distinct businesses, with the overlap."""
    return overlap_graph(spark, tables_dir, threshold)


def canonical_edges(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Distinct undirected edges of the overlap graph as (lesser, greater) id pairs."""
    return G.canonical_edges(_edges(spark, tables_dir, threshold))


def graph_adjacency(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``id, neighbors, degree`` for every user with at least one edge."""
    return G.adjacency(_edges(spark, tables_dir, threshold))


def bfs_levels(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``root, id, level, parents`` for every root and every vertex it reaches."""
    return G.bfs(_edges(spark, tables_dir, threshold)).select("root", "id", "level", "parents")


def shortest_path_counts(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``root, id, sigma``: the number of shortest paths from every root."""
    return G.bfs(_edges(spark, tables_dir, threshold)).select("root", "id", "sigma")


def edge_credits(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``root, src, dst, credit``: the credit each edge receives from each root."""
    return G.edge_credits(G.bfs(_edges(spark, tables_dir, threshold)))


def edge_betweenness(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """``rank, src, dst, betweenness``, highest first; also written as the text report."""
    ranked = G.rank_edges(G.edge_betweenness(_edges(spark, tables_dir, threshold)))
    ranked = cut_lineage(ranked)
    out_dir = out_dir or work_dir(spark, "edge-betweenness")
    sinks.write_betweenness_report(ranked, out_dir)
    return ranked


def edge_betweenness_report(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """``line, text, src, dst, betweenness``: the lines of the written report and what they show."""
    out_dir = out_dir or work_dir(spark, "edge-betweenness")
    edge_betweenness(spark, tables_dir, threshold, out_dir)
    part = lambda k: F.regexp_extract("text", r"^\('(.*)', '(.*)'\),(.*)$", k)
    return readers.report_lines(spark, out_dir).select("*", part(1).alias("src"), part(2).alias("dst"), part(3).cast("double").alias("betweenness"))


def cut_top_edge(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The overlap graph's edges without its single highest-betweenness edge."""
    edges = _edges(spark, tables_dir, threshold)
    top = G.top_edge(G.edge_betweenness(edges))
    return edges if top is None else G.cut_edge(edges, top["src"], top["dst"])


def connected_components(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``id, community``: components labelled by their least member."""
    return G.connected_components(_edges(spark, tables_dir, threshold))


def component_modularity(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """One row ``q_residual, q_standard`` for the component partition of the uncut graph."""
    edges = _edges(spark, tables_dir, threshold)
    m = edges.count()
    labels = G.connected_components(edges)
    return G.modularity(edges, edges, labels, m)


def label_propagation_communities(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """``id, community`` after five synchronous rounds; also written as the text report."""
    labels = G.label_propagation(_edges(spark, tables_dir, threshold), LABEL_ROUNDS)
    labels = cut_lineage(labels)
    out_dir = out_dir or work_dir(spark, "label-propagation-communities")
    sinks.write_communities_report(G.community_list(labels), out_dir)
    return labels


def label_propagation_community_list(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``rank, size, members``: the label-propagation communities, by size then members."""
    return G.community_list(G.label_propagation(_edges(spark, tables_dir, threshold), LABEL_ROUNDS))


def girvan_newman_search(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD,
                         max_cuts: int | None = None) -> gn.SearchResult:
    result = gn.girvan_newman(_edges(spark, tables_dir, threshold), max_cuts=max_cuts)
    if result.stopped_by_limit:
        log.warning("Girvan-Newman search ended by the cut limit after %d cuts", result.cuts)
    return result


def girvan_newman_communities(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = THRESHOLD,
    max_cuts: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """``id, community`` of the best-modularity Girvan-Newman partition.

    Also writes the community text report and a one-line
    JSON note of cuts made, best score and whether the cut limit ended the
    search.
    """
    result = girvan_newman_search(spark, tables_dir, threshold, max_cuts)
    out_dir = out_dir or work_dir(spark, "girvan-newman-communities")
    sinks.write_communities_report(G.community_list(result.labels), f"{out_dir}/communities")
    note = spark.createDataFrame(
        [(result.cuts, result.best_q, result.stopped_by_limit)],
        "cuts int, best_modularity double, stopped_by_cut_limit boolean",
    )
    sinks.write_json_report(note, f"{out_dir}/search")
    return result.labels


def girvan_newman_community_list(
    spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD, max_cuts: int | None = None
) -> DataFrame:
    """``rank, size, members``: the Girvan-Newman communities, by size then members."""
    return G.community_list(girvan_newman_search(spark, tables_dir, threshold, max_cuts).labels)


def girvan_newman_cuts(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Every cut of the Girvan-Newman search until no edge is left, with both modularities of the partition after it."""
    return gn.scored_cuts(_edges(spark, tables_dir, threshold))


def girvan_newman_standard_communities(spark: SparkSession, tables_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """``id, community`` of the partition with the best standard modularity over all cuts."""
    return gn.best_standard_partition(_edges(spark, tables_dir, threshold))


# ---------------------------------------------------------------- SQL statements

MAX_SQL_LEVELS = 40

_GRAPH = f"""v AS (SELECT DISTINCT user_id AS u, business_id AS i FROM visits
          WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')),
e AS (SELECT a.u AS src, b.u AS dst, count(*) AS overlap FROM v a JOIN v b ON a.i = b.i AND a.u < b.u
      GROUP BY 1, 2 HAVING count(*) >= {THRESHOLD}),
d AS (SELECT src AS a, dst AS b FROM e UNION ALL SELECT dst AS a, src AS b FROM e),
vx AS (SELECT DISTINCT a AS id FROM d)"""

OVERLAP_EDGES_SQL = f"WITH {_GRAPH} SELECT src, dst, overlap FROM e"
CANONICAL_EDGES_SQL = f"WITH {_GRAPH} SELECT src, dst FROM e"
GRAPH_ADJACENCY_SQL = f"""WITH {_GRAPH}
SELECT a AS id, list_sort(list(b)) AS neighbors, CAST(count(*) AS INTEGER) AS degree FROM d GROUP BY a"""


def _levels_sql(max_levels: int = MAX_SQL_LEVELS) -> str:
    parts = [
        "l0 AS (SELECT id AS root, id, 0 AS level, CAST(1.0 AS DOUBLE) AS sigma, CAST([] AS VARCHAR[]) AS parents FROM vx)"
    ]
    for k in range(1, max_levels + 1):
        seen = f"l{k - 1}" if k == 1 else f"(SELECT root, id FROM l{k - 1} UNION ALL SELECT root, id FROM l{k - 2})"
        parts.append(
            f"""l{k} AS (SELECT p.root, d.b AS id, {k} AS level, sum(p.sigma) AS sigma, list_sort(list(p.id)) AS parents
  FROM l{k - 1} p JOIN d ON d.a = p.id
  WHERE NOT EXISTS (SELECT 1 FROM {seen} q WHERE q.root = p.root AND q.id = d.b)
  GROUP BY p.root, d.b)"""
        )
    union = " UNION ALL ".join(f"SELECT * FROM l{k}" for k in range(max_levels + 1))
    return ",\n".join(parts) + f",\npaths AS ({union})"


_PATHS = f"{_GRAPH},\n{_levels_sql()}"

BFS_LEVELS_SQL = f"WITH {_PATHS} SELECT root, id, CAST(level AS INTEGER) AS level, parents FROM paths"
SHORTEST_PATH_COUNTS_SQL = f"WITH {_PATHS} SELECT root, id, sigma FROM paths"

_CREDITS = f"""{_PATHS},
pr AS (SELECT root AS s, id AS v, level AS dv, unnest(parents) AS p FROM paths WHERE level > 0),
credits AS (
  SELECT pr.s AS root, least(pr.p, pr.v) AS src, greatest(pr.p, pr.v) AS dst,
         sum(ps.sigma * vt.sigma / st.sigma) AS credit
  FROM pr JOIN paths ps ON ps.root = pr.s AND ps.id = pr.p
          JOIN paths vt ON vt.root = pr.v
          JOIN paths st ON st.root = pr.s AND st.id = vt.id AND st.level = pr.dv + vt.level
  GROUP BY 1, 2, 3),
scores AS (SELECT e.src, e.dst, coalesce(sum(c.credit), 0) / 2 AS betweenness
           FROM e LEFT JOIN credits c ON c.src = e.src AND c.dst = e.dst GROUP BY 1, 2),
ranked AS (SELECT row_number() OVER (ORDER BY round(betweenness, 9) DESC, src, dst) AS rank, src, dst, betweenness
           FROM scores)"""

EDGE_CREDITS_SQL = f"WITH {_CREDITS} SELECT root, src, dst, credit FROM credits"
EDGE_BETWEENNESS_SQL = f"WITH {_CREDITS} SELECT rank, src, dst, betweenness FROM ranked"
CUT_TOP_EDGE_SQL = f"WITH {_CREDITS} SELECT src, dst FROM ranked WHERE rank > 1"

_COMPONENTS = f"""WITH RECURSIVE {_GRAPH},
reach(id, label) AS (SELECT id, id FROM vx UNION SELECT d.b, reach.label FROM reach JOIN d ON d.a = reach.id),
cc AS (SELECT id, min(label) AS community FROM reach GROUP BY id)"""

CONNECTED_COMPONENTS_SQL = f"{_COMPONENTS} SELECT id, community FROM cc"

COMPONENT_MODULARITY_SQL = f"""{_COMPONENTS},
deg AS (SELECT a AS id, count(*) AS k FROM d GROUP BY a),
m AS (SELECT count(*) AS m FROM e),
terms AS (
  SELECT cc.community,
         CAST(sum(deg.k) AS DOUBLE) AS big_k, CAST(sum(deg.k * deg.k) AS DOUBLE) AS big_s,
         CAST((SELECT count(*) FROM e JOIN cc c1 ON c1.id = e.src JOIN cc c2 ON c2.id = e.dst
               WHERE c1.community = cc.community AND c2.community = cc.community) AS DOUBLE) AS big_l
  FROM cc JOIN deg ON deg.id = cc.id GROUP BY cc.community)
SELECT sum(big_l - (big_k * big_k - big_s) / (4 * m.m)) / (2 * m.m) AS q_residual,
       sum(big_l / m.m - (big_k / (2 * m.m)) * (big_k / (2 * m.m))) AS q_standard
FROM terms, m GROUP BY m.m
"""


def _label_rounds_sql(rounds: int = LABEL_ROUNDS) -> str:
    parts = ["r0 AS (SELECT id, id AS label FROM vx)"]
    for k in range(1, rounds + 1):
        parts.append(
            f"""r{k} AS (SELECT id, label FROM (
  SELECT id, label, row_number() OVER (PARTITION BY id ORDER BY n DESC, label) AS pick
  FROM (SELECT d.a AS id, r.label, count(*) AS n FROM d JOIN r{k - 1} r ON r.id = d.b GROUP BY 1, 2))
  WHERE pick = 1)"""
        )
    return ",\n".join(parts)


LABEL_PROPAGATION_COMMUNITIES_SQL = f"""WITH {_GRAPH},
{_label_rounds_sql()}
SELECT id, label AS community FROM r{LABEL_ROUNDS}"""

LABEL_PROPAGATION_COMMUNITY_LIST_SQL = f"""WITH {_GRAPH},
{_label_rounds_sql()},
groups AS (SELECT list_sort(list(id)) AS members FROM r{LABEL_ROUNDS} GROUP BY label)
SELECT row_number() OVER (ORDER BY len(members), members) AS rank, CAST(len(members) AS INTEGER) AS size, members
FROM groups"""
