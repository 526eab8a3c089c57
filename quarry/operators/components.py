"""Connected components of an edge table, by alternating star contractions.

Every round relinks each node's larger neighbours, then its smaller ones, to
the least node it knows. The edge table never grows beyond its first size and
long chains halve every round. Minima are aggregated before the shuffle; the
joins are plain equi-joins, whose skewed keys Spark splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` holds (node, other); each kept ``other`` is linked to the least of node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("low", "node").alias("low"))
    moved = links.join(least, "node")
    if larger:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.select(F.col("other").alias("node"), F.col("low").alias("other")).union(least.select("node", F.col("low").alias("other"))).where("node > other")


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` that is not the least of its component.

    ``edges`` has two columns of one type, in any order and direction. Null
    ends and self-links are ignored; repeated edges count once. An empty table
    gives an empty result.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    links = cut_lineage(links)
    seen = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = _relink(both, larger=True).distinct()
        links = cut_lineage(_relink(links, larger=False).distinct())
        # Unchanged links are stars: each node points at its component's least node.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = state
