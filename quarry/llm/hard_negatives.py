"""Hard negatives for contrastive training: the unlike-labelled vectors that score just below a positive.

Components are scaled to whole numbers, so that scores are exact and ties are
real. Anchors and candidates are dealt into blocks, and each task scores one
block against another. There the components of several candidates are made positive
by a bias and packed into separate fields of one wide integer. One
multiplication by an anchor's component then serves them all, and the fields of
the sum over the dimensions hold their exact scores.

Rows without an id, a label or a vector take no part, nor do vectors with a
null, non-finite or immense component or of another length than most. Of rows
with the same id the one with the least label, then vector, counts. An anchor
without positives, or a positive without negatives in range, gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import of_common_length, usable, whole_numbers
from quarry.session import cut_lineage

SCALE = 256
#: Largest scaled component; a hundred times a score still fits 64 bits.
LARGEST_COMPONENT = float(2**20)
BLOCK_ANCHORS = 32_768
BLOCK_CANDIDATES = 16_384
ANCHORS_AT_ONCE = 64
#: Bits of a wide integer. Doubles hold whole numbers up to this width exactly and multiply fastest.
WIDE_BITS = 53


def packed_scores(candidates: np.ndarray, anchors: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products of each anchor, in turn, with all candidates; both are matrices of whole numbers."""
    bias = int(np.abs(candidates).max(initial=0)) + 1
    longest = [math.isqrt(int((rows * rows).sum(axis=1).max(initial=0))) + 1 for rows in (anchors, candidates + bias)]
    # No sum, whole or in part, is greater than the product of the lengths.
    width = (longest[0] * longest[1]).bit_length() + 1
    if width > WIDE_BITS:
        yield from anchors @ candidates.T  # very long or large vectors: one plain product each
        return
    fields = WIDE_BITS // width
    size = -(-len(candidates) // fields)
    biased = np.vstack([candidates + bias, np.zeros((fields * size - len(candidates), candidates.shape[1]))]).reshape(fields, size, -1)
    places = width * np.arange(fields)
    packed = np.tensordot(2.0**places, biased, 1).T
    # Half a field's range is added to each, so that no negative sum borrows from the next one.
    half = 1 << (width - 1)
    middle = int(sum(half << int(place) for place in places))
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors[start : start + ANCHORS_AT_ONCE]
        sums = (some.astype(float) @ packed).astype(np.int64) + middle
        scores = (sums[:, None, :] >> places[:, None] & (1 << width) - 1) - half - bias * some.sum(axis=1)[:, None, None]
        yield from scores.reshape(len(some), -1)[:, : len(candidates)]


def _first(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` members of ``among`` with the highest scores, best first; of equal ones the first."""
    own = scores[among]
    if len(own) > count:
        near = own >= np.partition(own, len(own) - count)[len(own) - count]
        among, own = among[near], own[near]
    return among[np.argsort(-own, kind="stable")[:count]]


def _scored(rows: DataFrame, anchors: DataFrame, length: int, scale: int, choose, found: str) -> DataFrame:
    """``choose`` sees every anchor with each block of candidates, which are in order of their ids."""
    n_blocks, n_anchor_blocks = (max(1, -(-table.count() // size)) for table, size in ((rows, BLOCK_CANDIDATES), (anchors, BLOCK_ANCHORS)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("block", own(n_blocks)).withColumn("anchor_block", every(n_anchor_blocks))
    asked = anchors.withColumn("anchor_block", own(n_anchor_blocks)).withColumn("block", every(n_blocks))

    names = [field.split()[0] for field in found.split(", ")]
    nothing = pa.table({name: pa.array([], pa.int64()) for name in names})

    def score(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(candidates) or not len(asked):
            return nothing
        candidates = candidates.sort_by("vec_id")
        left, right = (whole_numbers(t.column("vector").combine_chunks(), scale, length) for t in (candidates, asked))
        ids, labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
        columns = [choose(row, scores, ids, labels) for row, scores in zip(asked.drop_columns(["vector"]).to_pylist(), packed_scores(left, right), strict=True)]
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in zip(*columns, strict=True)], names)

    return candidates.groupBy("block", "anchor_block").cogroup(asked.groupBy("block", "anchor_block")).applyInArrow(score, found)


def _leading(rows: DataFrame, group: list[str], score: str, number: str, count: int) -> DataFrame:
    """The ``count`` rows of each group with the highest score, ties by least ``number``, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), number)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = SCALE) -> DataFrame:
    """Each anchor's best positives, each with its hardest negatives.

    A row's score is the inner product of floor(``scale`` * component) with the
    anchor's. Positives are the other rows of the anchor's label with the
    highest scores. Negatives are rows of other labels that score at most as
    high as the positive and at least ``least_percent`` of it. Ties go to the
    smaller id. Returns ``anchor_id, positive_id, rank`` (of the negative, from
    1), ``negative_id, positive_score, negative_score``.
    """
    columns = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("is_anchor"))
    rows = columns.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"), scale, LARGEST_COMPONENT))
    rows, length = of_common_length(rows, "vector")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not length:
        return embeddings.sparkSession.createDataFrame([], result)
    rows = cut_lineage(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        best = _first(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), positives)
        return np.full(len(best), anchor["vec_id"]), ids[best], scores[best]

    def just_below(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        other = np.flatnonzero(labels != anchor["label"])
        own = scores[other]
        parts = []
        for positive in anchor["positives"]:
            high = positive["score"]
            best = _first(scores, other[(own <= high) & (100 * own >= least_percent * high)], negatives)
            parts.append((np.full(len(best), anchor["vec_id"]), np.full(len(best), positive["id"]), np.full(len(best), high), ids[best], scores[best]))
        return tuple(np.concatenate(c) for c in zip(*parts, strict=True))

    near = _leading(_scored(rows, anchors, length, scale, same_label, "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", positives)
    chosen = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = cut_lineage(anchors.join(chosen, "vec_id"))
    found = _scored(rows, asked, length, scale, just_below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _leading(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
