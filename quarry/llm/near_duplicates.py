"""Near-duplicate documents through an LSH forest over MinHash signatures.

Each document's set of five-word shingles gets a signature. The signature is
read as several short keys, one per tree; each tree is the key order of all
distinct sets. Neighbours in a tree's order that share a prefix are
candidates: where few sets are alike the first value is enough, and in dense
regions the order itself leads to the longest shared prefix, so the depth
adapts to the region and no group is ever paired with itself in full. Copies
edited apart may each resemble only their original; so each region's most
central documents are candidates for all of it. Candidates are confirmed on
the full shingle sets.

Results for odd rows: a null or empty text has no shingles and is linked with
nothing; equal sets are one class, however many rows share it; a repeated
``doc_id`` is judged alike each time; a row without ``doc_id`` is always kept.
Other columns, whatever their names, are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import component_labels
from quarry.llm.words import shingle_set, word_hashes
from quarry.session import cut_lineage, table_path

TREES = 16
DEPTH = 4
#: Central documents that every document of a region is compared with.
CENTRES = 8
#: Candidates whose signatures agree less than the threshold by this much are not looked at in full (4.5 standard deviations).
SIGNATURE_SLACK = 0.2

_SEEDS = np.random.default_rng(11).integers(1, 2**63, (TREES * DEPTH, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set, 31 bits each."""
    low = np.full(TREES * DEPTH, 2**31 - 1, np.int64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, ((_SEEDS * shingles[at : at + 4096]).min(axis=1) >> np.uint64(33)).astype(np.int64))
    return low.astype(np.int32)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, starts = word_hashes(batch.column(1))
        sizes, first, second, values = [], [], [], []
        for i in range(batch.num_rows):
            shingles = shingle_set(words[starts[i] : starts[i + 1]])
            sizes.append(len(shingles))
            first.append(int(shingles.sum(dtype=np.uint64).astype(np.int64)))
            second.append(int(np.bitwise_xor.reduce(shingles).astype(np.int64)) if len(shingles) else 0)
            values.append(_signature(shingles))
        flat = np.concatenate(values) if values else np.zeros(0, np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(first, pa.int64()),
                pa.array(second, pa.int64()),
                pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * (TREES * DEPTH), flat),
            ],
            ["doc_id", "n_shingles", "set_sum", "set_xor", "signature"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs next to each other in a tree's order that share at least the first key value."""
    last = None
    for batch in batches:
        rows = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
        if last is not None:
            rows = np.vstack([last, rows])
        if not len(rows):
            continue
        last = rows[-1:]
        alike = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
        ids = np.sort(np.column_stack([rows[1:, 2], rows[:-1, 2]])[alike], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], ["a", "b"])


def _confirmed(share: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, l_starts = word_hashes(batch.column(2))
            right, r_starts = word_hashes(batch.column(3))
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a = shingle_set(left[l_starts[i] : l_starts[i + 1]])
                b = shingle_set(right[r_starts[i] : r_starts[i + 1]])
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * both >= round(100 * share) * (len(a) + len(b) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return confirm


def _with_centres(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Adds pairs of each document with the most central ones of its region.

    A region is a connected group of candidates. Its consensus signature holds
    the most frequent value of each position; central documents agree with it
    most. One is taken from each hash share of the region, so that several
    are found by plain aggregates.
    """
    labels = component_labels(pairs).select(F.col("node").alias("class_id"), F.col("component").alias("region"))
    labels = labels.union(labels.select("region", "region").distinct())
    members = cut_lineage(labels.join(signatures, "class_id"))
    values = members.select("region", F.posexplode("signature").alias("place", "value")).groupBy("region", "place", "value").count()
    common = values.groupBy("region", "place").agg(F.max_by("value", F.struct("count", "value")).alias("value"))
    consensus = common.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("consensus"))
    near = members.join(consensus, "region").select(
        "region", "class_id", F.size(F.filter(F.zip_with("signature", "consensus", lambda x, y: x == y["value"]), lambda same: same)).alias("agreement")
    )
    share = F.pmod(F.xxhash64("class_id"), F.lit(CENTRES))
    centres = near.groupBy("region", share.alias("share")).agg(F.max_by("class_id", F.struct("agreement", "class_id")).alias("centre")).select("region", "centre")
    more = members.join(centres, "region").where("class_id != centre").select(F.least("class_id", "centre").alias("a"), F.greatest("class_id", "centre").alias("b"))
    return pairs.union(more).distinct()


def near_duplicate_groups(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked where their shingle sets' resemblance (intersection
    over union) is at least ``similarity``, a whole per cent. ``component_id``
    is the least ``doc_id`` reachable over links, ``kept`` marks that document.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = cut_lineage(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_sum long, set_xor long, signature array<int>"))
    key = ["n_shingles", "set_sum", "set_xor"]
    classes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    distinct = cut_lineage(classes.join(signed.select(F.col("doc_id").alias("class_id"), "signature", *key), ["class_id", *key]).dropDuplicates(["class_id"]).select("class_id", "signature"))

    keys = [F.element_at("signature", F.col("tree") * DEPTH + 1 + k).alias(f"v{k}") for k in range(DEPTH)]
    forest = distinct.select("class_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select("tree", *keys, "class_id")
    order = ["tree", *[f"v{k}" for k in range(DEPTH)], "class_id"]
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A pair that a range boundary parts in one tree stands together in the others.
    trees = forest.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    pairs = trees.select("tree", "v0", "class_id").mapInArrow(_neighbours, "a long, b long").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(distinct.select(F.col("class_id").alias(side), F.col("signature").alias(f"{side}_signature")), side)
    agree = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda same: same))
    pairs = cut_lineage(pairs.where(agree >= (similarity - SIGNATURE_SLACK) * TREES * DEPTH).select("a", "b"))

    pairs = cut_lineage(_with_centres(pairs, distinct))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = cut_lineage(texts.join(wanted, "doc_id"))
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)
    links = pairs.select("a", "b", "a_text", "b_text").mapInArrow(_confirmed(similarity), "a long, b long")

    labels = component_labels(links).withColumnRenamed("node", "class_id")
    named = classes.join(labels, "class_id", "left").select(*key, F.coalesce("component", "class_id").alias("class_component"))
    return signed.join(named, key, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("class_component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("class_component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a resemblance of 0.85."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")), similarity=0.85)
