"""Near-duplicate embeddings: learned binary codes, Hamming tables, reranking.

Iterative quantisation learns rotations of the principal axes whose signs make
balanced binary codes. Codes are cut into short substrings, one hash table
each; vectors that share an entry are candidates and are compared by cosine in
double precision. Large entries are compared in blocks, each a task's group,
which return sums and stars of links, never lists of pairs. A pair is counted
in the first table that brings it together.

The model is fitted on at most ``FIT_VECTORS`` vectors; all are indexed.
Vectors that are null, zero, hold null or non-finite numbers, or have another
length than most link with nothing. Equal vectors are compared once, with
their number as weight. Repeated ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import component_labels
from quarry.session import cut_lineage, table_path

FIT_VECTORS = 20_000
TABLES = 24
BITS = 16
BLOCK_VECTORS = 500


def learn_codes(sample: np.ndarray, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """A matrix and thresholds whose signs give TABLES * BITS bits, balanced over ``sample``."""
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh((sample - mean).T @ (sample - mean))
    projected = (sample - mean) @ axes
    rng = np.random.default_rng(seed)
    matrices: list[np.ndarray] = []
    while sum(m.shape[1] for m in matrices) < TABLES * BITS:
        rotation, _ = np.linalg.qr(rng.standard_normal((axes.shape[1], axes.shape[1])))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
            rotation = (left @ right).T
        matrices.append(axes @ rotation)
    matrix = np.hstack(matrices)[:, : TABLES * BITS]
    return matrix, np.median(sample @ matrix, axis=0)


def _encoder(matrix: np.ndarray, thresholds: np.ndarray):
    places = 1 << np.arange(BITS)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_numpy()).astype(float)
                bits = vectors / np.linalg.norm(vectors, axis=1)[:, None] @ matrix > thresholds
                yield batch.assign(codes=list((bits.reshape(-1, TABLES, BITS) @ places).astype(np.int32)))

    return encode


def _stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least index that each of ``n`` nodes reaches over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(x: dict[str, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids, weighted number of new links and star centre of the group's vectors that have any. ``vector`` has unit rows."""
    a, b = np.nonzero(x["vector"] @ x["vector"].T >= similarity)
    # A block pair compares its two chunks with each other, a block with itself all of its vectors.
    new = (a < b) & ((x["low"][0] == x["high"][0]) | (x["chunk"][a] != x["chunk"][b]))
    a, b = a[new], b[new]
    if not len(a):
        return None
    earlier = x["codes"][:, : x["table"][0]]
    first = ~(earlier[a] == earlier[b]).any(axis=1)
    a, b = a[first], b[first]
    if not len(a):
        return None
    ids, weight = x["class_id"], x["weight"]
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[_stars(a, b, len(ids))[linked]]


def _compared(similarity: float):
    key = ["table", "code", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; a key that a batch leaves open waits for the next one."""
        waiting: pd.DataFrame | None = None
        for batch in _with_end(batches):
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True) if batch is not None else waiting
            if rows is None or not len(rows):
                continue
            keys = rows[key].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(rows)]])
            waiting = None
            if batch is not None:
                waiting, starts = rows.iloc[starts[-2] :], starts[:-1]
            groups = [(a, b) for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > 1]
            if not groups:
                continue
            whole = {c: np.stack(rows[c].to_numpy()) if c in ("vector", "codes") else rows[c].to_numpy() for c in rows.columns}
            whole["vector"] = whole["vector"].astype(float)
            whole["vector"] /= np.linalg.norm(whole["vector"], axis=1)[:, None]
            found = [_compare({c: x[a:b] for c, x in whole.items()}, similarity) for a, b in groups]
            found = [x for x in found if x is not None]
            if found:
                ids, links, centres = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({"class_id": ids, "links": links, "centre": centres})

    return compare


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def linked_vectors(embeddings: DataFrame, similarity: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row, linked at a cosine of at least ``similarity``."""
    spark = embeddings.sparkSession
    numbers = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    sound = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = numbers.where(sound & F.col("vec_id").isNotNull())
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    alone = numbers.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if length is None:
        return alone
    usable = usable.where(F.size("vector") == length["length"])
    same = [F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")]
    keyed = cut_lineage(usable.select("vec_id", "vector", same[0].alias("h0"), same[1].alias("h1")))
    classes = keyed.groupBy("h0", "h1").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("weight"))
    distinct = keyed.withColumnRenamed("vec_id", "class_id").join(classes, ["class_id", "h0", "h1"]).dropDuplicates(["class_id"]).select("class_id", "weight", "vector")

    sample = np.array([r["vector"] for r in distinct.orderBy(F.xxhash64("class_id")).limit(FIT_VECTORS).select("vector").collect()])
    matrix, thresholds = learn_codes(sample / np.linalg.norm(sample, axis=1)[:, None])
    kind = usable.schema["vector"].dataType.simpleString()
    coded = cut_lineage(distinct.mapInPandas(_encoder(matrix, thresholds), f"class_id long, weight long, vector {kind}, codes array<int>"))

    entries = coded.select("*", F.posexplode("codes").alias("table", "code"))
    large = entries.groupBy("table", "code").count().where(F.col("count") > BLOCK_VECTORS).select("table", "code", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("chunks"))
    chunks = F.coalesce("chunks", F.lit(1))
    entries = entries.join(large, ["table", "code"], "left").withColumns({"chunks": chunks, "chunk": F.pmod(F.xxhash64("class_id"), chunks).cast("int")})
    # Each chunk meets itself and every other chunk of its entry once.
    met = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    key = ["table", "code", "low", "high"]
    found = met.repartition(*key).sortWithinPartitions(*key).select(*key, "chunk", "class_id", "weight", "vector", "codes").mapInPandas(_compared(similarity), "class_id long, links long, centre long")
    found = cut_lineage(found)
    labels = component_labels(found.select("class_id", "centre")).withColumnRenamed("node", "class_id")
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    named = classes.join(counts, "class_id", "left").join(labels, "class_id", "left").select(
        "h0", "h1", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id")
    )
    linked = keyed.join(named, ["h0", "h1"]).select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    unusable = ~sound | F.col("vec_id").isNull() | (F.size("vector") != length["length"])
    rest = numbers.where(F.coalesce(unusable, F.lit(True)))
    return linked.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return linked_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
