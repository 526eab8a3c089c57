"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint holds the least ``SKETCH_SIZE`` of a text's five-word shingle
hashes, 48 bits each, as text. Fingerprints of parts merge into that of the
whole, and two of them estimate resemblance, containment and the number of
distinct shingles. Equal texts have equal fingerprints; a text without words
has an empty one, which resembles only another empty one.

The neighbour job walks documents in descending order of ``doc_id``: texts are
shuffled once, into groups whose upper ends are known ids, so that the document
that follows a group's last one can be sent along.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import shingle_set, word_hashes
from quarry.session import table_path

SKETCH_SIZE = 256
#: Texts hashed at once in a task.
TEXTS_AT_ONCE = 500

_RANGE = 1 << 48


def encode_sketch(values: np.ndarray) -> str:
    """Sorted hashes as text of eight characters each."""
    return base64.b64encode(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode_sketch(fingerprint: str) -> np.ndarray:
    """The hashes of a fingerprint, ascending."""
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merge_sketches(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of all parts' shingles together."""
    return np.unique(np.concatenate(sketches))[:SKETCH_SIZE] if sketches else np.zeros(0, np.uint64)


def sketch_texts(texts: list[str]) -> list[np.ndarray]:
    words, starts = word_hashes(pa.array(texts, pa.large_string()))
    # The upper bits of sorted hashes stay sorted.
    return [np.unique(shingle_set(words[a:b])[: 2 * SKETCH_SIZE] >> np.uint64(16))[:SKETCH_SIZE] for a, b in zip(starts[:-1], starts[1:], strict=True)]


def distinct_shingles(sketch: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below the sketch size."""
    return float(len(sketch)) if len(sketch) < SKETCH_SIZE else (SKETCH_SIZE - 1) * _RANGE / float(sketch[-1])


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated intersection over union of the shingle sets."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = merge_sketches(a, b)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second holds."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge_sketches(a, b)) / distinct_shingles(a))


def _joined_sketches(keys: list[str]):
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged = np.zeros(0, np.uint64)
        for fingerprint in group["fingerprint"]:
            merged = merge_sketches(merged, decode_sketch(fingerprint))
        return group[keys].head(1).assign(fingerprint=encode_sketch(merged))

    return merge


def merge_fingerprints(table: DataFrame, by: str, shares: int = 64) -> DataFrame:
    """One fingerprint for each value of ``by``; large groups are first merged in ``shares`` parts."""
    rows = table.select(by, "fingerprint", F.pmod(F.xxhash64("fingerprint"), F.lit(shares)).alias("share"))
    kind = table.schema[by].dataType.simpleString()
    parts = rows.groupBy(by, "share").applyInPandas(_joined_sketches([by, "share"]), f"`{by}` {kind}, share long, fingerprint string")
    return parts.select(by, "fingerprint").groupBy(by).applyInPandas(_joined_sketches([by]), f"`{by}` {kind}, fingerprint string")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come by group and descending id; each is finished when the next one of its group is there."""
    held: tuple | None = None
    for whole in batches:
        for at in range(0, len(whole), TEXTS_AT_ONCE):
            batch = whole.iloc[at : at + TEXTS_AT_ONCE]
            texts = batch["text"].tolist()
            rows = list(zip(batch["group"], batch["doc_id"], batch["sent_along"], texts, sketch_texts(texts), strict=True))
            if held is not None:
                rows.insert(0, held)
            pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:], strict=True) if a[0] == b[0] and not a[2]]
            held = rows[-1]
            changed = [edited(a[3], b[3]) for a, b in pairs]
            out = [
                (a[1], len(a[3]), hashlib.sha256(text.encode()).hexdigest(), encode_sketch(a[4]), encode_sketch(sketch), resemblance(a[4], sketch), resemblance(a[4], b[4]))
                for (a, b), text, sketch in zip(pairs, changed, sketch_texts(changed), strict=True)
            ]
            yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]).astype({"doc_id": "Int64"})


def neighbour_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, compared with each other and with the next document.

    The next document is that of the next lower ``doc_id``, after the last one
    the first. Null ids come last; rows with one id follow each other.
    """
    spark = documents.sparkSession
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), rank.alias("rank"))
    n_groups = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / n_groups for k in range(1, n_groups)]
    found = documents.select(rank.alias("rank")).agg(F.percentile_approx("rank", shares, 100_000).alias("ends"), F.max("rank").alias("top")).first()
    if found["top"] is None:
        return spark.createDataFrame([], _RESULT)
    ends = sorted({*(found["ends"] or []), found["top"]})  # one id for each group
    bounds = F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    # Binary search for the number of groups that end below this id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(ends).bit_length()))])
    below = lambda at, step: F.when((at + step <= len(ends)) & (F.get(bounds, at + step - 1) < F.col("rank")), at + step).otherwise(at)
    grouped = rows.withColumn("own", F.aggregate(steps, F.lit(0), below))
    # A group's first document is also the one that follows the last of the group above it.
    twice = F.array(F.struct(F.col("own").alias("group"), F.lit(False).alias("sent_along")), F.struct(((F.col("own") + 1) % len(ends)).alias("group"), F.lit(True).alias("sent_along")))
    places = F.when(F.col("rank") == F.get(bounds, F.col("own")), twice).otherwise(F.slice(twice, 1, 1))
    dealt = grouped.select("doc_id", "rank", "text", F.inline(places)).repartition("group")
    walked = dealt.sortWithinPartitions("group", "sent_along", F.desc("rank"), F.xxhash64("text"))
    return walked.select("group", "doc_id", "sent_along", "text").mapInPandas(_walk, _RESULT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return neighbour_fingerprints(spark.read.parquet(table_path(tables_dir, "documents")))
