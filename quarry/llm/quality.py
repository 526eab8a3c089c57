"""Quality scores from document statistics by kernel ridge regression.

Each text gives some statistics of its characters, words and lines. Random
Fourier features of them approximate a Gaussian kernel; ridge weights come from
normal equations that tasks sum over their rows. Raw scores become
probabilities by isotonic regression on labelled rows kept out of the fit.

Null and empty texts have statistics of their own (all zero) and are scored
like any other. Rows with null labels are not learnt from; repeated rows are
scored alike. Without labels of both kinds every score is the mean label, or
one half. Only ``doc_id`` and ``text`` of the documents are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, table_path

FEATURES = 256
BANDWIDTH = 3.0
RIDGE = 1e-3
SCORE_BINS = 500

_KINDS = np.zeros((256, 7))
for _k, _bytes in enumerate([range(65, 91), [*range(97, 123), *range(128, 256)], range(48, 58), b".,;:'-", b"!?", b"|", b'"#$%&()*+/<=>@[\\]^_`{}~']):
    _KINDS[list(_bytes), _k] = 1


def text_statistics(text: str | None) -> list[float]:
    """Shares of character kinds, of words written oddly, of repeated words and lines, and sizes."""
    words = (text or "").split()
    if not words:
        return [0.0] * 16
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    kinds = raw @ _KINDS / raw.sum()
    lines = [line for line in text.split("\n") if line.strip()]
    n = len(words)
    halves = len(set(zip(words[::2], words[1::2], strict=False))) / max(1, n // 2)
    return [
        *kinds,
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        halves,
        sum(map(str.isupper, words)) / n,
        sum(not w[-1].isalnum() for w in words) / n,
        len(set(lines)) / len(lines),
        len(text) / n / 10,
        float(np.log1p(n)) / 5,
        float(np.log1p(n / len(lines))) / 5,
    ]


def _statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "statistics": [text_statistics(t) for t in batch["text"]]})


class FourierScorer:
    """Random Fourier features of standardised statistics, and the weights on them."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 17):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = rng.standard_normal((len(mean), FEATURES)) / BANDWIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def equations(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per line of the normal equations, summed over the task's rows."""
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = self.features(np.stack(batch["statistics"].to_numpy()))
                total += x.T @ np.column_stack([x, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"line": np.arange(len(total)), "terms": list(total)})

    def solve(self, equations: np.ndarray, n: int) -> None:
        left = equations[:, :-1] + RIDGE * n * np.diag([*np.ones(FEATURES), 0.0]) + 1e-9 * np.eye(len(equations))
        self.weights = np.linalg.solve(left, equations[:, -1])


def _summed(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"line": group["line"].head(1), "terms": [np.stack(group["terms"].to_numpy()).sum(axis=0)]})


def _scores(scorer: FourierScorer, raw: list[float], share: list[float]):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = scorer.features(np.stack(batch["statistics"].to_numpy())) @ scorer.weights
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.interp(found, raw, share)})

    return score


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every document, learnt from ``labels`` (doc_id, label 0 or 1)."""
    described = cut_lineage(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(_statistics, "doc_id long, statistics array<double>"))
    known = cut_lineage(described.join(labels.where("label is not null"), "doc_id").select("statistics", F.col("label").cast("double"), (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("calibrates")))
    fitted = known.where("not calibrates")
    n_statistics = len(text_statistics(None))
    moments = fitted.select("label", *[F.col("statistics")[k].alias(f"s{k}") for k in range(n_statistics)]).agg(
        F.count("*"), F.avg("label"), *[F.avg(f"s{k}") for k in range(n_statistics)], *[F.stddev_pop(f"s{k}") for k in range(n_statistics)]
    ).first()
    n, mean_label = moments[0], moments[1]
    if not n or mean_label in (0.0, 1.0):
        return described.select("doc_id", F.lit(0.5 if mean_label is None else mean_label).alias("score"))
    scorer = FourierScorer(np.array(moments[2 : 2 + n_statistics]), np.array(moments[2 + n_statistics :]))
    lines = fitted.mapInPandas(scorer.equations, "line int, terms array<double>").groupBy("line").applyInPandas(_summed, "line int, terms array<double>")
    scorer.solve(np.array([r["terms"] for r in sorted(lines.collect())]), n)  # FEATURES + 1 rows

    identity = _scores(scorer, [-10.0, 10.0], [-10.0, 10.0])
    held = known.where("calibrates").select(F.col("label").cast("long").alias("doc_id"), "statistics").mapInPandas(identity, "doc_id long, score double")
    bins = held.groupBy(F.round(F.col("score") * SCORE_BINS).alias("bin")).agg(F.avg("score").alias("raw"), F.avg("doc_id").alias("label"), F.count("*").cast("double").alias("weight"))
    # One mild example of each kind keeps probabilities off 0 and 1 in small samples.
    anchors = documents.sparkSession.createDataFrame([(-1.0, 0.0, 1.0), (2.0, 1.0, 1.0)], "raw double, label double, weight double")
    model = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(bins.select("raw", "label", "weight").union(anchors))
    return described.mapInPandas(_scores(scorer, model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()), "doc_id long, score double")


def id_share(doc_id: str, parts: int) -> Column:
    """A fixed share of the ids: the CRC-32 of the id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels of two thirds of the ids."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(id_share("doc_id", 3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(spark.read.parquet(table_path(tables_dir, "documents")), labels)
    held_out = F.coalesce(id_share("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
