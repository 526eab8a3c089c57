"""Token totals by source, language and tokenizer version, kept up by signed changes.

Each batch of changes adds signed sums: an inserted document counts +1, a
deleted one -1, a revised one both. A batch is first written under the name of
its attempt and then committed by one row naming batch and attempt. Totals add
up one attempt per batch, so a batch that is delivered again, or whose writer
was lost midway, counts once.

Null and empty texts are documents of no tokens; a null source or language is
a group of its own; repeated rows each count. Without documents there are no
totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import WORD_TOKENIZER, read_definition, batch_encoder, tokenizer_path
from quarry.session import table_path, work_dir

GROUP = ["source", "lang", "tokenizer_version"]
_SUMS = "source string, lang string, tokenizer_version string, documents long, tokens long"
_COMMITS = "batch_id string, attempt string"


def count_tokens(documents: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer_version, n_tokens`` of every document."""
    definition = read_definition(tokenizer_file)

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = batch_encoder(definition)
        for batch in texts:
            yield pd.Series([len(ids) // 4 for ids in encode(batch)], dtype="int64")

    n_tokens = F.pandas_udf(count, "long")("text")
    return documents.select("doc_id", "source", "lang", "text").select("doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), n_tokens.alias("n_tokens"))


def signed_changes(removed: DataFrame | None, added: DataFrame | None) -> DataFrame:
    """Signed sums per group of documents that went and came; a revision is in both tables."""
    signed = [t.select(*GROUP, F.lit(sign).alias("sign"), "n_tokens") for t, sign in ((removed, -1), (added, 1)) if t is not None]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("tokens"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing was written yet


def commit_changes(spark: SparkSession, store: str, batch_id: str, changes: DataFrame) -> None:
    """Adds a batch to the store; a batch that it already holds is left as it is."""
    if _read(spark, f"{store}/commits", _COMMITS).where(F.col("batch_id") == batch_id).take(1):
        return
    attempt = uuid.uuid4().hex
    changes.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append").parquet(f"{store}/changes")
    spark.createDataFrame([(batch_id, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{store}/commits")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per group over all committed batches; groups that are empty again are left out."""
    counted = _read(spark, f"{store}/commits", _COMMITS).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    changes = _read(spark, f"{store}/changes", f"{_SUMS}, attempt string").join(counted, "attempt")
    return changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents, loaded into a new store as its first batch."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    store = work_dir(spark, "token-totals")
    counts = count_tokens(documents, tokenizer_path(), WORD_TOKENIZER.removesuffix(".json"))
    commit_changes(spark, store, "documents", signed_changes(None, counts))
    return token_totals(spark, store)
