"""Streaming jobs over the id stream: each reads the stream, keeps its state, returns its table.

Every job reads the files of the ``id_stream`` table under ``tables_dir``
as a stream, processes all that is available and stops; run again with the
same ``work`` folder it resumes from its checkpoint. Results are read back
from the job's output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir
from quarry.streaming import idstream as ids

ID_STREAM_FILES = "id_stream.parquet"


def _run(spark, tables_dir, name, summary, batch_size, work, pattern, max_files_per_trigger):
    return ids.run_id_stream(spark, tables_dir, work or work_dir(spark, name), summary, batch_size, pattern, max_files_per_trigger)


def ingest_id_stream(spark: SparkSession, tables_dir: str, batch_size: int = 100, work: str | None = None,
                     pattern: str = ID_STREAM_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """``seq, arrival, batch, key``: the stream deduplicated, numbered and cut into batches of ``batch_size``."""
    tables = _run(spark, tables_dir, "id_stream", ids.ArrivalTable(), batch_size, work, pattern, max_files_per_trigger)
    return tables["arrivals"]


def stream_bloom_build(spark: SparkSession, tables_dir: str, batch_size: int = 100, work: str | None = None,
                       pattern: str = ID_STREAM_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """``bit, first_batch``: the Bloom filter kept over the stream."""
    tables = _run(spark, tables_dir, "bloom_build", ids.BloomFilter(), batch_size, work, pattern, max_files_per_trigger)
    return tables["bits"]


def stream_bloom_probe(spark: SparkSession, tables_dir: str, batch_size: int = 100, work: str | None = None,
                       pattern: str = ID_STREAM_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """``seq, key, maybe_seen`` for every arrival, against the filter of earlier batches."""
    tables = _run(spark, tables_dir, "bloom_probe", ids.BloomFilter("probes"), batch_size, work, pattern, max_files_per_trigger)
    return tables["probes"]


def stream_bloom_false_positive(spark: SparkSession, tables_dir: str, batch_size: int = 100,
                                work: str | None = None, pattern: str = ID_STREAM_FILES,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """``batch, n_negative, fp, tn, fpr``: each batch's row appended once the batch is complete."""
    tables = _run(spark, tables_dir, "bloom_fp", ids.BloomFilter("false_positives"), batch_size, work, pattern, max_files_per_trigger)
    return tables["false_positives"]


def stream_fm_distinct_report(spark: SparkSession, tables_dir: str, batch_size: int = 300,
                              work: str | None = None, pattern: str = ID_STREAM_FILES,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """``batch, n_rows, n_distinct, estimate`` per logical batch of the stream."""
    tables = _run(spark, tables_dir, "fm", ids.FlajoletMartin(), batch_size, work, pattern, max_files_per_trigger)
    return tables["estimates"]


def stream_reservoir_sample(spark: SparkSession, tables_dir: str, work: str | None = None,
                            pattern: str = ID_STREAM_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """``slot, seq, key``: the reservoir kept over the stream."""
    tables = _run(spark, tables_dir, "reservoir", ids.Reservoir(100), 100, work, pattern, max_files_per_trigger)
    return tables["reservoir"].select("slot", "seq", "key")


def stream_reservoir_snapshot(spark: SparkSession, tables_dir: str, batch_size: int = 100,
                              work: str | None = None, pattern: str = ID_STREAM_FILES,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """``batch, seqnum, slot_0 .. slot_80``: watched reservoir slots after every batch."""
    tables = _run(spark, tables_dir, "snapshots", ids.Reservoir(batch_size), batch_size, work, pattern, max_files_per_trigger)
    return tables["snapshots"]


def stream_hourly_activity(spark: SparkSession, tables_dir: str, work: str | None = None,
                           pattern: str = ID_STREAM_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """``hour, n_arrivals, n_keys``: arrivals and distinct users per hour of emission, late records included."""
    return ids.run_hourly_activity(spark, tables_dir, work or work_dir(spark, "hours"), pattern, max_files_per_trigger)


STREAM_HOURLY_ACTIVITY_SQL = """
WITH once AS (SELECT DISTINCT ON (seq) seq, key, emitted_at FROM id_stream WHERE key IS NOT NULL)
SELECT date_trunc('hour', emitted_at) AS hour, count(*) AS n_arrivals, count(DISTINCT key) AS n_keys FROM once GROUP BY 1
"""
