"""Stream-summary jobs over the id stream, batch form.

The id stream is numbered into arrivals and fixed-size logical batches, then
summarised: Bloom filter bits, membership probes and false-positive rates,
Flajolet-Martin distinct estimates, and a reservoir sample with per-batch
snapshots. The Structured Streaming forms live in ``quarry.streaming`` and
return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import hashing as H
from quarry.operators import sketches as sk
from quarry.session import cut_lineage, table_path, work_dir
from quarry.sources import readers, sinks

BLOOM_BATCH = 100
FM_BATCH = 300
RESERVOIR_BATCH = 100


def id_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.id_stream(spark, table_path(tables_dir, "id_stream"))


def stream_arrivals(spark: SparkSession, tables_dir: str, batch_size: int = BLOOM_BATCH) -> DataFrame:
    """``seq, arrival, batch, key`` for the whole id stream."""
    return sk.arrivals(id_stream(spark, tables_dir), batch_size)


def hash_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, i, h``: the Bloom filter's hash values of every distinct key."""
    return sk.hash_keys(id_stream(spark, tables_dir))


def bloom_build(spark: SparkSession, tables_dir: str, batch_size: int = BLOOM_BATCH) -> DataFrame:
    """``bit, first_batch``: the filter over the whole stream, never reset."""
    return sk.bloom_build(stream_arrivals(spark, tables_dir, batch_size))


def bloom_probe(spark: SparkSession, tables_dir: str, batch_size: int = BLOOM_BATCH) -> DataFrame:
    """``seq, key, maybe_seen`` per arrival, against the filter of earlier batches."""
    return sk.bloom_probe(stream_arrivals(spark, tables_dir, batch_size)).select("seq", "key", "maybe_seen")


def bloom_false_positive_report(
    spark: SparkSession, tables_dir: str, batch_size: int = BLOOM_BATCH, out_dir: str | None = None
) -> DataFrame:
    """``batch, n_negative, fp, tn, fpr``; also written as CSV ``Time,FPR``."""
    report = sk.bloom_false_positive_report(stream_arrivals(spark, tables_dir, batch_size))
    report = cut_lineage(report)
    out_dir = out_dir or work_dir(spark, "bloom-false-positive-report")
    sinks.write_csv(report.select("batch", "fpr"), out_dir, header=["Time", "FPR"], order_by=[F.col("Time")])
    return report


def fm_distinct_report(
    spark: SparkSession, tables_dir: str, batch_size: int = FM_BATCH, out_dir: str | None = None
) -> DataFrame:
    """``batch, n_rows, n_distinct, estimate``; also written as CSV, with the ratio."""
    report = sk.fm_distinct_report(stream_arrivals(spark, tables_dir, batch_size))
    report = cut_lineage(report)
    out_dir = out_dir or work_dir(spark, "fm-distinct-report")
    sinks.write_csv(
        report.select("batch", "n_distinct", "estimate"),
        f"{out_dir}/report",
        header=["Time", "Ground Truth", "Estimation"],
        order_by=[F.col("Time")],
    )
    sinks.write_csv(sk.fm_estimate_ratio(report), f"{out_dir}/ratio")
    return report


def fm_estimate_ratio(spark: SparkSession, tables_dir: str, batch_size: int = FM_BATCH) -> DataFrame:
    """One row: ``n_batches, total_distinct, total_estimate, ratio``."""
    return sk.fm_estimate_ratio(sk.fm_distinct_report(stream_arrivals(spark, tables_dir, batch_size)))


def reservoir_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``slot, seq, key``: the reservoir after the whole stream."""
    return sk.reservoir_sample(stream_arrivals(spark, tables_dir, RESERVOIR_BATCH))


def reservoir_snapshot_report(
    spark: SparkSession, tables_dir: str, batch_size: int = RESERVOIR_BATCH, out_dir: str | None = None
) -> DataFrame:
    """``batch, seqnum, slot_0 .. slot_80``; also written as the CSV report."""
    report = sk.reservoir_snapshot_report(stream_arrivals(spark, tables_dir, batch_size), batch_size)
    report = cut_lineage(report)
    out_dir = out_dir or work_dir(spark, "reservoir-snapshot-report")
    sinks.write_csv(
        report.drop("batch"),
        out_dir,
        header=["seqnum", "0_id", "20_id", "40_id", "60_id", "80_id"],
        order_by=[F.col("seqnum")],
    )
    return report


# ---------------------------------------------------------------- SQL statements


def _arrivals_sql(batch_size: int) -> str:
    return f"""arr AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS arrival,
         (row_number() OVER (ORDER BY seq) - 1) // {batch_size} AS batch, key
  FROM (SELECT DISTINCT seq, key FROM id_stream WHERE key IS NOT NULL))"""


def _hashes_sql(key: str, k: int, p: int, m: int) -> str:
    coefficients = H.hash_coefficients(k, p, sk.HASH_SEED)
    return H.universal_hashes_sql(H.key_mod_p_sql(key, p), coefficients, p, m)


_BLOOM_HASHES = _hashes_sql("key", sk.BLOOM_HASHES, sk.BLOOM_PRIME, sk.BLOOM_BITS)
_FM_HASHES = _hashes_sql("key", sk.FM_HASHES, sk.FM_PRIME, sk.FM_RANGE)

HASH_KEYS_SQL = f"""
SELECT key, CAST(i - 1 AS INTEGER) AS i, h
FROM (SELECT key, unnest(hs) AS h, generate_subscripts(hs, 1) AS i
      FROM (SELECT key, {_BLOOM_HASHES} AS hs FROM (SELECT DISTINCT key FROM id_stream WHERE key IS NOT NULL)))
"""

_BITS_SQL = f"""bits AS (
  SELECT CAST(bit AS INTEGER) AS bit, min(first_batch) AS first_batch
  FROM (SELECT unnest({_BLOOM_HASHES}) AS bit, first_batch
        FROM (SELECT key, min(batch) AS first_batch FROM arr GROUP BY key))
  GROUP BY 1)"""

BLOOM_BUILD_SQL = f"WITH {_arrivals_sql(BLOOM_BATCH)}, {_BITS_SQL} SELECT bit, first_batch FROM bits"

_PROBE_SQL = f"""probe AS (
  SELECT p.seq, p.key, p.batch,
         count_if(b.first_batch IS NOT NULL AND b.first_batch < p.batch) = {sk.BLOOM_HASHES} AS maybe_seen
  FROM (SELECT seq, key, batch, CAST(unnest({_BLOOM_HASHES}) AS INTEGER) AS bit FROM arr) p
  LEFT JOIN bits b ON p.bit = b.bit
  GROUP BY p.seq, p.key, p.batch)"""

BLOOM_PROBE_SQL = f"WITH {_arrivals_sql(BLOOM_BATCH)}, {_BITS_SQL}, {_PROBE_SQL} SELECT seq, key, maybe_seen FROM probe"

BLOOM_FALSE_POSITIVE_REPORT_SQL = f"""
WITH {_arrivals_sql(BLOOM_BATCH)}, {_BITS_SQL}, {_PROBE_SQL},
first_seen AS (SELECT key, min(batch) AS key_first FROM arr GROUP BY key),
per_batch AS (
  SELECT p.batch, count_if(f.key_first = p.batch) AS n_negative,
         count_if(f.key_first = p.batch AND p.maybe_seen) AS fp,
         count_if(f.key_first = p.batch AND NOT p.maybe_seen) AS tn
  FROM probe p JOIN first_seen f ON p.key = f.key GROUP BY p.batch)
SELECT batch, n_negative, fp, tn,
       CASE WHEN n_negative > 0 THEN fp / n_negative END AS fpr
FROM per_batch
"""

_FM_REPORT = f"""
WITH {_arrivals_sql(FM_BATCH)},
per_key AS (SELECT batch, key, count(*) AS n FROM arr GROUP BY batch, key),
zeros AS (SELECT batch, n, list_transform({_FM_HASHES},
            lambda h: CASE WHEN h = 0 THEN 0 ELSE bit_count((h & -h) - 1) END) AS z FROM per_key),
regs AS (SELECT batch, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
                {", ".join(f"max(z[{i + 1}]) AS r{i}" for i in range(sk.FM_HASHES))}
         FROM zeros GROUP BY batch)
SELECT batch, n_rows, n_distinct,
       CAST(round_even(({" + ".join(f"(CAST(1 AS BIGINT) << r{i})" for i in range(sk.FM_HASHES))}) / {float(sk.FM_HASHES)}, 0) AS BIGINT)
         AS estimate
FROM regs
"""

FM_DISTINCT_REPORT_SQL = _FM_REPORT

FM_ESTIMATE_RATIO_SQL = f"""
SELECT count(*) AS n_batches, CAST(sum(n_distinct) AS BIGINT) AS total_distinct,
       CAST(sum(estimate) AS BIGINT) AS total_estimate, sum(estimate) / sum(n_distinct) AS ratio
FROM ({_FM_REPORT})
"""

_J = f"({H.seeded_hash_sql('arrival', sk.RESERVOIR_SEED)} % arrival)"
_WRITES_SQL = f"""writes AS (
  SELECT CAST(CASE WHEN arrival <= {sk.RESERVOIR_SIZE} THEN arrival - 1 ELSE {_J} END AS INTEGER) AS slot,
         arrival, batch, seq, key
  FROM arr WHERE arrival <= {sk.RESERVOIR_SIZE} OR {_J} < {sk.RESERVOIR_SIZE})"""

RESERVOIR_SAMPLE_SQL = f"""
WITH {_arrivals_sql(RESERVOIR_BATCH)}, {_WRITES_SQL}
SELECT slot, arg_max(seq, arrival) AS seq, arg_max(key, arrival) AS key FROM writes GROUP BY slot
"""

RESERVOIR_SNAPSHOT_REPORT_SQL = f"""
WITH {_arrivals_sql(RESERVOIR_BATCH)}, {_WRITES_SQL},
batches AS (SELECT batch, max(arrival) AS seqnum FROM arr GROUP BY batch)
SELECT b.batch, CAST(b.seqnum AS BIGINT) AS seqnum,
  {", ".join(f"(SELECT arg_max(w.key, w.arrival) FROM writes w WHERE w.slot = {s} AND w.batch <= b.batch) AS slot_{s}" for s in sk.SNAPSHOT_SLOTS)}
FROM batches b
"""

INGEST_ID_STREAM_SQL = f"WITH {_arrivals_sql(BLOOM_BATCH)} SELECT seq, arrival, batch, key FROM arr"
