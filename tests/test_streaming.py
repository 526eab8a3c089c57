"""The id stream read in several micro-batches, with late records, redeliveries and a stop, equals the batch jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quarry.operators import sketches as sk
from quarry.streaming import jobs

SCHEMA = "seq long, key string, emitted_at timestamp_ntz, source string"
RECORDS = [(3 * n + 1, None if n % 37 == 5 else f"k{n * n % 23}", None, "s") for n in range(260)]


def write_part(spark, folder, records, part):
    spark.createDataFrame(records, SCHEMA).coalesce(1).write.parquet(f"{folder}/{part}")


@pytest.fixture(scope="module")
def arrivals(spark):
    """All records with a key, numbered at once."""
    known = [(seq, key) for seq, key, *_ in RECORDS if key is not None]
    rows = [(seq, n, (n - 1) // 50, key) for n, (seq, key) in enumerate(known, 1)]
    return spark.createDataFrame(rows, "seq long, arrival long, batch long, key string").cache()


JOBS = {
    jobs.ingest_id_stream: lambda a: a,
    jobs.stream_bloom_build: sk.bloom_build,
    jobs.stream_bloom_probe: lambda a: sk.bloom_probe(a).drop("batch"),
    jobs.stream_bloom_false_positive: sk.bloom_false_positive_report,
    jobs.stream_fm_distinct_report: sk.fm_distinct_report,
    jobs.stream_reservoir_snapshot: lambda a: sk.reservoir_snapshot_report(a, 50),
    jobs.stream_reservoir_sample: sk.reservoir_sample,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_micro_batches_and_a_stop_change_nothing(spark, arrivals, tmp_path, job):
    source, work = f"{tmp_path}/in", f"{tmp_path}/work"
    size = {} if job is jobs.stream_reservoir_sample else {"batch_size": 50}
    run = lambda: job(spark, source, work=work, pattern="part*", max_files_per_trigger=1, **size)
    late = RECORDS[110]
    first = [*RECORDS[:110], *RECORDS[111:130]]
    random.Random(2).shuffle(first)  # in any order, as their batches are not complete before they are read
    write_part(spark, source, first, "part-0")
    run()
    # The late record's batch is still open; some records are delivered again.
    write_part(spark, source, [late, *RECORDS[100:105]], "part-1")
    write_part(spark, source, [*RECORDS[130:], *RECORDS[:3]], "part-2")
    found = run()
    want = JOBS[job](arrivals).select(*found.columns)
    rows = lambda table: sorted(map(repr, table.collect()))
    assert rows(found) == rows(want)


def test_record_of_a_completed_batch_fails(spark, tmp_path):
    write_part(spark, f"{tmp_path}/in", [*RECORDS[:20], *RECORDS[21:80]], "part-0")
    jobs.ingest_id_stream(spark, f"{tmp_path}/in", 50, f"{tmp_path}/work", "part*")
    write_part(spark, f"{tmp_path}/in", [RECORDS[20]], "part-1")
    with pytest.raises(StreamingQueryException, match="after its batch was completed"):
        jobs.ingest_id_stream(spark, f"{tmp_path}/in", 50, f"{tmp_path}/work", "part*")


def test_stream_without_keys(spark, tmp_path):
    write_part(spark, f"{tmp_path}/in", [(1, None, None, "s")], "part-0")
    assert jobs.stream_bloom_probe(spark, f"{tmp_path}/in", work=f"{tmp_path}/work", pattern="part*").count() == 0
    assert jobs.stream_fm_distinct_report(spark, f"{tmp_path}/in", work=f"{tmp_path}/work2", pattern="part*").where(F.col("n_rows") > 0).count() == 0
