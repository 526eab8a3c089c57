"""Every job that has a SQL statement of its result must agree with DuckDB over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os

import pytest

from quarry.plans import baskets, graphs, reviews, streams
from quarry.streaming import jobs as stream_jobs
from sql_compare import assert_same_rows, duck_views


def _pairs():
    out = []
    for mod in (reviews, baskets, streams, graphs):
        for const in sorted(dir(mod)):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            fn = getattr(mod, const[: -len("_SQL")].lower(), None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(mod, const), id=f"{mod.__name__.rsplit('.', 1)[-1]}.{fn.__name__}"))
    # Streaming forms answer the same questions as their batch forms.
    out += [
        pytest.param(stream_jobs.stream_bloom_build, streams.BLOOM_BUILD_SQL, id="stream.bloom_build"),
        pytest.param(stream_jobs.stream_bloom_probe, streams.BLOOM_PROBE_SQL, id="stream.bloom_probe"),
        pytest.param(stream_jobs.stream_fm_distinct_report, streams.FM_DISTINCT_REPORT_SQL, id="stream.fm_report"),
        pytest.param(stream_jobs.stream_reservoir_snapshot, streams.RESERVOIR_SNAPSHOT_REPORT_SQL, id="stream.reservoir"),
    ]
    out.append(pytest.param(stream_jobs.stream_hourly_activity, stream_jobs.STREAM_HOURLY_ACTIVITY_SQL, id="stream.hourly_activity"))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job, sql", _pairs())
def test_job_matches_sql(spark, tables, job, sql):
    con = duck_views(tables)
    assert_same_rows(job(spark, tables), con, sql)
