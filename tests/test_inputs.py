"""Inputs as folders of part files, and dates in sessions of other time zones."""

from __future__ import annotations

import os

from quarry.plans import reviews
from quarry.streaming import jobs


def test_stream_reads_a_folder_of_part_files(spark, sf_small, tmp_path):
    table = spark.read.parquet(os.path.join(sf_small, "id_stream.parquet"))
    table.orderBy("seq").coalesce(1).write.parquet(str(tmp_path / "id_stream.parquet"))
    from_folder = jobs.ingest_id_stream(spark, str(tmp_path)).count()
    assert from_folder == jobs.ingest_id_stream(spark, sf_small).count() > 0


def test_dates_do_not_move_with_the_session_zone(spark, tmp_path):
    # Invented reviews at the turn of the year and in an hour that New York skips.
    rows = [("r1", "2018-12-31 20:30:00"), ("r2", "2018-03-11 02:30:00"), ("r3", "2019-01-01 00:00:00")]
    columns = "business_id string, user_id string, stars double, useful long, funny long, cool long, text string"
    frame = spark.createDataFrame(rows, "review_id string, date string")
    for column in columns.split(", "):
        name, kind = column.split()
        frame = frame.selectExpr("*", f"cast('1' as {kind}) as {name}")
    frame.write.parquet(str(tmp_path / "reviews.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert reviews.count_reviews_in_year(spark, str(tmp_path)).first()["n"] == 2
            dates = reviews.ingest_reviews(spark, str(tmp_path)).selectExpr("review_id", "cast(date as string) as date")
            assert {tuple(r) for r in dates.collect()} == set(rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
