"""Rules, recommendations, keywords, ratings and hourly totals on small rows built here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from quarry.operators import relational as rel
from quarry.plans import reviews
from quarry.sources import readers
from quarry.streaming import jobs


REVIEW = "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date string"


def test_keywords_of_missing_ids_and_texts(spark, tmp_path):
    texts = [("r1", "b1", "Tea tea, cake"), ("r1", "b1", "Tea tea, cake"), ("r2", None, "soup cake"), ("r3", None, "Soup"), ("r4", "b2", None), ("r5", "b3", ""), ("r6", "b4", "cake")]
    rows = [(r, "u", b, 5.0, 0, 0, 0, text, "2019-01-01 00:00:00") for r, b, text in texts]
    spark.createDataFrame(rows, REVIEW).write.parquet(f"{tmp_path}/reviews.parquet")
    found = {(r["business_id"], r["rank"], r["word"], r["n"], round(r["score"], 6)) for r in reviews.business_keywords(spark, f"{tmp_path}").collect()}
    assert found == {("b1", 1, "tea", 2, 2.197225), (None, 1, "soup", 2, 2.197225)}


def test_words_of_a_business_meet_in_one_task(spark):
    texts = spark.range(2000).selectExpr("cast(id as string) as review_id", "concat('b', id % 40) as business_id", "'some words' as text").repartition(16)
    businesses = spark.range(40).selectExpr("concat('b', id) as business_id", "id as business")
    words = reviews.review_words(texts, businesses)
    assert words.count() == 4000
    assert words.select("business", F.spark_partition_id()).distinct().count() == 40


def test_predictions_use_known_ratings_only(spark):
    columns = "review_id string, user_id string, business_id string, stars double"
    known = spark.createDataFrame([(f"k{i}", f"u{i % 4}", "good" if i % 2 else "bad", 5.0 if i % 2 else 2.0) for i in range(80)], columns)
    asked = [("a", "u0", "bad", 1.0), ("b", "new", "good", 1.0), ("c", "new", "new", None)]
    found = {r["review_id"]: r["prediction"] for r in rel.predict_ratings(known, spark.createDataFrame(asked, columns)).collect()}
    assert 1 <= found["a"] < 2.5 < found["c"] == 3.5 < 4.5 < found["b"] <= 5
    changed = spark.createDataFrame([(*r[:3], 5.0) for r in asked], columns)
    assert {r["review_id"]: r["prediction"] for r in rel.predict_ratings(known, changed).collect()} == found
    assert {r["prediction"] for r in rel.predict_ratings(known.limit(0), changed).collect()} == {3.0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predictions_beat_the_mean(spark, data_root, tmp_path, scale):
    tables = os.path.join(data_root, scale)
    found = reviews.rating_predictions(spark, tables, out_dir=f"{tmp_path}/out")
    report = spark.read.json(f"{tmp_path}/out").first()
    assert report["rmse"] < report["rmse_of_mean"]
    rated = readers.reviews(spark, os.path.join(tables, "reviews.parquet")).where("stars is not null and date >= timestamp_ntz'2019-01-01'")
    assert found.count() == rated.select("review_id").distinct().count() == report["n"]
    assert found.where("prediction is null or prediction not between 1 and 5").count() == 0


def test_hours_of_late_records(spark, tmp_path):
    def part(rows, name):
        table = spark.createDataFrame(rows, "seq long, key string, at string, source string")
        table.withColumn("emitted_at", F.col("at").cast("timestamp_ntz")).drop("at").write.parquet(f"{tmp_path}/in/{name}")

    run = lambda: sorted((str(r["hour"]), r["n_arrivals"], r["n_keys"]) for r in jobs.stream_hourly_activity(spark, f"{tmp_path}/in", f"{tmp_path}/work", "part*", 1).collect())
    part([(1, "a", "2022-01-01 10:00:00", "s"), (2, "a", "2022-01-01 10:59:59.999999", "s"), (3, None, "2022-01-01 10:10:00", "s")], "part-0")
    assert run() == [("2022-01-01 10:00:00", 2, 1)]
    # A redelivery, and a record of the first hour that comes days late.
    part([(2, "a", "2022-01-01 10:59:59.999999", "s"), (4, "b", "2022-01-05 11:00:00", "s")], "part-1")
    part([(5, "b", "2022-01-01 10:30:00", "s")], "part-2")
    assert run() == run() == [("2022-01-01 10:00:00", 3, 2), ("2022-01-05 11:00:00", 1, 1)]
