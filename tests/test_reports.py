"""Raw files read as they are, and reports read back as they were written."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quarry.plans import baskets, graphs, points, reviews, streams
from quarry.sources import readers, sinks


def test_point_lines_of_uneven_width(spark, tmp_path):
    # Made-up export: quoted line breaks and commas, a null, a short and a long line, a lone id and a repeated line.
    lines = ['1,a,1.5,2,3', '2,"a, ""b""\nc",1,2,3', '3,a,1,,3', '4,a,1,2', '5,a,1,2,3,4', '6', '7,a', '1,a,1.5,2,3', '8,,1e-5,"2",3']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part-0.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = f"{tmp_path}/out"
    found = points.load_raw_points(spark, f"{tmp_path}/in", out)
    assert {r["id"]: r["features"] for r in found.collect()} == {1: [1.5, 2, 3], 2: [1, 2, 3], 8: [1e-5, 2, 3]}
    rejected = {r["id"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(rejected) == {3, 4, 5, 6, 7} and rejected[3] == "null values: 1"


def test_review_lines(spark, tmp_path):
    text = ' "quoted" \\ back\n\ttab é é \U0001f600 '
    first = {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 4.0, "useful": 2**40, "text": text, "date": "2018-03-11 02:30:00"}
    (tmp_path / "in").mkdir()
    file = tmp_path / "in" / "part-0.json"
    file.write_text(json.dumps(first) + "\n" + json.dumps({"review_id": "r2", "text": ""}) + "\n")
    found = {r["review_id"]: r for r in reviews.load_raw_reviews(spark, f"{tmp_path}/in").collect()}
    assert found["r1"]["text"] == text and found["r1"]["useful"] == 2**40 and str(found["r1"]["date"]) == "2018-03-11 02:30:00"
    assert found["r2"]["text"] == "" and found["r2"]["stars"] is None
    for bad in ('{"review_id": "r3"', json.dumps({"review_id": "r3", "date": "2018-13-01 00:00:00"})):
        file.write_text(bad + "\n")
        with pytest.raises(Exception, match="(?i)malformed|unparseable"):
            reviews.load_raw_reviews(spark, f"{tmp_path}/in").count()


def test_csv_report_loses_nothing(spark, tmp_path):
    cities = ["a,b", 'say "x"', "two\nlines", "cr\r\nlf", "  spaced ", "é", "", None, "\\", "'"] + [f"c{k:04d}" for k in range(300)]
    rows = [(k, city, k / 7) for k, city in enumerate(cities, 1)]
    table = spark.createDataFrame(rows, "rank int, city string, stars double").repartition(5)
    reviews.write_city_star_averages(table, f"{tmp_path}/out")
    found = readers.report_records(spark, f"{tmp_path}/out", "city string, stars double").orderBy("line").collect()
    assert [tuple(r) for r in found] == rows


def test_betweenness_report(spark, tmp_path):
    scores = [4234.0, 3986.4873, 12345678.123456, 0.00004]
    table = spark.createDataFrame([(k, "a", "b c", s) for k, s in enumerate(scores, 1)], "rank int, src string, dst string, betweenness double")
    sinks.write_betweenness_report(table, f"{tmp_path}/out")
    lines = [r["text"] for r in readers.report_lines(spark, f"{tmp_path}/out").orderBy("line").collect()]
    assert lines == ["('a', 'b c'),4234.0", "('a', 'b c'),3986.4873", "('a', 'b c'),12345678.12346", "('a', 'b c'),0.00004"]


def test_jobs_write_their_reports(spark, sf_small, tmp_path):
    """Each report holds as many records as the job returns rows, and its first line is as expected."""
    lines = lambda name: [r["text"] for r in readers.report_lines(spark, f"{tmp_path}/{name}").orderBy("line").collect()]
    out = lambda name: {"out_dir": f"{tmp_path}/{name}"}

    summary = reviews.review_summary(spark, sf_small, **out("summary")).first()
    assert json.loads(lines("summary")[0])["n_review"] == summary["n_review"]
    sizes = reviews.keyed_partition_sizes(spark, sf_small, **out("sizes")).orderBy("partition").collect()
    assert json.loads(lines("sizes")[0]) == {"n_partition": 10, "n_items": [r["n_items"] for r in sizes]}
    cleaned = baskets.cleaned_baskets(spark, sf_small, **out("cleaned")).count()
    assert readers.report_records(spark, f"{tmp_path}/cleaned", "basket string, product string").count() == cleaned
    sets = baskets.interaction_itemsets(spark, sf_small, 3, **out("sets")).collect()
    text = lines("sets")
    assert text[0] == "Candidates:" and "Frequent Itemsets:" in text
    assert sum(line.count("(") for line in text[text.index("Frequent Itemsets:") :]) == len(sets)
    for job, name in ((streams.bloom_false_positive_report, "bloom"), (streams.fm_distinct_report, "fm"), (streams.reservoir_snapshot_report, "reservoir")):
        rows = job(spark, sf_small, **out(name)).count()
        folder = f"{tmp_path}/{name}" + ("/report" if name == "fm" else "")
        assert spark.read.option("header", True).csv(folder).count() == rows
    communities = graphs.label_propagation_communities(spark, sf_small, **out("communities")).select("community").distinct().count()
    assert len(lines("communities")) == communities
    report = graphs.edge_betweenness_report(spark, sf_small)
    assert report.count() == graphs.overlap_edges(spark, sf_small).count()


def test_clustering_report(spark, tmp_path):
    rounds = spark.createDataFrame([(r, 10 * r, 1, 2, 3) for r in range(1, 6)], "round int, n_ds long, n_cs_clusters long, n_cs long, n_rs long")
    labels = spark.createDataFrame([(k, k % 3 - 1) for k in range(12, 0, -1)], "id long, cluster int")
    points.write_bfr_report(points.BfrResult(labels, labels, rounds, labels, labels, labels, labels), f"{tmp_path}/out")
    found = [r["text"] for r in readers.report_lines(spark, f"{tmp_path}/out").orderBy("line").collect()]
    counts = [f"Round {r}: {10 * r},1,2,3" for r in range(1, 6)]
    assert found == ["The intermediate results:", *counts, "", "The clustering results:", *[f"{k},{k % 3 - 1}" for k in range(1, 13)]]
    assert readers.report_lines(spark, f"{tmp_path}/out").where(F.col("line") == 1).count() == 1
