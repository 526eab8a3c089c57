"""Review analytics jobs: ingest, counts, top-k, city averages and partition layouts.

Each job takes a folder holding the ``reviews`` and ``businesses`` tables
(``<name>.parquet``) and returns a DataFrame; jobs with a report also write it
when given an output folder. The SQL constants state, for DuckDB over the
same tables, what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.session import cut_lineage, table_path, work_dir
from quarry.sources import readers, sinks


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.reviews(spark, table_path(tables_dir, "reviews"))


def load_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.businesses(spark, table_path(tables_dir, "businesses"))


def ingest_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and type the review export and write it as a Parquet table.

    A date that does not parse fails the job; repeated rows and text are kept
    as delivered. Returns the written table.
    """
    out = out_dir or work_dir(spark, "reviews")
    sinks.write_table(load_reviews(spark, tables_dir), out)
    return spark.read.parquet(out)


def ingest_businesses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the business dimension (``business_id, city`` as stored) used by the city averages."""
    out = out_dir or work_dir(spark, "businesses")
    sinks.write_table(load_businesses(spark, tables_dir), out)
    return spark.read.parquet(out)


def count_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of review rows, repeated rows included."""
    return rel.count_rows(load_reviews(spark, tables_dir))


COUNT_REVIEWS_SQL = "SELECT count(*) AS n FROM reviews"


def count_reviews_in_year(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """Reviews dated in calendar year ``year``."""
    return rel.count_in_year(load_reviews(spark, tables_dir), "date", year)


COUNT_REVIEWS_IN_YEAR_SQL = """
SELECT count(*) AS n FROM reviews
WHERE CAST(date AS TIMESTAMP) >= TIMESTAMP '2018-01-01 00:00:00'
  AND CAST(date AS TIMESTAMP) < TIMESTAMP '2019-01-01 00:00:00'
"""


def count_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct reviewers."""
    return rel.count_distinct_keys(load_reviews(spark, tables_dir), "user_id")


COUNT_DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS n FROM reviews"


def count_distinct_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct reviewed businesses, known to the dimension or not."""
    return rel.count_distinct_keys(load_reviews(spark, tables_dir), "business_id")


COUNT_DISTINCT_BUSINESSES_SQL = "SELECT count(DISTINCT business_id) AS n FROM reviews"


def review_summary(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2018,
    k: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """One-row summary: totals, in-year count, distinct users and businesses, top k of each.

    The row is also written as one JSON object.
    """
    summary = rel.review_summary(load_reviews(spark, tables_dir), year, k)
    summary = cut_lineage(summary)
    out_dir = out_dir or work_dir(spark, "review-summary")
    sinks.write_json_report(summary, out_dir)
    return summary


REVIEW_SUMMARY_SQL = """
WITH u AS (SELECT user_id AS id, count(*) AS n FROM reviews GROUP BY 1 ORDER BY n DESC, id LIMIT 10),
     b AS (SELECT business_id AS id, count(*) AS n FROM reviews GROUP BY 1 ORDER BY n DESC, id LIMIT 10)
SELECT
  (SELECT count(*) FROM reviews) AS n_review,
  (SELECT count(*) FROM reviews
    WHERE CAST(date AS TIMESTAMP) >= TIMESTAMP '2018-01-01'
      AND CAST(date AS TIMESTAMP) < TIMESTAMP '2019-01-01') AS n_review_year,
  (SELECT count(DISTINCT user_id) FROM reviews) AS n_user,
  (SELECT list({'id': id, 'n': n} ORDER BY n DESC, id) FROM u) AS top_users,
  (SELECT count(DISTINCT business_id) FROM reviews) AS n_business,
  (SELECT list({'id': id, 'n': n} ORDER BY n DESC, id) FROM b) AS top_businesses
"""


def top_users_by_reviews(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``rank, user_id, n``: the k users with the most review rows."""
    top = rel.top_keys_by_count(load_reviews(spark, tables_dir), "user_id", k)
    return top.select(F.col("rank").cast("int"), "user_id", "n")


TOP_USERS_BY_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id ORDER BY n DESC, user_id LIMIT 10)
"""


def top_businesses_by_reviews(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``rank, business_id, n``: the k businesses with the most review rows."""
    top = rel.top_keys_by_count(load_reviews(spark, tables_dir), "business_id", k)
    return top.select(F.col("rank").cast("int"), "business_id", "n")


TOP_BUSINESSES_BY_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, business_id) AS INTEGER) AS rank, business_id, n
FROM (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id
      ORDER BY n DESC, business_id LIMIT 10)
"""


def reviews_with_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated review beside its business's city (one row per matching pair)."""
    joined = rel.join_dimension_facts(
        load_businesses(spark, tables_dir),
        load_reviews(spark, tables_dir).select("business_id", "review_id", "stars"),
        on="business_id",
        value="stars",
    )
    return joined.select("business_id", "city", "review_id", "stars")


REVIEWS_WITH_CITY_SQL = """
SELECT b.business_id, b.city, r.review_id, r.stars
FROM businesses b LEFT JOIN reviews r ON b.business_id = r.business_id
WHERE r.stars IS NOT NULL
"""


def city_star_averages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``rank, city, stars``: mean review stars per city, best first.

    Also writes the CSV ``city,stars`` in rank order.
    """
    ranked = rel.rank_groups_by_average(
        load_businesses(spark, tables_dir),
        load_reviews(spark, tables_dir).select("business_id", "stars"),
        on="business_id",
        group="city",
        value="stars",
    ).select(F.col("rank").cast("int"), "city", "stars")
    ranked = cut_lineage(ranked)
    out_dir = out_dir or work_dir(spark, "city-star-averages")
    write_city_star_averages(ranked, out_dir)
    return ranked


CITY_STAR_AVERAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stars DESC, city ASC NULLS LAST) AS INTEGER) AS rank, city, stars
FROM (SELECT b.city, avg(r.stars) AS stars
      FROM businesses b JOIN reviews r ON b.business_id = r.business_id
      WHERE r.stars IS NOT NULL GROUP BY b.city)
"""


def write_city_star_averages(ranked: DataFrame, path: str) -> None:
    """The ``city,stars`` CSV in rank order."""
    sinks.write_csv(ranked.select("rank", "city", "stars"), path, order_by=[F.col("rank")], leave_out="rank")


def city_star_averages_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``line, city, stars``: the records of the written ``city,stars`` report, as they read back from it."""
    out_dir = out_dir or work_dir(spark, "city-star-averages")
    city_star_averages(spark, tables_dir, out_dir)
    return readers.report_records(spark, out_dir, "city string, stars double")


def load_raw_reviews(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed review table from files of one JSON object per line; a malformed line or date fails the job."""
    out = out_dir or work_dir(spark, "raw-reviews")
    sinks.write_table(readers.reviews(spark, raw_dir, "json"), out)
    return spark.read.parquet(out)


def top_cities_by_stars(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``rank, city, stars``: the k best-rated cities."""
    return rel.rank_groups_by_average(
        load_businesses(spark, tables_dir),
        load_reviews(spark, tables_dir).select("business_id", "stars"),
        on="business_id",
        group="city",
        value="stars",
        k=k,
    ).select(F.col("rank").cast("int"), "city", "stars")


TOP_CITIES_BY_STARS_SQL = f"""
SELECT * FROM ({CITY_STAR_AVERAGES_SQL}) WHERE rank <= 10
"""

DEFAULT_PARTITIONS = 10


def keyed_partition_sizes(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS, out_dir: str | None = None
) -> DataFrame:
    """``partition, n_items``: reviews per partition when placed by business_id's first character.

    The sizes follow from the keys, so no review is moved. They are also written
    as one JSON object.
    """
    sizes = cut_lineage(rel.keyed_partition_profile(load_reviews(spark, tables_dir), n, "business_id"))
    sinks.write_json_report(_layout(sizes, "customized").select("customized.*"), out_dir or work_dir(spark, "partition-sizes"))
    return sizes


def _layout(sizes: DataFrame, name: str) -> DataFrame:
    """One row with a struct ``name`` of ``n_partition`` and ``n_items`` by partition."""
    in_order = F.array_sort(F.collect_list(F.struct("partition", "n_items")))["n_items"]
    return sizes.agg(F.struct(F.count(F.lit(1)).alias("n_partition"), in_order.alias("n_items")).alias(name))


KEYED_PARTITION_SIZES_SQL = """
WITH parts AS (SELECT CAST(range AS INTEGER) AS partition FROM range(10)),
     sizes AS (SELECT ascii(business_id) % 10 AS p, count(*) AS n FROM reviews GROUP BY 1)
SELECT partition, CAST(coalesce(n, 0) AS BIGINT) AS n_items
FROM parts LEFT JOIN sizes ON sizes.p = parts.partition
"""


def even_partition_sizes(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARTITIONS) -> DataFrame:
    """``partition, n_items``: reviews per partition in the default, evenly spread layout."""
    spread = rel.repartition_rows(load_reviews(spark, tables_dir).select("review_id"), n)
    return rel.partition_profile(spread, n)


def partition_report(spark: SparkSession, tables_dir: str, n: int, out_dir: str | None = None) -> DataFrame:
    """Both layouts in one row: ``default`` and ``customized``, each ``n_partition, n_items``.

    With ``out_dir`` the row is written as one JSON object.
    """

    default = _layout(even_partition_sizes(spark, tables_dir, n), "default")
    keyed = _layout(keyed_partition_sizes(spark, tables_dir, n), "customized")
    report = default.unionByName(keyed, allowMissingColumns=True).agg(
        F.first("default", ignorenulls=True).alias("default"),
        F.first("customized", ignorenulls=True).alias("customized"),
    )
    if out_dir:
        sinks.write_json_report(report, out_dir)
    return report


# ---------------------------------------------------------------- words and ratings


def business_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``business_id, rank, word, n, score``: the words that best set a business's reviews apart.

    A word is a run of letters and combining marks in lower case. It scores its
    occurrences in the business's reviews times the logarithm of how much rarer
    than a word of all businesses it is. Reviews delivered twice count once.
    """
    reviews = load_reviews(spark, tables_dir).select("review_id", "business_id", "text")
    # Numbers take a fraction of an id's room in the many rows of words. They are drawn once, as the checkpoint is written.
    businesses = cut_lineage(reviews.select("business_id").distinct().withColumn("business", F.monotonically_increasing_id()))
    words = review_words(reviews.dropDuplicates(["review_id"]), businesses)
    counts = cut_lineage(words.groupBy("business", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    n_businesses = counts.select("business").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_with")).where(F.col("n_with") < n_businesses)
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(float(n_businesses)) / F.col("n_with")))
    order = Window.partitionBy("business").orderBy(F.round("score", 9).desc(), "word")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    # A missing business id has no number and gets none back.
    return best.join(businesses, "business", "left").select("business_id", "rank", "word", "n", "score")


def review_words(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``business, word``: every word of ``reviews`` beside the number that ``businesses`` gives its ``business_id``.

    The join is a shuffle even if ``businesses`` is small: it brings a business's
    reviews together, so a task that counts their words holds each word once.
    """
    numbered = reviews.join(businesses.hint("shuffle_hash"), "business_id", "left")
    return numbered.select("business", F.explode(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("word"))


BUSINESS_KEYWORDS_SQL = """
WITH once AS (SELECT DISTINCT ON (review_id) review_id, business_id, text FROM reviews),
words AS (SELECT business_id, lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{M}]+'))) AS word FROM once),
counts AS (SELECT business_id, word, count(*) AS n FROM words GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS n_with FROM counts GROUP BY 1),
scored AS (
  SELECT business_id, word, n, n * ln((SELECT count(DISTINCT business_id) FROM counts) / n_with) AS score
  FROM counts JOIN spread USING (word))
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""


def rating_predictions(
    spark: SparkSession, tables_dir: str, first_test_date: str = "2019-01-01 00:00:00", out_dir: str | None = None
) -> DataFrame:
    """``review_id, user_id, business_id, stars, prediction`` of all ratings from ``first_test_date`` on.

    Predictions rest on the earlier ratings alone. The root mean square error,
    and that of always predicting the earlier ratings' mean, are written as JSON.
    """
    rated = load_reviews(spark, tables_dir).where(F.col("stars").isNotNull()).select("review_id", "user_id", "business_id", "stars", "date")
    rated = rated.dropDuplicates(["review_id"])
    later = F.col("date") >= F.lit(first_test_date).cast("timestamp_ntz")
    predicted = cut_lineage(rel.predict_ratings(rated.where(~later), rated.where(later)))
    error = lambda value: F.sqrt(F.avg((F.col("stars") - value) ** 2))
    report = predicted.agg(F.count(F.lit(1)).alias("n"), error(F.col("prediction")).alias("rmse"), error(F.col("mean")).alias("rmse_of_mean"))
    sinks.write_json_report(report, out_dir or work_dir(spark, "rating-errors"))
    return predicted.drop("mean").select("review_id", "user_id", "business_id", "stars", "prediction")
