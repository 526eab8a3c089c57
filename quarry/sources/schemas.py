"""Declared schemas of the raw exports the jobs read.

Every reader passes one of these to ``spark.read.schema(...)`` so a file whose
types disagree fails the job instead of being silently re-typed.
"""

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# The business dimension: only the two columns the jobs use are declared, so
# the Parquet scan reads nothing else.
BUSINESSES = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

VISITS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
    ]
)

GROCERY_LINES = T.StructType(
    [
        T.StructField("transaction_dt", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("pin_code", T.StringType()),
        T.StructField("product_subclass", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("asset", T.LongType()),
        T.StructField("sales_price", T.LongType()),
    ]
)

ID_STREAM = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("emitted_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("batch_tag", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

# Stream rows after ingest: one row per distinct seq with its arrival number.
ARRIVALS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("key", T.StringType()),
    ]
)
