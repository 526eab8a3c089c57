"""Readers: raw exports in, typed and validated DataFrames out.

All readers take a path and a format and apply a declared schema. JSON and
CSV are read in FAILFAST mode, so a malformed record stops the job; Parquet
files whose column types disagree with the schema fail at scan time.
Validation that needs an expression (date text that does not parse) raises
from inside the plan with ``raise_error``, so it runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ordering import global_rank
from quarry.sources import schemas
from quarry.sources.sinks import CSV_OPTIONS

DATE_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"


def read_table(
    spark: SparkSession, path: str, schema, fmt: str = "parquet", header: bool = True
) -> DataFrame:
    """Read ``path`` with a declared ``schema`` in ``parquet``, ``json`` or ``csv`` format."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "csv":
        return reader.option("mode", "FAILFAST").option("header", header).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def parse_timestamp_strict(text: Column, what: str = "date") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; text that does not parse fails the job."""
    # Cast without passing through the session's time zone, where some hours don't exist.
    parsed = F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text)).cast("timestamp_ntz"),
        )
    )


def reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed review rows: the raw columns with ``date`` as a zone-less timestamp.

    Repeated rows are kept; text is untouched.
    """
    raw = read_table(spark, path, schemas.REVIEWS, fmt)
    return raw.withColumn("date", parse_timestamp_strict(F.col("date")))


def businesses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``business_id, city`` exactly as stored (no trimming or case folding)."""
    return read_table(spark, path, schemas.BUSINESSES, fmt).select("business_id", "city")


def visit_pairs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """User-business pairs with stray header lines removed; repeated pairs kept."""
    raw = read_table(spark, path, schemas.VISITS, fmt)
    is_header = (F.col("user_id") == "user_id") & (F.col("business_id") == "business_id")
    return raw.where(~F.coalesce(is_header, F.lit(False))).select("user_id", "business_id")


def grocery_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Date, customer and product as unchanged text; repeated header lines dropped."""
    raw = read_table(spark, path, schemas.GROCERY_LINES, fmt)
    cols = raw.columns
    # First, second and sixth fields of the export, whatever their names.
    out = raw.select(
        F.col(cols[0]).alias("txn_date"),
        F.col(cols[1]).alias("customer_id"),
        F.col(cols[5]).alias("product_id"),
    )
    is_header = F.col("txn_date") == "TRANSACTION_DT"
    return out.where(~F.coalesce(is_header, F.lit(False)))


def id_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw id stream as a batch DataFrame."""
    return read_table(spark, path, schemas.ID_STREAM, fmt)


def points_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw points: ``id, batch_tag, features``.

    CSV files have no header: the first field is the id, the second a tag, all
    others are features, as many as the line has; an empty one is null. The tag
    may be quoted and hold commas or line breaks, so a file is read by one task.
    """
    if fmt != "csv":
        return read_table(spark, path, schemas.POINTS, fmt)
    # Every record of more than one field misses this schema, so Spark hands over its text, line breaks in quotes included.
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record", "header": False, "multiLine": True, "quote": '"', "escape": '"'}
    records = spark.read.schema("only string, record string").options(**options).csv(path).select(F.coalesce("record", "only").alias("record"))
    field = r'("(?:[^"]|"")*"|[^,]*)'
    part = lambda k: F.regexp_extract("record", f"^(?s){field}(?:,{field})?(?:,(.*))?$", k)
    unquoted = lambda text: F.regexp_replace(F.regexp_replace(text, r'^"|"$', ""), '""', '"')
    numbers = F.transform(F.split(part(3), ","), lambda x: unquoted(x).try_cast("double"))
    has_features = F.regexp_count("record", F.lit(f"(?s)^{field},{field},")) > 0
    return records.select(
        unquoted(part(1)).try_cast("long").alias("id"),
        unquoted(part(2)).alias("batch_tag"),
        F.when(has_features, numbers).otherwise(F.array().cast("array<double>")).alias("features"),
    )


def _in_order(found: DataFrame, columns: list[str]) -> DataFrame:
    """``line`` (from 1) before ``columns``: rows by file name, then by place in the file."""
    placed = found.select(*columns, "_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place"))
    return global_rank(placed, ["file_name", "file_block_start", "place"], "line").select("line", *columns)


def report_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, text``: the lines of a text report of one or more files, in order."""
    return _in_order(spark.read.text(path).withColumnRenamed("value", "text"), ["text"])


def report_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """``line`` and the columns of ``schema``: the records of a CSV report of one or more files, in order."""
    # Text equal to nullValue reads as null, so it is one that no report holds.
    options = {**CSV_OPTIONS, "nullValue": "\0", "emptyValue": "", "multiLine": True, "mode": "FAILFAST"}
    found = spark.read.schema(schema).options(**options).csv(path)
    return _in_order(found, found.columns)
