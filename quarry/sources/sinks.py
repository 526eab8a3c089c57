"""Report sinks: Parquet tables, JSON objects, CSV files and text reports.

Every sink writes a folder of Spark's part files. Ordered reports are sorted in
ranges, one file each, so that the files read in the order of their names give
the whole report (see ``readers.report_lines`` and ``readers.report_records``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table."""
    df.write.mode(mode).parquet(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a one-row report (arrays and structs allowed) as one JSON object."""
    df.coalesce(1).write.mode("overwrite").json(path)


#: Options by which CSV text reads back as it was: quotes doubled, spaces kept, null as nothing, empty text as quotes.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, header: list[str] | None = None, order_by: list[Column] | None = None, leave_out: str = "") -> None:
    """Write ``df`` as CSV with a header row, optionally renaming columns and ordering rows, by a column that is left out if need be.

    Ordered rows go to part files in ranges, so the files' names give their
    order. Arrays are joined with commas first, since CSV has no array type.
    """
    out = df
    for field in out.schema.fields:
        if field.dataType.typeName() == "array":
            out = out.withColumn(field.name, F.array_join(F.col(field.name), ","))
    if header is not None:
        out = out.toDF(*header)
    if order_by is not None:
        out = out.orderBy(*order_by)
    out.drop(leave_out).write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def write_lines(lines: DataFrame, path: str, order_by: list[Column]) -> None:
    """Write the ``line`` column as text in the given order, in part files whose names give their order."""
    lines.orderBy(*order_by).select("line").write.mode("overwrite").text(path)


def quoted_list(items: Column) -> Column:
    """``['a', 'b']`` as the text ``'a', 'b'``."""
    return F.array_join(F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")


def itemset_tuple(items: Column) -> Column:
    """An itemset as a tuple literal: ``('a')`` for one item, ``('a', 'b')`` for more."""
    return F.concat(F.lit("("), quoted_list(items), F.lit(")"))


def itemsets_section_lines(itemsets: DataFrame, section: int) -> DataFrame:
    """One line per itemset size: the size's sets in canonical order, comma-joined.

    The set list of one size is the unit of the report format, so it is
    assembled per size group; the Parquet table is the scalable output.
    """
    by_size = itemsets.groupBy(F.size("items").alias("size")).agg(
        F.array_sort(F.collect_list(F.col("items"))).alias("sets")
    )
    return by_size.select(
        F.lit(section).alias("section"),
        F.col("size").alias("pos"),
        F.array_join(F.transform("sets", itemset_tuple), ",").alias("line"),
    )


def write_itemsets_report(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Two titled sections, ``Candidates:`` then ``Frequent Itemsets:``.

    Each section holds one line of tuples per itemset size, each followed by
    a blank line.
    """
    spark = candidates.sparkSession
    titles = spark.createDataFrame(
        [(0, -1, "Candidates:"), (1, -1, "Frequent Itemsets:")], "section int, pos int, line string"
    )
    body = itemsets_section_lines(candidates.select("items"), 0).unionByName(
        itemsets_section_lines(frequent.select("items"), 1)
    )
    blanks = body.select("section", (F.col("pos") + F.lit(0.5)).cast("double").alias("pos"), F.lit("").alias("line"))
    lines = titles.select("section", F.col("pos").cast("double"), "line").unionByName(
        body.select("section", F.col("pos").cast("double"), "line")
    ).unionByName(blanks)
    write_lines(lines, path, [F.col("section"), F.col("pos")])


def write_communities_report(communities: DataFrame, path: str) -> None:
    """One line of quoted member ids per community, by size then members."""
    lines = communities.select(
        F.size("members").alias("size"), "members", quoted_list(F.col("members")).alias("line")
    )
    write_lines(lines, path, [F.col("size"), F.col("members")])


def write_betweenness_report(scores: DataFrame, path: str) -> None:
    """``('src', 'dst'),score`` per edge with the score rounded to 5 places, in rank order."""
    # Doubles print with an exponent from ten million up and below a thousandth, decimals never do.
    plain = F.regexp_replace(F.bround("betweenness", 5).cast("decimal(38,5)").cast("string"), "0{1,4}$", "")
    lines = scores.select("rank", F.concat(F.lit("('"), "src", F.lit("', '"), "dst", F.lit("'),"), plain).alias("line"))
    write_lines(lines, path, [F.col("rank")])
