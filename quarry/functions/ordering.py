"""Distributed ranking of large outputs.

A ``row_number()`` over an unpartitioned window moves every row into one
task. ``global_rank`` instead range-partitions by the order, numbers rows
inside each partition, and adds the count of rows in all earlier
partitions, read from a per-partition count table (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def global_rank(df: DataFrame, order: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds a 1-based ``name`` column numbering rows by ``order`` (ascending, nulls first).

    ``order`` must be a total order over the rows (ties get arbitrary but
    distinct numbers).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)))
    # Range bounds come from a sample, so the partition of a row is fixed once
    # by a reliable checkpoint before positions and offsets are combined.
    local = cut_lineage(local)
    counts = local.groupBy("_pid").agg(F.max("_pos").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: a table bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")).cast("long").alias(name),
        *[c for c in df.columns],
    )


#: Rows of one group in running_totals.
TOTALS_GROUP = 100_000


def running_totals(df: DataFrame, rank: str, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its sum up to the row, in the order of ``rank`` (1, 2, ...).

    Rows are summed in groups of consecutive ranks; only the groups' own
    totals go through one task.
    """
    df = cut_lineage(df.withColumn("_group", F.floor((F.col(rank) - 1) / TOTALS_GROUP)))
    totals = df.groupBy("_group").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("_group", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("_group").orderBy(rank)
    summed = df.join(earlier, "_group").withColumns({c: F.sum(c).over(within) + F.col(f"_{c}") for c in columns})
    return summed.drop("_group", *[f"_{c}" for c in columns])
