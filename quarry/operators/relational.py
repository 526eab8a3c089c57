"""Relational operators over review-style tables: counts, top-k, joins, averages, layouts.

Everything here is a single declarative plan; Catalyst prunes columns down to
the Parquet scan, aggregates partially before each shuffle and turns the
outer-join-then-filter of the city averages into an inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n``: all rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def year_predicate(ts: Column, year: int) -> Column:
    """Half-open calendar-year range ``[Y-01-01, Y+1-01-01)`` on a zone-less timestamp."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)


def count_in_year(df: DataFrame, ts: str = "date", year: int = 2018) -> DataFrame:
    """One row ``n``: rows whose timestamp falls in calendar year ``year``."""
    return df.agg(F.count_if(year_predicate(F.col(ts), year)).alias("n"))


def count_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """One row ``n``: exact number of distinct non-null values of ``key``."""
    return df.agg(F.count_distinct(F.col(key)).alias("n"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``key, n``: rows per key (partial aggregation absorbs hot keys before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def top_keys_by_count(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``rank, key, n``: the k most frequent keys, count descending then key ascending.

    The order-by-limit plans as a top-k (``TakeOrderedAndProject``), so only k
    rows per partition leave the aggregation; ranks are numbered on those k.
    """
    order = [F.col("n").desc(), F.col(key).asc()]
    top = key_counts(df, key).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, "n")


def top_keys_array(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """One row ``top``: the k most frequent keys as ``array<struct<id, n>>`` in rank order."""
    top = top_keys_by_count(df, key, k)
    return top.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.col(key).alias("id"), "n"))),
            lambda s: F.struct(s["id"].alias("id"), s["n"].alias("n")),
        ).alias("top")
    )


def review_summary(df: DataFrame, year: int = 2018, k: int = 10) -> DataFrame:
    """One row of totals, in-year count, distinct users and businesses and their top k.

    The four counts come from one aggregate over one scan. The two top-k lists
    are one-row frames; the three rows are stacked and folded into one.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("n_review"),
        F.count_if(year_predicate(F.col("date"), year)).alias("n_review_year"),
        F.count_distinct("user_id").alias("n_user"),
        F.count_distinct("business_id").alias("n_business"),
    )
    users = top_keys_array(df, "user_id", k).withColumnRenamed("top", "top_users")
    businesses = top_keys_array(df, "business_id", k).withColumnRenamed("top", "top_businesses")
    stacked = counts.unionByName(users, allowMissingColumns=True).unionByName(
        businesses, allowMissingColumns=True
    )
    cols = ["n_review", "n_review_year", "n_user", "top_users", "n_business", "top_businesses"]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def join_dimension_facts(
    dim: DataFrame, facts: DataFrame, on: str, value: str, drop_unmatched: bool = True
) -> DataFrame:
    """Left outer join of a dimension to its facts, then rows without a fact value dropped.

    A repeated dimension key multiplies rows, as a join does. The null filter
    lets Catalyst plan an inner join.
    """
    joined = dim.join(facts, on=on, how="left")
    return joined.where(F.col(value).isNotNull()) if drop_unmatched else joined


def average_by_group(
    dim: DataFrame, facts: DataFrame, on: str, group: str, value: str
) -> DataFrame:
    """``group, value``: mean of ``value`` per dimension group, over fact rows.

    Facts are first reduced to (sum, count) per join key, so the join and the
    final shuffle move one row per key instead of one per fact; a hot key
    collapses in the map-side partial aggregate. The mean is over facts, not
    over keys: sums and counts are added before dividing.
    """
    per_key = (
        facts.where(F.col(value).isNotNull())
        .groupBy(on)
        .agg(F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    )
    joined = dim.select(on, group).join(per_key, on=on, how="inner")
    return joined.groupBy(group).agg((F.sum("_sum") / F.sum("_cnt")).alias(value))


def rank_groups_by_average(
    dim: DataFrame,
    facts: DataFrame,
    on: str,
    group: str,
    value: str,
    k: int | None = None,
) -> DataFrame:
    """``rank, group, value``: groups by mean descending, then group name (nulls last).

    Without ``k`` all groups are ranked (one row per group, so the final
    ordering handles as many rows as there are groups); with ``k`` only the
    top k are kept via a top-k plan.
    """
    avg = average_by_group(dim, facts, on, group, value)
    order = [F.col(value).desc(), F.col(group).asc_nulls_last()]
    if k is not None:
        avg = avg.orderBy(*order).limit(k)
    return avg.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), group, value)


def first_char_partition(key: Column, n: int) -> Column:
    """Partition id ``(code point of the first character) mod n``."""
    return F.pmod(F.ascii(key), F.lit(n))


def partition_profile(df: DataFrame, n: int) -> DataFrame:
    """``partition, n_items``: rows in each physical partition 0..n-1, empty ones included."""
    sizes = df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("n_items")
    )
    all_parts = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition"))
    return all_parts.join(F.broadcast(sizes), "partition", "left").select(
        "partition", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items")
    )


def keyed_partition_profile(df: DataFrame, n: int, key: str) -> DataFrame:
    """The :func:`partition_profile` that :func:`repartition_rows` by ``key`` would give, without moving the rows."""
    sizes = df.groupBy(first_char_partition(F.col(key), n).cast("int").alias("partition")).agg(F.count(F.lit(1)).alias("n_items"))
    all_parts = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition"))
    return all_parts.join(F.broadcast(sizes), "partition", "left").select("partition", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"))


def repartition_rows(df: DataFrame, n: int, key: str | None = None) -> DataFrame:
    """Spread rows over n partitions: by the key's first character, or evenly without a key.

    ``repartitionById`` places each row in exactly the partition its
    expression names; ``repartition(n, expr)`` would re-hash the value.
    """
    if key is None:
        return df.repartition(n)
    return df.repartitionById(n, first_char_partition(F.col(key), n))


#: Ratings' worth of doubt: a business or user with this many is believed by half.
DOUBT = 10.0


def predict_ratings(known: DataFrame, asked: DataFrame, doubt: float = DOUBT) -> DataFrame:
    """``asked`` with ``mean`` (of all known stars) and ``prediction``, between 1 and 5.

    A prediction is the mean, plus how much better or worse than the mean the
    business is rated, plus how much above or below that the user rates. Both
    are drawn towards zero where few ratings are known, and are zero for new
    businesses and users. Without known ratings the mean is 3.
    """
    mean = known.agg(F.avg("stars")).first()[0]
    mean = 3.0 if mean is None else mean
    shrunk = lambda error: F.sum(error) / (F.count(F.lit(1)) + doubt)
    businesses = known.groupBy("business_id").agg(shrunk(F.col("stars") - mean).alias("_business"))
    users = known.join(businesses, "business_id").groupBy("user_id").agg(shrunk(F.col("stars") - mean - F.col("_business")).alias("_user"))
    joined = asked.join(businesses, "business_id", "left").join(users, "user_id", "left")
    sum_of_all = mean + F.coalesce("_business", F.lit(0.0)) + F.coalesce("_user", F.lit(0.0))
    return joined.select(*asked.columns, F.lit(mean).alias("mean"), F.least(F.greatest(sum_of_all, F.lit(1.0)), F.lit(5.0)).alias("prediction"))
