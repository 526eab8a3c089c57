"""Bloom filters and exact filter cascades, built and tested with built-in functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

BITS_PER_KEY = 12
HASHES = 4
#: Largest filter that is sent to every executor: 32 MB.
MAX_FILTER_BITS = 1 << 28
#: Largest filter that thins a table before a join: 1 MB.
MAX_PREFILTER_BITS = 1 << 23
PREFILTER_SHARDS = 16


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter: its bits as 64-bit words."""

    number: int
    n_bits: int
    words: list[int]

    @staticmethod
    def positions(key: Column, number: int, n_bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(number), F.lit(k), key), F.lit(n_bits)) for k in range(HASHES)]

    def may_hold(self, key: Column) -> Column:
        # One constant text, turned into an array once per plan.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [
            F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
            for at in self.positions(key, self.number, self.n_bits)
        ]
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class FilterCascade:
    """Exact membership for all keys of the universe that the cascade was built over."""

    levels: list[BloomLevel]

    def holds(self, key: Column) -> Column:
        # A key that stops at an odd level is not listed, at an even level it is.
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.may_hold(key), answer).otherwise(F.lit(level.number % 2 == 0))
        return answer


def build_filter(keys: DataFrame, n_bits: int, number: int = 1) -> BloomLevel:
    """A Bloom filter of ``n_bits``, a multiple of 64, over the ``key`` column."""
    bits = keys.select(F.explode(F.array(*BloomLevel.positions(F.col("key"), number, n_bits))).alias("at"))
    words = bits.groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits"))
    held = {r["word"]: r["bits"] for r in words.collect()}  # at most MAX_FILTER_BITS / 64 rows
    return BloomLevel(number, n_bits, [held.get(k, 0) for k in range(n_bits // 64)])


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> FilterCascade:
    """A cascade for the ``key`` column of ``listed`` within that of ``universe``; both columns are text."""
    inside = cut_lineage(listed.select("key").where("key is not null").distinct())
    outside = universe.select("key").distinct().join(inside, "key", "left_anti").where("key is not null")
    levels: list[BloomLevel] = []
    n_inside = inside.count()
    while n_inside or not levels:
        n_bits = max(64, -(-n_inside * bits_per_key // 64) * 64)
        if n_bits > MAX_FILTER_BITS:
            raise ValueError(f"{n_inside} keys need {n_bits} bits; split the list so that each part stays under {MAX_FILTER_BITS}")
        level = build_filter(inside, n_bits, len(levels) + 1)
        levels.append(level)
        mistaken = cut_lineage(outside.where(level.may_hold(F.col("key"))))
        inside, outside, n_inside = mistaken, inside, mistaken.count()
    return FilterCascade(levels)


def with_maybe(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Adds ``maybe``: true for every row whose ``column`` is among ``keys``, and for few others.

    Thins a table before it is shuffled for a join with ``keys``. The filter is
    a small table of shards that is sent to every executor. Its size is
    limited: with very many keys it lets more rows through, and the join stays
    exact.
    """
    keys = keys.toDF("key")
    shard_bits = min(MAX_PREFILTER_BITS, max(4096, keys.count() * BITS_PER_KEY)) // PREFILTER_SHARDS // 64 * 64
    shard = lambda key: F.pmod(F.xxhash64(F.lit(0), key), F.lit(PREFILTER_SHARDS))
    positions = lambda key: F.array(*BloomLevel.positions(key, 1, shard_bits))
    bits = keys.select(shard(F.col("key")).alias("shard"), F.explode(positions(F.col("key"))).alias("at"))
    words = bits.groupBy("shard", F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits"))
    held = [[0] * (shard_bits // 64) for _ in range(PREFILTER_SHARDS)]
    for row in words.collect():  # at most MAX_PREFILTER_BITS / 64 rows
        held[row["shard"]][row["word"]] = row["bits"]
    shards = table.sparkSession.createDataFrame(list(enumerate(held)), "_shard long, _words array<bigint>")
    test = F.forall(positions(F.col(column)), lambda at: F.getbit(F.get("_words", F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1)
    return table.join(F.broadcast(shards), shard(F.col(column)) == F.col("_shard")).select(*[F.col(f"`{c}`") for c in table.columns], test.alias("maybe"))
