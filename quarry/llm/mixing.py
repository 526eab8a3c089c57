"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the corpus's words. A document's expected number
of copies is its source's target over the source's size. The whole part is
certain; for the fraction, documents are ranked by random odds over inclusion
odds, and the best ranked are taken until the source's target is met.

Cut-offs are found from histograms of the ranks, never by ordering a source in
one task, and decisions depend on a few numbers per source, so texts are not
shuffled. Random numbers are hashes of ``doc_id``: reruns agree.

Odd rows: a null or empty text has size 0 and is taken as often as its rank
says, adding nothing; a null source is a source of its own, ordered last;
repeated ids are decided alike. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, table_path

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Sources up to this number travel to every executor with their cut-offs (under 10 MB).
BROADCAST_SOURCES = 100_000

_RANK_BITS = 48
_SOURCE = ["no_source", "source_key"]


def n_words(text: Column | str) -> Column:
    """Number of runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumns({"no_source": F.col("source").isNull(), "source_key": F.coalesce("source", F.lit("")), "size": n_words("text")})


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Source sizes and targets: all words shared by weight, no target above ``max_copies`` sizes.

    What a capped source can't take is shared by weight among the others. In
    order of size over weight the capped sources come first, so one pass over
    running sums finds them all.
    """
    everything = Window.partitionBy(F.lit(0))  # one row per source
    earlier = everything.orderBy(F.col("source_size") / F.col("weight"), *_SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(everything.orderBy(*_SOURCE)) - 1) % len(weights)
    shares = sizes.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size")).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    level = (F.sum("source_size").over(everything) - max_copies * before("source_size")) / (F.sum("weight").over(everything) - before("weight"))
    shares = shares.withColumn("level", level)
    # The first source that stays below its cap has the level that all uncapped ones share; later levels are no lower.
    free = F.when(F.col("level") * F.col("weight") <= max_copies * F.col("source_size"), F.col("level"))
    shares = shares.withColumn("shared", F.first(free, ignorenulls=True).over(everything.orderBy(F.col("source_size") / F.col("weight"), *_SOURCE).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return shares.select(*_SOURCE, "source_size", F.least(F.lit(float(max_copies)) * F.col("source_size"), F.coalesce("shared", F.lit(0.0)) * F.col("weight")).alias("target"))


def _ranked(documents: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Adds whole copies and the Pareto rank, a whole number that orders random odds over inclusion odds."""
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    joined = documents.join(sources, _SOURCE).withColumn("copies", F.floor(expected + 1e-9)).withColumn("chance", F.greatest(expected - F.col("copies"), F.lit(0.0)))
    odds = u / (1 - u) * (1 - F.col("chance")) / F.col("chance")
    return joined.withColumn("rank", F.when(F.col("chance") > 0, F.floor(odds / (1 + odds) * float(1 << _RANK_BITS))))


def _cut(rows: DataFrame, place: Column) -> DataFrame:
    """Per source the ``place`` in whose rows the words still wanted run out, and how many are left for it."""
    held = rows.groupBy(*_SOURCE, "wanted", place.alias("place")).agg(F.sum("size").alias("held"))
    before = F.coalesce(F.sum("held").over(Window.partitionBy(*_SOURCE).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = held.withColumn("left", F.col("wanted") - before).where("left > 0 and left <= held")
    return cut.select(*_SOURCE, F.col("place").alias("cut"), F.col("left").alias("wanted"))


def mixing_plan(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """One row per source: its size, target, and the rank up to which documents get one copy more."""
    sizes = cut_lineage(_keyed(documents.select("doc_id", "source", "text")).select("doc_id", *_SOURCE, "size"))
    sources = cut_lineage(source_targets(sizes, weights, max_copies))
    ranked = _ranked(sizes, sources, seed)
    certain = ranked.groupBy(*_SOURCE).agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("wanted"))
    # Ranks are searched 12 bits at a time, so no window holds more than 4096 rows of a source.

    open_rows = ranked.where("rank is not null").select(*_SOURCE, "size", "rank").join(certain, _SOURCE)
    for shift in range(_RANK_BITS - 12, -1, -12):
        step = _cut(open_rows, F.shiftright("rank", shift))
        step = cut_lineage(step)
        open_rows = open_rows.drop("wanted").join(step, _SOURCE).where(F.shiftright("rank", shift) == F.col("cut")).drop("cut")
    held = open_rows.groupBy(*_SOURCE, "wanted").agg(F.max("rank").alias("rank"), F.sum("size").alias("held"))
    # The document on the border is taken if that comes nearer to the target.
    border = held.select(*_SOURCE, F.when(F.col("wanted") * 2 >= F.col("held"), F.col("rank")).otherwise(F.col("rank") - 1).alias("last_rank"))
    planned = sources.join(border, _SOURCE, "left").join(certain, _SOURCE, "left")
    whole = F.when(F.coalesce("wanted", F.lit(0.0)) > 0.5, F.lit(1 << _RANK_BITS)).otherwise(F.lit(-1))
    planned = cut_lineage(planned.select(*_SOURCE, "source_size", "target", F.coalesce("last_rank", whole).alias("last_rank")))
    # One document per source is added or left out where that closes the gap which whole documents leave.
    mixed = _ranked(sizes, planned, seed).withColumn("extra", F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False)))
    gaps = mixed.groupBy(*_SOURCE).agg((F.first("target") - F.sum(F.col("size") * (F.col("copies") + F.col("extra").cast("int")))).alias("gap"))
    change = F.when(F.col("extra"), -F.col("size")).otherwise(F.col("size"))
    off = F.abs(F.col("gap") - change)
    best = mixed.where("rank is not null").join(gaps, _SOURCE).where(off < F.abs("gap")).groupBy(*_SOURCE).agg(F.min(F.struct(off.alias("off"), "doc_id"))["doc_id"].alias("changed_id"))
    return cut_lineage(planned.join(best, _SOURCE, "left"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """``documents`` with ``size, source_size, target`` and ``taken_copies``, the number of copies in the mix.

    Columns of those names in the input are replaced.
    """
    plan = mixing_plan(documents, weights, max_copies, seed)
    columns = [c for c in documents.columns if c not in {"size", "source_size", "target", "taken_copies", "copies", "chance", "rank", "last_rank", "changed_id", *_SOURCE}]
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    mixed = _ranked(_keyed(documents.select(*columns)), plan, seed)
    extra = F.coalesce(F.col("rank") <= F.col("last_rank"), F.lit(False)) != F.coalesce(F.col("doc_id") == F.col("changed_id"), F.lit(False))
    return mixed.select(*columns, "size", "source_size", "target", (F.col("copies") + extra.cast("int")).cast("int").alias("taken_copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    return mix_documents(documents).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).cast("long").alias("taken"))
