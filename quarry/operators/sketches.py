"""Stream summaries in batch form: arrivals, Bloom filter, Flajolet-Martin, reservoir.

The id stream is numbered once: null keys are dropped, a redelivered ``seq``
counts once, ``arrival`` is the 1-based rank of ``seq`` and
``batch = (arrival - 1) div B``. Every summary below is a deterministic
function of that table, so the streaming forms in ``quarry.streaming`` can
be checked row for row against these.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import hashing as H
from quarry.functions.ordering import global_rank
from quarry.session import cut_lineage

BLOOM_BITS = 69997
BLOOM_HASHES = 5
BLOOM_PRIME = 23333333
FM_HASHES = 10
FM_PRIME = 2333333
FM_RANGE = 69997
HASH_SEED = 11
RESERVOIR_SIZE = 100
RESERVOIR_SEED = 553
SNAPSHOT_SLOTS = (0, 20, 40, 60, 80)


# ---------------------------------------------------------------- arrivals


def arrivals(raw: DataFrame, batch_size: int) -> DataFrame:
    """``seq, arrival, batch, key``: one row per distinct seq with a non-null key."""
    if batch_size < 1:
        raise ValueError("batch size must be at least 1")
    records = raw.where(F.col("key").isNotNull()).select("seq", "key").dropDuplicates(["seq"])
    ranked = global_rank(records, ["seq"], name="arrival")
    return ranked.select(
        "seq", "arrival", batch_of(F.col("arrival"), batch_size).alias("batch"), "key"
    )


def batch_of(arrival: Column, batch_size: int) -> Column:
    return F.floor((arrival - 1) / F.lit(batch_size)).cast("long")


# ---------------------------------------------------------------- hashing


def key_hashes(key: Column, k: int, p: int, m: int, seed: int) -> Column:
    """``array<long>`` of the k hash values of a key."""
    coefficients = H.hash_coefficients(k, p, seed)
    return H.universal_hashes(H.key_mod_p(key, p), coefficients, p, m)


def hash_keys(
    keyed: DataFrame, k: int = BLOOM_HASHES, p: int = BLOOM_PRIME, m: int = BLOOM_BITS, seed: int = HASH_SEED
) -> DataFrame:
    """``key, i, h``: the k hash values of every distinct non-null key."""
    keys = keyed.where(F.col("key").isNotNull()).select("key").distinct()
    return keys.select("key", F.posexplode(key_hashes(F.col("key"), k, p, m, seed)).alias("i", "h")).select(
        "key", F.col("i").cast("int"), F.col("h").cast("long")
    )


# ---------------------------------------------------------------- Bloom filter


def bloom_build(
    arr: DataFrame, m: int = BLOOM_BITS, k: int = BLOOM_HASHES, p: int = BLOOM_PRIME, seed: int = HASH_SEED
) -> DataFrame:
    """``bit, first_batch``: bits set by some key and the first batch that set each.

    Keys are reduced to their first batch before hashing, so each distinct key
    is hashed once; the result has at most ``m`` rows.
    """
    first = arr.groupBy("key").agg(F.min("batch").alias("first_batch"))
    bits = first.select(F.explode(key_hashes(F.col("key"), k, p, m, seed)).alias("bit"), "first_batch")
    return bits.groupBy(F.col("bit").cast("int").alias("bit")).agg(F.min("first_batch").alias("first_batch"))


def bloom_probe(
    arr: DataFrame,
    bits: DataFrame | None = None,
    m: int = BLOOM_BITS,
    k: int = BLOOM_HASHES,
    p: int = BLOOM_PRIME,
    seed: int = HASH_SEED,
) -> DataFrame:
    """``seq, key, batch, maybe_seen``: whether all k bits were set by earlier batches.

    The bit table has at most ``m`` rows, a bound fixed by the filter's size,
    so it is broadcast, and every arrival looks its k bits up in place.
    """
    if bits is None:
        bits = cut_lineage(bloom_build(arr, m, k, p, seed))
    # As a generator's output, the hashes are computed once, however many columns use them.
    hashes = F.transform(F.array(key_hashes(F.col("key"), k, p, m, seed)), lambda h: F.struct(*[h[i].cast("int").alias(f"bit_{i}") for i in range(k)]))
    probed = arr.select("seq", "key", "batch", F.inline(hashes))
    for i in range(k):
        probed = probed.join(F.broadcast(bits.select(F.col("bit").alias(f"bit_{i}"), F.col("first_batch").alias(f"set_{i}"))), f"bit_{i}", "left")
    hits = [F.coalesce(F.col(f"set_{i}") < F.col("batch"), F.lit(False)) for i in range(k)]
    return probed.select("seq", "key", "batch", reduce(Column.__and__, hits).alias("maybe_seen"))


def bloom_false_positive_report(
    arr: DataFrame, m: int = BLOOM_BITS, k: int = BLOOM_HASHES, p: int = BLOOM_PRIME, seed: int = HASH_SEED
) -> DataFrame:
    """``batch, n_negative, fp, tn, fpr`` per batch, probing before inserting.

    A negative is an arrival whose key does not occur in any earlier batch;
    ``fpr = fp / (fp + tn)``, null for a batch without negatives.
    """
    first = arr.groupBy("key").agg(F.min("batch").alias("key_first"))
    return false_positives(bloom_probe(arr, None, m, k, p, seed), first)


def false_positives(probed: DataFrame, first: DataFrame) -> DataFrame:
    """The false-positive report from probed arrivals and the first batch of their keys (``key, key_first``)."""
    marked = probed.join(first, "key")
    negative = F.col("key_first") == F.col("batch")
    per_batch = marked.groupBy("batch").agg(
        F.count_if(negative).alias("n_negative"),
        F.count_if(negative & F.col("maybe_seen")).alias("fp"),
        F.count_if(negative & ~F.col("maybe_seen")).alias("tn"),
    )
    return per_batch.select(
        "batch",
        "n_negative",
        "fp",
        "tn",
        F.when(F.col("n_negative") > 0, F.col("fp") / F.col("n_negative")).alias("fpr"),
    )


# ---------------------------------------------------------------- Flajolet-Martin


def fm_registers(keys: DataFrame, k: int, p: int, m: int, seed: int) -> DataFrame:
    """``batch, r_0 .. r_{k-1}``: most trailing zeros of each hash over a batch's keys."""
    hashed = keys.select("batch", key_hashes(F.col("key"), k, p, m, seed).alias("h"))
    zeros = hashed.select("batch", *[H.trailing_zeros(F.col("h")[i]).alias(f"z{i}") for i in range(k)])
    return zeros.groupBy("batch").agg(*[F.max(f"z{i}").alias(f"r_{i}") for i in range(k)])


def fm_estimate(k: int) -> Column:
    """Mean of ``2^R`` over the k registers, rounded half to even."""
    total = sum((F.pow(F.lit(2.0), F.col(f"r_{i}")).cast("long") for i in range(k)), F.lit(0).cast("long"))
    return F.bround(total / F.lit(float(k)), 0).cast("long")


def fm_distinct_report(
    arr: DataFrame, k: int = FM_HASHES, p: int = FM_PRIME, m: int = FM_RANGE, seed: int = HASH_SEED
) -> DataFrame:
    """``batch, n_rows, n_distinct, estimate``: FM estimate per batch beside the exact counts.

    Registers are reset every batch. Keys are made distinct per batch first,
    which leaves every maximum unchanged and hashes each (batch, key) once.
    """
    per_key = arr.groupBy("batch", "key").agg(F.count(F.lit(1)).alias("_n"))
    return fm_report_from_keys(per_key, k, p, m, seed)


def fm_report_from_keys(
    per_key: DataFrame, k: int = FM_HASHES, p: int = FM_PRIME, m: int = FM_RANGE, seed: int = HASH_SEED
) -> DataFrame:
    """The FM report from ``batch, key, _n`` rows (arrivals per key and batch)."""
    registers = fm_registers(per_key, k, p, m, seed)
    counts = per_key.groupBy("batch").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return counts.join(registers, "batch").select("batch", "n_rows", "n_distinct", fm_estimate(k).alias("estimate"))


def fm_estimate_ratio(report: DataFrame) -> DataFrame:
    """One row: batches, summed exact distinct counts, summed estimates and their ratio."""
    return report.agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_distinct").cast("long").alias("total_distinct"),
        F.sum("estimate").cast("long").alias("total_estimate"),
    ).select("*", (F.col("total_estimate") / F.col("total_distinct")).alias("ratio"))


# ---------------------------------------------------------------- reservoir


def reservoir_slot(arrival: Column, size: int, seed: int) -> Column:
    """Slot an arrival writes to, or null when it is not kept.

    Arrival n <= size fills slot n - 1. Later, j is drawn uniformly from
    0..n-1 by a seeded hash of n, and the arrival replaces slot j when
    j < size: kept with probability size / n, into a uniform slot.
    """
    j = F.pmod(H.seeded_hash(arrival, seed), arrival)
    return (
        F.when(arrival <= size, arrival - 1).when(j < size, j).otherwise(F.lit(None)).cast("int")
    )


def reservoir_writes(arr: DataFrame, size: int = RESERVOIR_SIZE, seed: int = RESERVOIR_SEED) -> DataFrame:
    """``slot, arrival, batch, seq, key``: every arrival that enters the reservoir.

    About ``size * (1 + ln(N / size))`` rows for N arrivals.
    """
    return arr.select("*", reservoir_slot(F.col("arrival"), size, seed).alias("slot")).where(
        F.col("slot").isNotNull()
    ).select("slot", "arrival", "batch", "seq", "key")


def reservoir_sample(arr: DataFrame, size: int = RESERVOIR_SIZE, seed: int = RESERVOIR_SEED) -> DataFrame:
    """``slot, seq, key``: what each slot holds after the whole stream (latest write wins)."""
    writes = reservoir_writes(arr, size, seed)
    last = writes.groupBy("slot").agg(F.max_by(F.struct("seq", "key"), F.col("arrival")).alias("w"))
    return last.select("slot", F.col("w.seq").alias("seq"), F.col("w.key").alias("key"))


def reservoir_snapshot_report(
    arr: DataFrame,
    batch_size: int,
    size: int = RESERVOIR_SIZE,
    seed: int = RESERVOIR_SEED,
    slots: tuple[int, ...] = SNAPSHOT_SLOTS,
    bucket_width: int = 1024,
) -> DataFrame:
    """``batch, seqnum, slot_0, slot_20, ...``: reservoir contents after each batch.

    A slot's content after batch b is its last write in a batch <= b: an
    as-of lookup. Writes to the watched slots become validity intervals
    ``[batch, next write batch)``; both the intervals and the batch grid are
    cut into buckets of ``bucket_width`` batches, so the lookup is an
    equi-join on (slot, bucket) with a range test inside each bucket.
    """
    watched = reservoir_writes(arr, size, seed).where(F.col("slot").isin(list(slots)))
    last_in_batch = watched.groupBy("slot", "batch").agg(F.max_by("key", "arrival").alias("key"))
    per_batch = arr.groupBy("batch").agg(F.max("arrival").alias("seqnum"))
    # One number: the batch after the last, where every open interval ends.
    end = (per_batch.agg(F.max("batch")).first()[0] or 0) + 1
    w = Window.partitionBy("slot").orderBy("batch")
    intervals = last_in_batch.select(
        "slot", "batch", F.coalesce(F.lead("batch").over(w), F.lit(end)).alias("until"), "key"
    )
    bw = F.lit(bucket_width)
    spans = intervals.select(
        "slot",
        "batch",
        "until",
        "key",
        F.explode(F.sequence(F.floor(F.col("batch") / bw), F.floor((F.col("until") - 1) / bw))).alias("bucket"),
    )
    grid = per_batch.select(
        "batch", "seqnum", F.explode(F.array(*[F.lit(s) for s in slots])).alias("slot")
    ).withColumn("bucket", F.floor(F.col("batch") / bw))
    g = grid.alias("g")
    s = spans.alias("s")
    looked_up = g.join(
        s,
        (F.col("g.slot") == F.col("s.slot"))
        & (F.col("g.bucket") == F.col("s.bucket"))
        & (F.col("g.batch") >= F.col("s.batch"))
        & (F.col("g.batch") < F.col("s.until")),
        "left",
    ).select(F.col("g.batch").alias("batch"), "g.seqnum", F.col("g.slot").alias("slot"), F.col("s.key").alias("key"))
    wide = looked_up.groupBy("batch", "seqnum").agg(
        *[F.max(F.when(F.col("slot") == s_, F.col("key"))).alias(f"slot_{s_}") for s_ in slots]
    )
    return wide.select("batch", F.col("seqnum").cast("long"), *[f"slot_{s_}" for s_ in slots])
