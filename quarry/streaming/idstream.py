"""The id stream under Structured Streaming: arrivals, Bloom filter, FM and reservoir.

One streaming query reads the id stream's files, drops records without a
key and removes redelivered ``seq`` values with Spark's stateful
``dropDuplicates`` (its state lives in the query checkpoint). Each
micro-batch is then handed to ``foreachBatch``.

Arrivals are numbered by ``seq``, ``batch_size`` of them to a logical batch,
whatever the micro-batches. New ones first wait in a buffer. As soon as it
holds a whole batch, its first ``batch_size`` arrivals get their numbers, and
each summary updates its tables with them. So records may come late as long as
their batch is open; a new record older than a completed batch fails the
query. At most ``batch_size - 1`` arrivals stay in the buffer. They form the
last, partial batch when results are read, which changes no state.

State is versioned by micro-batch id under one work folder: a micro-batch
reads the versions of the last committed micro-batch and writes its own
with overwrite, and the progress row that marks it committed is written
last. A micro-batch replayed after a failure therefore rewrites exactly
what it wrote before, and a restart continues where the checkpoint ends:
nothing is lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.ordering import global_rank
from quarry.operators import sketches as sk
from quarry.session import cut_lineage
from quarry.sources import schemas

WAITING = "seq long, key string"
PROGRESS = "n_arrivals long, max_seq long"


class StateStore:
    """Tables versioned by micro-batch id: ``<root>/<name>/epoch=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch}")

    def read(self, name: str, epoch: int | None, schema: str | T.StructType) -> DataFrame:
        """One version of a table; empty before the first micro-batch."""
        if epoch is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/epoch={epoch}")

    def read_until(self, name: str, epoch: int | None, schema: str | T.StructType) -> DataFrame:
        """All versions of a table that only grows, up to a committed micro-batch."""
        if epoch is None:
            return self.spark.createDataFrame([], schema)
        columns = self.spark.createDataFrame([], schema).columns
        table = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(f"{self.root}/{name}")
        return table.where(F.col("epoch") <= epoch).select(*columns)

    def read_all(self, name: str, schema: str) -> DataFrame:
        """All versions of a table, which may not exist yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def last_progress(self, before: int | None = None) -> tuple[int | None, int, int | None]:
        """Id, arrivals in completed batches and their greatest ``seq`` of the last committed micro-batch."""
        commits = self.read_all("progress", f"{PROGRESS}, epoch long")
        if before is not None:
            commits = commits.where(F.col("epoch") < before)
        row = commits.orderBy(F.col("epoch").desc()).select("epoch", "n_arrivals", "max_seq").first()
        return (None, 0, None) if row is None else tuple(row)


@dataclass
class Step:
    """New arrivals (``seq, arrival, batch, key``, whole batches but for the last) and the state before them."""

    store: StateStore
    epoch: int | None
    arrivals: DataFrame


# ---------------------------------------------------------------- summaries
#
# A summary returns its tables after a step. Those named in ``replaced`` hold the
# whole state, the others only the step's new rows.


class ArrivalTable:
    """Every arrival with its number and batch."""

    schemas = {"arrivals": schemas.ARRIVALS}
    replaced: frozenset[str] = frozenset()

    def tables(self, step: Step) -> dict[str, DataFrame]:
        return {"arrivals": step.arrivals}


class BloomFilter:
    """The bit table (at most m rows), answers for every arrival and false-positive counts per batch.

    For the false positives the first batch of every key is kept, as a table of
    the keys new in each micro-batch.
    """

    schemas = {
        "bits": "bit int, first_batch long",
        "probes": "seq long, key string, maybe_seen boolean",
        "keys": "key string, key_first long",
        "false_positives": "batch long, n_negative long, fp long, tn long, fpr double",
    }
    replaced = frozenset(["bits"])

    def __init__(self, *wanted: str):
        self.wanted = {"bits", *wanted} | ({"keys"} if "false_positives" in wanted else set())

    def tables(self, step: Step) -> dict[str, DataFrame]:
        old = step.store.read("bits", step.epoch, self.schemas["bits"])
        bits = cut_lineage(old.unionByName(sk.bloom_build(step.arrivals)).groupBy("bit").agg(F.min("first_batch").alias("first_batch")))
        found = {"bits": bits}
        if self.wanted == {"bits"}:
            return found
        probed = sk.bloom_probe(step.arrivals, bits)
        found["probes"] = probed.select("seq", "key", "maybe_seen")
        if "keys" in self.wanted:
            first = step.arrivals.groupBy("key").agg(F.min("batch").alias("key_first"))
            known = step.store.read_until("keys", step.epoch, self.schemas["keys"]).join(first.select("key"), "key", "left_semi")
            firsts = cut_lineage(known.unionByName(first.join(known, "key", "left_anti")))
            found["keys"] = firsts.join(first, ["key", "key_first"], "left_semi")
            found["false_positives"] = sk.false_positives(probed, firsts)
        return {name: table for name, table in found.items() if name in self.wanted}


class FlajoletMartin:
    """Estimated and true distinct keys of every batch."""

    schemas = {"estimates": "batch long, n_rows long, n_distinct long, estimate long"}
    replaced: frozenset[str] = frozenset()

    def tables(self, step: Step) -> dict[str, DataFrame]:
        return {"estimates": sk.fm_distinct_report(step.arrivals)}


class Reservoir:
    """The reservoir (at most ``size`` rows) and its watched slots after every batch."""

    replaced = frozenset(["reservoir"])

    def __init__(self, batch_size: int, size: int = sk.RESERVOIR_SIZE, seed: int = sk.RESERVOIR_SEED, slots: tuple[int, ...] = sk.SNAPSHOT_SLOTS):
        self.batch_size, self.size, self.seed, self.slots = batch_size, size, seed, slots
        watched = "".join(f", slot_{s} string" for s in slots)
        self.schemas = {"reservoir": "slot int, arrival long, batch long, seq long, key string", "snapshots": f"batch long, seqnum long{watched}"}

    def tables(self, step: Step) -> dict[str, DataFrame]:
        before = step.store.read("reservoir", step.epoch, self.schemas["reservoir"])
        writes = before.unionByName(sk.reservoir_writes(step.arrivals, self.size, self.seed))
        latest = writes.groupBy("slot").agg(F.max_by(F.struct("arrival", "batch", "seq", "key"), "arrival").alias("w")).select("slot", "w.*")
        # Slots are a function of the arrival number, so the reservoir's rows can
        # stand in for the arrivals that wrote them.
        history = before.select("seq", "arrival", "batch", "key").unionByName(step.arrivals)
        snapshots = sk.reservoir_snapshot_report(history, self.batch_size, self.size, self.seed, self.slots)
        return {"reservoir": latest, "snapshots": snapshots.join(step.arrivals.select("batch").distinct(), "batch", "left_semi")}


# ---------------------------------------------------------------- the query


def read_id_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The files, or folders of part files, in ``source_dir`` matching ``pattern`` as a streaming DataFrame."""
    found = f"{source_dir.rstrip('/')}/{pattern}"
    files = spark.read.schema(schemas.ID_STREAM).parquet(found).inputFiles()
    reader = spark.readStream.schema(schemas.ID_STREAM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files and files[0].split("/")[-2] != source_dir.rstrip("/").split("/")[-1]:
        return reader.parquet(found)  # the table is a folder
    return reader.option("pathGlobFilter", pattern).parquet(source_dir)


def _numbered(waiting: DataFrame, n_before: int, batch_size: int) -> DataFrame:
    """``seq, arrival, batch, key``: the waiting arrivals, numbered after ``n_before`` earlier ones."""
    ranked = global_rank(waiting, ["seq"], name="arrival").withColumn("arrival", F.col("arrival") + n_before)
    return ranked.select("seq", "arrival", sk.batch_of(F.col("arrival"), batch_size).alias("batch"), "key")


def run_id_stream(
    spark: SparkSession,
    source_dir: str,
    work: str,
    summary: ArrivalTable | BloomFilter | FlajoletMartin | Reservoir,
    batch_size: int,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """Process everything available in the source, then stop; returns the summary's tables.

    Running again with the same ``work`` resumes from the checkpoint.
    """
    store = StateStore(spark, f"{work}/state")
    records = (
        read_id_stream(spark, source_dir, pattern, max_files_per_trigger)
        .where(F.col("key").isNotNull())
        .select("seq", "key")
        .dropDuplicates(["seq"])
    )

    def handle(new: DataFrame, epoch: int) -> None:
        last, n_before, max_seq = store.last_progress(before=epoch)
        waiting = cut_lineage(store.read("waiting", last, WAITING).unionByName(new))
        state = waiting.agg(F.count("*").alias("n"), F.min("seq").alias("low")).first()
        if max_seq is not None and state["low"] is not None and state["low"] < max_seq:
            raise ValueError(f"seq {state['low']} arrived after its batch was completed with seq {max_seq}")
        n_after = n_before + state["n"] // batch_size * batch_size
        numbered = cut_lineage(_numbered(waiting, n_before, batch_size))
        complete = numbered.where(F.col("arrival") <= n_after)
        for name, table in summary.tables(Step(store, last, complete)).items():
            store.write(table, name, epoch)
        store.write(numbered.where(F.col("arrival") > n_after).select("seq", "key"), "waiting", epoch)
        progress = complete.agg(F.lit(n_after).cast("long").alias("n_arrivals"), F.coalesce(F.max("seq"), F.lit(max_seq)).cast("long").alias("max_seq"))
        store.write(progress, "progress", epoch)

    query = (
        records.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last, n_before, _ = store.last_progress()
    rest = cut_lineage(_numbered(store.read("waiting", last, WAITING), n_before, batch_size))
    tail = summary.tables(Step(store, last, rest))
    return {name: table if name in summary.replaced else store.read_until(name, last, summary.schemas[name]).unionByName(table) for name, table in tail.items()}


def run_hourly_activity(
    spark: SparkSession, source_dir: str, work: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """``hour, n_arrivals, n_keys`` by the time that records were emitted, however late they come.

    Each micro-batch writes its arrivals per hour and key under its own id, so a
    repeated one replaces its own figures only. Sums are taken when read, so no
    hour is ever closed.
    """
    store = StateStore(spark, f"{work}/state")
    columns = "hour timestamp_ntz, key string, n long"
    hour = F.expr("make_timestamp_ntz(year(emitted_at), month(emitted_at), day(emitted_at), hour(emitted_at), 0, 0)")
    records = read_id_stream(spark, source_dir, pattern, max_files_per_trigger).where(F.col("key").isNotNull()).dropDuplicates(["seq"])

    def handle(new: DataFrame, epoch: int) -> None:
        store.write(new.groupBy(hour.alias("hour"), "key").agg(F.count("*").alias("n")), "hours", epoch)

    query = records.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    per_key = store.read_all("hours", columns).groupBy("hour", "key").agg(F.sum("n").alias("n"))
    return per_key.groupBy("hour").agg(F.sum("n").alias("n_arrivals"), F.count("*").alias("n_keys"))
