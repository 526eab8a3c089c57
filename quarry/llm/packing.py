"""Packing tokenised documents into fixed-length sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into full pieces and a rest. Full
pieces are sequences of their own. The rests are dealt into blocks of some
thousand; for each block several islands, each one task's group, evolve
solutions. A crossover injects whole well-filled sequences of one parent into
the other, drops the sequences that hold injected pieces twice, and puts the
displaced pieces where they fit best. After every epoch each island's best
solution moves on to the next island. Sequences that stay loosely filled are
dissolved and packed again across blocks.

A null or empty text is one piece that holds only the end id; rows with the
same ``doc_id`` are packed as pieces of their own; an empty table gives an
empty result. Other columns are not read.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import read_definition, batch_encoder, tokenizer_path
from quarry.session import cut_lineage, table_path

SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_PIECES = 2048
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6
#: Sequences with more than this share left free after a level are packed again with others.
LOOSE = 0.002
LEVELS = 3

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = "key long, length long, block int, island int, bin int, offset long, n_bins int, loose boolean"


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and the end id, cut at ``capacity``."""
    definition = read_definition(tokenizer_file)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = batch_encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch["doc_id"].array, encode(batch["text"]), strict=True):
                ids = found + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, _PIECE)


def _fit(pieces: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Puts each piece, longest first, into the fullest bin that still holds it."""
    free = sorted((capacity - sum(lengths[i] for i in held), k) for k, held in enumerate(bins))
    for i in sorted(pieces, key=lengths.__getitem__, reverse=True):
        at = bisect_left(free, (lengths[i], -1))
        if at == len(free):
            bins.append([i])
            insort(free, (capacity - lengths[i], len(bins) - 1))
        else:
            room, k = free.pop(at)
            bins[k].append(i)
            insort(free, (room - lengths[i], k))
    return bins


def _quality(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    return -len(bins), sum(sum(lengths[i] for i in held) ** 2 for held in bins)


def _crossed(first: list[list[int]], second: list[list[int]], lengths: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """``first`` with some of the well-filled bins of ``second``; a few loose bins are dissolved as mutation."""
    ranked = sorted(second, key=lambda held: sum(lengths[i] for i in held), reverse=True)
    injected = [list(held) for held in ranked[: max(1, len(ranked) * 2 // 3)] if rng.random() < 0.5]
    placed = {i for held in injected for i in held}
    kept, displaced = [], []
    for held in first:
        loose = sum(lengths[i] for i in held) < capacity * (1 - LOOSE) and rng.random() < 0.5
        if loose or not placed.isdisjoint(held):
            displaced += [i for i in held if i not in placed]
        else:
            kept.append(list(held))
    return _fit(displaced, lengths, injected + kept, capacity)


def evolve(lengths: list[int], seeds: list[list[list[int]]], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """The best solution after some generations that start from ``seeds`` and best-fit solutions of shuffled pieces."""
    population = [*seeds, _fit(list(range(len(lengths))), lengths, [], capacity)]
    while len(population) < POPULATION:
        early = [[int(i)] for i in rng.permutation(len(lengths))[: len(lengths) // 8]]
        held = {b[0] for b in early}
        population.append(_fit([i for i in range(len(lengths)) if i not in held], lengths, early, capacity))
    fewest = -(-sum(lengths) // capacity)
    for _ in range(GENERATIONS):
        population.sort(key=lambda bins: _quality(bins, lengths), reverse=True)
        if len(population[0]) == fewest:
            break
        half = population[: POPULATION // 2]
        population = half + [_crossed(a, half[rng.integers(len(half))], lengths, capacity, rng) for a in half]
    return max(population, key=lambda bins: _quality(bins, lengths))


def _island(capacity: int):
    def work(group: pd.DataFrame) -> pd.DataFrame:
        """One island's epoch: rows are its pieces, once for every solution it starts from."""
        block, island = int(group["block"].iloc[0]), int(group["island"].iloc[0])
        group = group.sort_values(["origin", "key"], kind="stable")
        solutions = [part for _, part in group.groupby("origin", sort=True)]
        pieces = solutions[0][["key", "length"]].reset_index(drop=True)
        seeds = []
        for part in solutions:
            bins: dict[int, list[int]] = {}
            for i, k in enumerate(part["bin"]):
                bins.setdefault(int(k), []).append(i)
            if -1 not in bins:
                seeds.append(list(bins.values()))
        lengths = pieces["length"].tolist()
        best = evolve(lengths, seeds, capacity, np.random.default_rng([block, island, len(seeds)]))
        number, offset, loose = np.zeros(len(lengths), int), np.zeros(len(lengths), int), np.zeros(len(lengths), bool)
        for k, held in enumerate(best):
            at = 0
            for i in held:
                number[i], offset[i] = k, at
                at += lengths[i]
            loose[held] = at < capacity * (1 - LOOSE)
        return pieces.assign(block=block, island=island, bin=number, offset=offset, n_bins=len(best), loose=loose)

    return work


def _pack_blocks(pieces: DataFrame, level: int, capacity: int) -> DataFrame:
    """Packs (key, length) rows within blocks; returns the best island's solution of each block."""
    n_blocks = max(1, -(-pieces.count() // (BLOCK_PIECES // 2**level)))
    block = F.pmod(F.xxhash64(F.lit(level), "key"), F.lit(n_blocks)).cast("int")
    state = pieces.select("key", "length", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.lit(-1).alias("bin"), F.lit(0).alias("origin"))
    for epoch in range(EPOCHS):
        solved = cut_lineage(state.groupBy("block", "island").applyInPandas(_island(capacity), _PACKED))
        columns = ["key", "length", "block"]
        stay = solved.select(*columns, "island", "bin", F.lit(0).alias("origin"))
        state = stay.union(solved.select(*columns, ((F.col("island") + 1) % ISLANDS).alias("island"), "bin", F.lit(1).alias("origin")))
    best = solved.groupBy("block").agg(F.min(F.struct("n_bins", "island"))["island"].alias("island"))
    return solved.join(best, ["block", "island"])


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; each sequence holds at most ``capacity`` tokens, gapless from 0."""
    pieces = cut_lineage(pieces.withColumn("key", F.monotonically_increasing_id()))
    full = F.col("length") == capacity
    open_pieces = pieces.where(~full).select("key", "length")
    placed = []
    for level in range(LEVELS):
        packed = cut_lineage(_pack_blocks(open_pieces, level, capacity))
        done = packed if level == LEVELS - 1 else packed.where("not loose")
        number = (F.lit(level).cast("long") * (1 << 56)) + F.col("block").cast("long") * (1 << 24) + F.col("bin")
        placed.append(done.select("key", number.alias("sequence_id"), "offset"))
        open_pieces = packed.where("loose").select("key", "length")
    spots = placed[0]
    for more in placed[1:]:
        spots = spots.union(more)
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")})
    return alone.unionByName(pieces.where(~full).join(spots, "key")).drop("key")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces in sequences of at most 4096 tokens."""
    return pack_sequences(cut_pieces(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_path()))
