"""Toxicity of documents whose offensive words may be disguised.

Disguises are leetspeak, spaced-out letters and repeated letters. Each
suspicious run becomes a lattice of the letters that may have been meant; a
Viterbi search under a character language model of the whole corpus restores
the likeliest words and, in spaced-out letters, where they end. The original and the restored words are then scored.

The scorer learns which word beginnings mark toxic documents from a bounded
sample of labelled ones, and turns a document's evidence into a probability by
logistic regression on a part of the sample kept out of the counts.

Null and empty texts hold no evidence and get the lowest score. Repeated rows
are scored alike; null labels are not learnt from. Without toxic labels every
score is 0. Only ``doc_id`` and ``text`` of the documents are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality import id_share
from quarry.session import cut_lineage, table_path

#: Labelled documents that the scorer learns from, at most.
FIT_DOCUMENTS = 20_000
#: Word beginnings that the scorer keeps, at most: the ones with most evidence.
KEPT_BEGINNINGS = 50_000
BEGINNINGS = range(3, 9)
FEWEST_TOXIC = 3
#: Restored readings kept for each disguised run.
READINGS = 4

#: Letters that a character may stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i", "*": "aeiou", "#": "h",
}
_CLASSES = 28  # 0: no letter, 1-26: a-z, 27: part of any other letter
_WORDS = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*~,/][^\W_]){2,}(?![^\W_])")
_STRETCHED = re.compile(r"([a-z])\1\1|^(?:([a-z])\2){3,}$")
_STANDS_IN = re.compile(r"[0-9@$!|+(€£¡*#]")
_DECORATION = re.compile(r"([^\w\s])\1+$")
_REPEATED = re.compile(r"(.)\1{2,}", re.S)
#: Longer runs of characters, repeated ones counted twice at most, are addresses, keys or numbers, not disguised words.
LONGEST_RUN = 40

_BYTE_CLASS = np.zeros(256, np.int64)
_BYTE_CLASS[65:91] = _BYTE_CLASS[97:123] = np.arange(1, 27)
_BYTE_CLASS[128:] = 27


def _letter_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each three character classes follow each other in the task's texts."""
    total = np.zeros(_CLASSES**3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            if text:
                c = np.pad(_BYTE_CLASS[np.frombuffer(text.encode(), np.uint8)], 2)
                total += np.bincount((c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"triple": seen, "n": total[seen]})


def letter_model(documents: DataFrame) -> list[list[list[float]]]:
    """Log-probabilities of a character class after two others, counted over all texts."""
    counts = np.full(_CLASSES**3, 0.1)
    for row in documents.select("text").mapInPandas(_letter_triples, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] += row["n"]  # at most _CLASSES cubed rows
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).tolist()


def _class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27


def _lattice(run: str, spaced: bool) -> Iterator[list[tuple[str, float]]]:
    """For each group of equal characters the strings it may stand for, with the channel's log-probability.

    In a ``spaced`` run a word may end after every letter.
    """
    for match in re.finditer(r"(.)\1*", run, re.S):
        letter, n = match[1], len(match[0])
        if letter.isalpha():
            options = [(letter, 0.0)] if n == 1 else [(letter, -0.5), (letter * 2, -0.5)]
        elif letter in LEET:
            options = [(x * k, -0.7 * len(LEET[letter])) for x in LEET[letter] for k in range(1, min(n, 2) + 1)]
            options.append(("", -4.0))
        else:
            options = [("", -0.5)]
        if spaced:
            parted = [(" ".join(letters), cost) for letters, cost in options if len(letters) == 2]
            options += [(letters + " ", cost) for letters, cost in options + parted if letters] + parted
        yield options


def restore(run: str, model: list[list[list[float]]], spaced: bool = False) -> set[str]:
    """The words of the likeliest readings of a disguised run."""
    # By the last two classes, which is all that the model looks back on. Paths share the words that they have ended.
    paths = {(0, 0): [(0.0, "", None)]}
    likeliest = lambda held: sorted(held, key=lambda path: path[:2], reverse=True)[:READINGS]
    for options in _lattice(run, spaced):
        grown: dict[tuple[int, int], list[tuple]] = {}
        for (a, b), held in paths.items():
            for letters, cost in options:
                x, y, gain = a, b, cost
                for letter in letters:
                    z = _class(letter)
                    gain += model[x][y][z]
                    x, y = y, z
                *ended, rest = letters.split(" ")
                for p, word, words in held:
                    for end in ended:
                        word, words = "", (word + end, words)
                    grown.setdefault((x, y), []).append((p + gain, word + rest, words))
        paths = {state: likeliest(held) for state, held in grown.items()}
    found = set()
    for _, word, words in likeliest((p + (model[a][b][0] if b else 0.0), word, words) for (a, b), held in paths.items() for p, word, words in held):
        found.add(word)
        while words:
            word, words = words
            found.add(word)
    return found - {""}


def document_words(model: list[list[list[float]]]) -> Callable[[str | None], set[str]]:
    """A function from a text to its distinct lower-case words, restored ones included."""
    known = lru_cache(100_000)(lambda run: frozenset(restore(run, model)))
    known_spaced = lru_cache(10_000)(lambda run: frozenset(restore(run, model, spaced=True)))

    def words(text: str | None) -> set[str]:
        if not text:
            return set()
        text = text.lower()
        found = set(_WORDS.findall(text))
        for run in _SPACED.findall(text):
            run = re.sub(r"[ .\-_*~,/]", "", run)
            # Long runs are hardly met again and would fill the cache.
            found |= known_spaced(run) if len(run) <= LONGEST_RUN else restore(run, model, spaced=True)
        for run in set(text.split()):
            if run.isalpha():
                run = _REPEATED.sub(r"\1\1", run) if _STRETCHED.search(run) else ""
                if 0 < len(run) <= LONGEST_RUN:
                    found |= known(run)
                continue
            # Symbols at the end may be letters or decoration.
            whole = run.strip(".,;:?\"'").lstrip("(")
            bare = whole.rstrip(".,;:?!\"'")
            for form in {_REPEATED.sub(r"\1\1", form) for form in (whole, bare, _DECORATION.sub("", bare))}:
                if len(form) <= LONGEST_RUN and not form.isalpha() and _STANDS_IN.search(form):
                    found |= known(form)
        return found

    return words


def _beginnings(word: str) -> list[str]:
    return [word[:k] for k in BEGINNINGS if k < len(word)] + [word + "."]


def _document_counts(model: list[list[list[float]]]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = document_words(model)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                seen = {label: Counter(b for text in rows["text"] for b in {b for w in words(text) for b in _beginnings(w)}) for label, rows in part.groupby("label")}
                for label, counts in seen.items():
                    yield pd.DataFrame({"beginning": list(counts), "toxic": [n * label for n in counts.values()], "clean": [n * (1 - label) for n in counts.values()]})

    return count


def _evidence(model: list[list[list[float]]], weights: dict[str, float]) -> Callable[[str | None], list[float]]:
    words = document_words(model)
    weight = lru_cache(200_000)(lambda word: max(weights.get(b, 0.0) for b in _beginnings(word)))

    def evidence(text: str | None) -> list[float]:
        found = sorted(filter(None, map(weight, words(text))), reverse=True)
        return [found[0] if found else 0.0, found[1] if len(found) > 1 else 0.0, float(np.log1p(len(found)))]

    return evidence


def _described(model: list[list[list[float]]], weights: dict[str, float], column: str, out: Callable[[np.ndarray], list]):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        evidence = _evidence(model, weights)
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), column: out(np.array([evidence(t) for t in batch["text"]]))})

    return describe


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (y - p) - 0.05 * w)
    return w


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every document, learnt from ``labels`` (doc_id, label 0 or 1)."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    model = letter_model(texts)
    sample = cut_lineage(labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    counts_with = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(3)) != 0
    known = cut_lineage(texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label", counts_with.alias("counts")))
    totals = {r["label"]: r["count"] for r in known.where("counts").groupBy("label").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return texts.select("doc_id", F.lit(1.0 if totals.get(1) else 0.0).alias("score"))
    counted = known.where("counts").repartition(24, "doc_id").mapInPandas(_document_counts(model), "beginning string, toxic long, clean long")
    evidence = F.log((F.col("toxic") + 0.5) / (totals[1] + 1.0)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1.0))
    kept = counted.groupBy("beginning").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= FEWEST_TOXIC)
    kept = kept.select("beginning", evidence.alias("weight")).where("weight > 1").orderBy(F.desc("weight"), "beginning").limit(KEPT_BEGINNINGS)
    weights = {r["beginning"]: r["weight"] for r in kept.collect()}

    held = known.where("not counts").mapInPandas(_described(model, weights, "evidence", list), "doc_id long, evidence array<double>")
    rows = held.join(known.select("doc_id", "label"), "doc_id").select("evidence", "label").collect()  # at most a third of FIT_DOCUMENTS
    fitted = _logistic(np.array([r["evidence"] for r in rows]), np.array([r["label"] for r in rows], float)) if rows else np.array([1.0, 0.5, 0.5, -5.0])
    probability = lambda x: list(1 / (1 + np.exp(-np.clip(x @ fitted[:-1] + fitted[-1], -30, 30))))
    return texts.mapInPandas(_described(model, weights, "score", probability), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of three quarters of the ids."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(id_share("doc_id", 4) != 2).select("doc_id", F.col("toxic").cast("int").alias("label"))
    scored = score_toxicity(spark.read.parquet(table_path(tables_dir, "documents")), labels)
    held_out = F.coalesce(id_share("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
