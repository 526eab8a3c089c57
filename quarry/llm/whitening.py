"""Whitening of embeddings along their exact principal components.

Components are scaled to whole numbers, so that each partition's sums of
products, and their total, are exact. The characteristic polynomial of that
total is found modulo many primes, spread over tasks, and gives eigenvalues and
components to double precision (see ``exact_spectrum``). Only figures whose
number depends on the vectors' length reach the driver.

Rows without a vector, or with a null, non-finite or immense component, are
left out, as are vectors of another length than most. Repeated ids are rows of
their own. Directions in which all vectors agree have no component, so an empty
table, or one of equal vectors, gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_spectrum import coefficient_bits, combine, eigenvectors, largest_roots, polynomial_modulo, primes_below
from quarry.llm.vectors import of_common_length, usable, whole_numbers
from quarry.session import table_path

COMPONENTS = 8
SCALE = 1024
#: Numbers in one array of a polynomial's calculation, all primes of a task together.
CELLS_AT_ONCE = 1 << 20


def _product(numbers: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns, as Python integers."""
    if float(np.abs(numbers).max(initial=0)) ** 2 * len(numbers) < 2**53:
        plain = numbers.astype(float)
        return (plain.T @ plain).astype(np.int64).astype(object)
    return numbers.astype(object).T @ numbers.astype(object)


def exact_sums(vectors: DataFrame, scale: float, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums, and sums of products of the whole-number components."""
    upper = np.triu_indices(length + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            numbers = whole_numbers(batch.column(0), scale, length)
            # A column of ones adds the plain sums and the count to the products.
            product = _product(np.hstack([numbers, np.ones((len(numbers), 1), np.int64)]))
            total = product if total is None else total + product
        if total is not None:
            cells = pa.array([Decimal(int(x)) for x in total[upper]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), cells], ["i", "j", "total"])

    sums = np.zeros((length + 1, length + 1), object)
    cells = vectors.mapInArrow(partial, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    for row in cells.collect():  # one row a pair of dimensions
        sums[row["i"], row["j"]] = sums[row["j"], row["i"]] = int(row["total"])
    return sums[length, length], sums[length, :length], sums[:length, :length]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), the constant first, for a symmetric matrix without negative eigenvalues."""
    primes = primes_below(2**31, coefficient_bits(matrix) // 30 + 1)
    together = max(1, min(CELLS_AT_ONCE // len(matrix) ** 2, -(-len(primes) // spark.sparkContext.defaultParallelism)))

    def modulo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch.column(0).to_pylist():
                block = primes[start : start + together]
                found = polynomial_modulo(matrix, np.array(block))
                yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(found.tolist(), pa.list_(pa.int64()))], ["prime", "coefficients"])

    blocks = spark.range(0, len(primes), together, -(-len(primes) // together))
    found = {r["prime"]: r["coefficients"] for r in blocks.mapInArrow(modulo, "prime long, coefficients array<long>").collect()}
    return combine(np.array([found[p] for p in primes]), primes)


def _identity_error(whitened: DataFrame, n: int, k: int) -> float:
    """Largest absolute entry of the whitened columns' covariance minus the identity."""
    products = [F.sum(F.get("w", F.lit(i)) * F.get("w", F.lit(j))) for i in range(k) for j in range(i, k)]
    row = whitened.agg(*[F.sum(F.get("w", F.lit(i))) for i in range(k)], *products).first()
    means, covariances = np.array(row[:k]) / n, np.array(row[k:]) / n
    i, j = np.triu_indices(k)
    return float(np.abs(covariances - means[i] * means[j] - (i == j)).max())


def whiten_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Each vector's place along each principal component, in standard deviations.

    The components are those of floor(scale * component), a shift of which
    changes nothing. Returns ``vec_id, component`` (from 1, by falling variance),
    ``n`` (vectors used), ``deviation`` (exact squared distance from the mean,
    times n squared; null beyond 38 digits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (largest
    difference between the whitened columns' covariance and the identity).
    """
    spark = embeddings.sparkSession
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    rows, length = of_common_length(rows.where(usable(F.col("vector"), scale)), "vector")
    if not length:
        return spark.createDataFrame([], result)
    n, sums, products = exact_sums(rows.select("vector"), scale, length)
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance matrix
    trace = int(np.trace(scatter))
    if not trace:
        return spark.createDataFrame([], result)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    k = len(roots)
    explained = np.array([root / (trace << places) for root, places in roots])
    deviations = np.array([math.sqrt(root / (n * n << places)) for root, places in roots])
    axes = eigenvectors(scatter, roots).T / deviations
    mean = np.array([int(s) / n for s in sums])
    high, low = (np.array([f(int(s)) for s in sums], object) for f in (lambda s: s >> 31, lambda s: s & 2**31 - 1))
    square = sum(int(s) ** 2 for s in sums)
    small_sums = all(abs(s) < 2**31 for s in high)

    def distances(numbers: np.ndarray) -> list[int | None]:
        small = small_sums and length <= 1 << 11 and np.abs(numbers).max(initial=0) <= 1 << 20
        kind = np.int64 if small else object
        numbers = numbers.astype(kind)
        own, with_high, with_low = (numbers * numbers).sum(axis=1), numbers @ high.astype(kind), numbers @ low.astype(kind)
        exact = [n * n * a - 2 * n * ((b << 31) + c) + square for a, b, c in zip(own.tolist(), with_high.tolist(), with_low.tolist(), strict=True)]
        return [Decimal(x) if x < 10**38 else None for x in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column(1), scale, length)
            placed = pa.FixedSizeListArray.from_arrays(pa.array(((numbers - mean) @ axes).ravel()), k).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(distances(numbers), pa.decimal128(38, 0)), placed], ["vec_id", "deviation", "w"])

    whitened = rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), w array<double>")
    error = _identity_error(whitened, n, k)
    shares = F.array(*[F.lit(float(x)) for x in explained])
    placed = whitened.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their eight strongest components; ``deviation`` is null where a long can't hold it."""
    whitened = whiten_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
