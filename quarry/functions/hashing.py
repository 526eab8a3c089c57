"""Hashing column expressions: seeded buckets and the universal hashes of the stream sketches.

All of these are built-in Spark expressions (no Python per row), so they
run inside whole-stage code generation where the function allows it and
give the same value for the same input in every run and partitioning.

Seeded randomness uses the first 15 hex digits of an MD5 digest, a 60-bit
non-negative integer that plain SQL engines can reproduce.

The sketch hashes are ``h(x) = ((a * x + b) mod p) mod m`` where ``x`` is the
key's UTF-8 bytes read as one big-endian integer. ``x`` itself can exceed any
fixed-width type, so only ``x mod p`` is computed, folding the bytes left
to right: ``acc = (acc * 256 + byte) mod p``. With ``p < 2**31`` every
intermediate fits a signed 64-bit integer.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_MODULUS = 2**31


def seeded_hash(value: Column, seed: int) -> Column:
    """A 60-bit non-negative integer determined by ``seed`` and the value's text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), value.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_bucket(value: Column, seed: int, n: int) -> Column:
    """Bucket ``0..n-1`` chosen by a seeded hash of the value."""
    return F.pmod(seeded_hash(value, seed), F.lit(n)).cast("int")


def seeded_hash_sql(value_sql: str, seed: int) -> str:
    """DuckDB text of :func:`seeded_hash`."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({value_sql} AS VARCHAR)), 1, 15)) AS BIGINT)"


def key_mod_p(key: Column, p: int) -> Column:
    """The key's UTF-8 bytes as a big-endian integer, reduced modulo ``p``."""
    if not 1 < p < _MAX_MODULUS:
        raise ValueError("p must lie in (1, 2**31) so products fit 64 bits")
    hexed = F.hex(F.encode(key, "UTF-8"))
    n_bytes = F.octet_length(key)
    positions = F.sequence(F.lit(0), n_bytes - 1)
    folded = F.aggregate(
        positions,
        F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 256 + F.conv(F.substr(hexed, i * 2 + 1, F.lit(2)), 16, 10).cast("long"), F.lit(p)
        ),
    )
    return F.when(key.isNull(), None).when(n_bytes == 0, F.lit(0).cast("long")).otherwise(folded)


def key_mod_p_sql(key_sql: str, p: int) -> str:
    """DuckDB text of :func:`key_mod_p`."""
    hexed = f"hex(encode({key_sql}))"
    bytes_list = f"list_transform(range(octet_length(encode({key_sql}))), lambda i: CAST(('0x' || substr({hexed}, 2 * i + 1, 2)) AS BIGINT))"
    return f"list_reduce([CAST(0 AS BIGINT)] || {bytes_list}, lambda acc, b: (acc * 256 + b) % {p})"


def hash_coefficients(k: int, p: int, seed: int) -> list[tuple[int, int]]:
    """``k`` pairs ``(a, b)`` drawn from ``seed``: ``1 <= a < p`` coprime to ``p``, ``0 <= b < p``."""
    out = []
    for i in range(k):
        a = _digest_int(f"{seed}:a:{i}") % p
        while a == 0 or math.gcd(a, p) != 1:
            a = (a + 1) % p
        b = _digest_int(f"{seed}:b:{i}") % p
        out.append((a, b))
    return out


def _digest_int(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def universal_hashes(x_mod_p: Column, coefficients: list[tuple[int, int]], p: int, m: int) -> Column:
    """``array<long>`` of ``((a * x + b) mod p) mod m`` for each coefficient pair."""
    return F.array(
        *[F.pmod(F.pmod(F.lit(a) * x_mod_p + F.lit(b), F.lit(p)), F.lit(m)) for a, b in coefficients]
    )


def universal_hashes_sql(x_sql: str, coefficients: list[tuple[int, int]], p: int, m: int) -> str:
    """DuckDB text of :func:`universal_hashes` as a list."""
    parts = [f"((({a} * ({x_sql}) + {b}) % {p}) % {m})" for a, b in coefficients]
    return "[" + ", ".join(parts) + "]"


def trailing_zeros(h: Column) -> Column:
    """Number of trailing zero bits of a non-negative long; 0 for 0."""
    lowest = h.bitwiseAND(-h)
    return F.when(h == 0, F.lit(0)).otherwise(F.bit_count(lowest - 1)).cast("int")
