"""Eigenvalues and eigenvectors of integer covariance matrices, from their exact characteristic polynomials.

The polynomial is found modulo many 31-bit primes, each by a Hessenberg
reduction, and put together by Chinese remaindering. All its roots are real, so
Descartes' rule counts the roots above any number exactly, multiple ones
included; bisection then encloses each root. Eigenvectors come from inverse
iteration in wide fixed-point numbers, so that eigenvalues which lie close
together don't blur them.
"""

from __future__ import annotations

import math
import random

import numpy as np

#: Bits to which eigenvalues are enclosed.
ROOT_BITS = 96
#: Bits after the point in inverse iteration, twice as many as the roots have.
VECTOR_BITS = 2 * ROOT_BITS


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes under ``limit``."""
    found: list[int] = []
    width = max(1 << 12, 30 * count)
    top = limit
    small = np.ones(math.isqrt(limit) + 1, bool)
    small[:2] = False
    for k in range(2, math.isqrt(len(small)) + 1):
        small[k * k :: k] = False
    while len(found) < count and top > len(small):
        start = max(top - width, len(small))
        prime = np.ones(top - start, bool)
        for p in np.flatnonzero(small):
            prime[-start % p :: p] = False
        found += [start + int(k) for k in np.flatnonzero(prime)[::-1]]
        top = start
    return found[:count]


def coefficient_bits(matrix: np.ndarray) -> int:
    """Bits that hold every coefficient of the polynomial of a matrix without negative eigenvalues."""
    d = len(matrix)
    # The coefficients add up to the product of (1 + eigenvalue), at most (1 + trace / d) ** d.
    return d * (int(np.trace(matrix)) // d + 2).bit_length() + 1


def _power(base: np.ndarray, exponent: np.ndarray, modulus: np.ndarray) -> np.ndarray:
    out = np.ones_like(base)
    for bit in range(31):
        out = np.where(exponent >> bit & 1, out * base % modulus, out)
        base = base * base % modulus
    return out


def polynomial_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, one row a prime, the constant first."""
    d, n = len(matrix), len(primes)
    each = np.arange(n)
    p1 = primes.astype(np.int64)[:, None]
    p2 = p1[:, :, None]
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    for m in range(1, d - 1):
        pivot = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m]
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m]
        inverse = _power(h[:, m, m - 1], primes - 2, primes)
        factor = h[:, m + 1 :, m - 1] * inverse[:, None] % p1
        h[:, m + 1 :] = (h[:, m + 1 :] - factor[:, :, None] * h[:, m][:, None, :] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * factor[:, None, :] % p2).sum(axis=2)) % p1
    # Expand along the last column of each leading block.
    leading = np.zeros((n, d + 1, d + 1), np.int64)
    leading[:, 0, 0] = 1
    for k in range(d):
        weight = np.empty((n, k + 1), np.int64)
        below = np.ones(n, np.int64)
        for i in range(k, -1, -1):
            weight[:, i] = h[:, i, k] * below % primes
            if i:
                below = below * h[:, i, i - 1] % primes
        subtracted = (leading[:, : k + 1] * weight[:, :, None] % p2).sum(axis=1)
        leading[:, k + 1, 1:] = leading[:, k, :-1]
        leading[:, k + 1] = (leading[:, k + 1] - subtracted) % p1
    return leading[:, d]


def combine(residues: np.ndarray, primes: list[int]) -> list[int]:
    """Whole coefficients from their residues; their signs alternate, as no eigenvalue is negative."""
    product = math.prod(primes)
    parts = [product // p * pow(product // p, -1, p) for p in primes]
    sizes = []
    d = residues.shape[1] - 1
    for k in range(d + 1):
        sign = -1 if (d - k) % 2 else 1
        sizes.append(sign * (sum(int(r) * sign * part for r, part in zip(residues[:, k], parts, strict=True)) % product))
    return sizes


def _roots_above(polynomial: list[int], at: int) -> int:
    """Roots greater than ``at``, with their multiplicity: sign changes of the polynomial moved by ``at``."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += at * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots, falling, each as (numerator, binary places).

    All roots must be real and none negative. Multiple roots are repeated.
    """
    d = len(polynomial) - 1
    count = min(count, d - next(k for k, c in enumerate(polynomial) if c))
    roots: list[tuple[int, int]] = []
    places = 0
    scaled = list(polynomial)
    top = -polynomial[d - 1] + 1  # more than the sum of all roots
    while len(roots) < count:
        wanted = len(roots) + 1
        low, high = 0, roots[-1][0] + 1 if roots else top
        n_high = _roots_above(scaled, high) if roots else 0
        n_low = d
        # ``low`` has at least ``wanted`` roots above it, ``high`` fewer.
        while high - low > 1 and (n_low - n_high > 1 or low == 0):
            middle = (low + high) // 2
            n = _roots_above(scaled, middle)
            low, high, n_low, n_high = (middle, high, n, n_high) if n >= wanted else (low, middle, n_low, n)
        if high - low > 1:
            above = _value(scaled, high) > 0
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                low, high = (low, middle) if value and (value > 0) == above else (middle, high)
                if not value:
                    high = middle + 1
        if high.bit_length() <= ROOT_BITS:
            # Too few digits: write all roots with more binary places.
            more = ROOT_BITS + 1 - high.bit_length() + 8
            scaled = [c << more * (d - k) for k, c in enumerate(scaled)]
            roots, top, places = [(r << more, p + more) for r, p in roots], top << more, places + more
            continue
        roots.append((low, places))
    return roots


def _solve(rows: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchanges in fixed-point numbers, kept in arrays of whole numbers."""
    d = len(rows)
    system = np.hstack([rows, right[:, None]])
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(system[k + i, k]))
        if pivot != k:
            system[[k, pivot]] = system[[pivot, k]]
        if system[k, k] == 0:
            system[k, k] = 1  # the smallest step: the matrix is singular to the last bit
        factor = (system[k + 1 :, k] << VECTOR_BITS) // system[k, k]
        system[k + 1 :, k:] -= factor[:, None] * system[k, k:][None, :] >> VECTOR_BITS
    out = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        rest = (system[k, d] << VECTOR_BITS) - (system[k, k + 1 : d] * out[k + 1 :]).sum()
        out[k] = rest // system[k, k]
    return out


def _unit(vector: np.ndarray) -> np.ndarray:
    length = math.isqrt(int((vector * vector).sum()))
    return (vector << VECTOR_BITS) // length


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """One unit vector a root, as rows of doubles. Vectors of a multiple root are at right angles."""
    d = len(matrix)
    scale = int(np.trace(matrix))
    # Divided by the trace, all numbers lie between -1 and 1.
    fixed = np.array([[(int(x) << VECTOR_BITS) // scale for x in row] for row in matrix], object).reshape(d, d)
    rng = random.Random(1)
    found: list[np.ndarray] = []
    for root, places in roots:
        shifted = fixed.copy()
        shifted[np.arange(d), np.arange(d)] -= (root << VECTOR_BITS) // (scale << places)
        vector = _unit(np.array([rng.getrandbits(64) - 2**63 for _ in range(d)], object))
        for _ in range(2):
            vector = _unit(_solve(shifted, vector))
            for other in found:
                vector = vector - (other * ((vector * other).sum() >> VECTOR_BITS) >> VECTOR_BITS)
            vector = _unit(vector)
        found.append(vector)
    return np.array([[float(x) / 2.0**VECTOR_BITS for x in v] for v in found]).reshape(len(found), d)
