"""Eigenvalues and eigenvectors of symmetric integer matrices, to many digits.

The characteristic polynomial is computed exactly: modulo many primes, by reduction to
Hessenberg form, and put together by the Chinese remainder theorem. Since all its roots
are real, the sign changes of its coefficients, moved by a, count the roots above a
exactly, repeated ones included. Bisection on this count isolates the roots. Inverse
iteration in long fixed-point numbers then gives the vectors of each root's null space.

The primes, and later the roots, are independent of each other and are dealt to Spark's tasks.
"""

from __future__ import annotations

from functools import reduce
from math import comb, isqrt, prod

import numpy as np
from pyspark.sql import SparkSession

BITS = 160  # digits of roots and vectors behind the binary point


def _is_prime(n: int) -> bool:
    """Exact for odd numbers below 2**31 (Miller-Rabin with the bases 2, 3, 5 and 7)."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    return all(any(pow(base, (n - 1) >> twos - i, n) == n - 1 for i in range(twos, 0, -1)) or pow(base, (n - 1) >> twos, n) == 1
               for base in (2, 3, 5, 7))


def primes_with_product(above: int) -> list[int]:
    """The largest primes below 2**31, as many as their product needs to pass ``above``."""
    found, product, n = [], 1, (1 << 31) + 1
    while product <= above:
        n -= 2
        if _is_prime(n):
            found.append(n)
            product *= n
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo ``p``, the highest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, size - 1):
        nonzero = np.flatnonzero(h[m:, m - 1])
        if not len(nonzero):
            continue
        pivot = m + nonzero[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    # The polynomials of the leading blocks, the lowest power first.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        below = 1
        for i in range(k, -1, -1):
            blocks[k + 1] = (blocks[k + 1] - int(h[i, k]) * below % p * blocks[i]) % p
            below = below * int(h[i, i - 1]) % p if i else 0
    return blocks[size, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients, the highest power first, of a symmetric matrix of Python
    integers that has no negative eigenvalue."""
    size, trace = len(matrix), int(sum(matrix.diagonal()))
    bound = max(comb(size, k) * trace ** k // size ** k + 1 for k in range(size + 1))  # reached by equal roots
    primes, shared = primes_with_product(2 * bound), spark.sparkContext.broadcast(matrix)
    tasks = min(len(primes), 2 * spark.sparkContext.defaultParallelism)
    rests = spark.sparkContext.parallelize(primes, tasks).map(lambda p: polynomial_modulo(shared.value, p)).collect()
    product = prod(primes)
    weights = [product // p * pow(product // p, -1, p) for p in primes]
    whole = [sum(w * r for w, r in zip(weights, column)) % product for column in zip(*rests)]
    return [c - product if 2 * c > product else c for c in whole]


def _value(polynomial: list[int], at: int) -> int:
    return reduce(lambda total, c: total * at + c, polynomial, 0)


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial with real roots only are larger than ``at``."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The ``most`` largest positive roots, falling, in units of 2**-BITS and rounded up."""
    scaled = [c << BITS * k for k, c in enumerate(polynomial)]
    roots, high = [], -scaled[1] if len(scaled) > 1 else 0
    for k in range(1, min(most, roots_above(scaled, 0)) + 1):
        # The root is the smallest number with fewer than k roots above it.
        low, above_low, above_high = 0, len(polynomial), k - 1
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # alone in between: the sign tells its side
                value = _value(scaled, middle)
                above = above_high if value == 0 or (value < 0) == above_high % 2 else above_low
            else:
                above = roots_above(scaled, middle)
            if above < k:
                high, above_high = middle, above
            else:
                low, above_low = middle, above
        roots.append(high)
    return roots


def null_vectors(matrix: np.ndarray, root: int, count: int) -> list[list[float]]:
    """``count`` orthonormal eigenvectors for an eigenvalue in units of 2**-BITS, by inverse iteration."""
    size, one = len(matrix), 1 << BITS
    a = matrix * one
    a[np.diag_indices(size)] -= root
    order, factors = np.arange(size), []
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(a[i, k]))
        for rows in (a, order, *(f[1] for f in factors)):
            rows[[k, pivot]] = rows[[pivot, k]]
        a[k, k] = a[k, k] or 1
        whole = np.zeros(size, object)
        whole[k + 1:] = a[k + 1:, k] * one // a[k, k]
        factors.append((k, whole))
        a[k + 1:, k:] -= whole[k + 1:, None] * a[k, k:] // one
    found, draw = [], np.random.default_rng(size)
    for _ in range(count):
        x = np.array([int(v) << BITS - 30 for v in draw.integers(-1 << 30, 1 << 30, size)], object)
        for _ in range(3):
            x = x[order]
            for k, whole in factors:
                x = x - whole * x[k] // one
            for k in reversed(range(size)):
                x[k] = (x[k] * one - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
            for _ in range(2):
                x = x * one // isqrt((x * x).sum())
                for other in found:
                    x = x - (x * other).sum() // one * other // one
            x = x * one // isqrt((x * x).sum())
        found.append(x if x[max(range(size), key=lambda i: abs(x[i]))] > 0 else -x)
    return [[value / one for value in x] for x in found]


def spectrum(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[list[int], np.ndarray]:
    """The ``most`` largest positive eigenvalues of a symmetric matrix of Python integers
    without negative ones, falling, in units of 2**-BITS; and their eigenvectors as columns.

    Eigenvalues less than 2**-(BITS / 2) apart share their vectors' space, of which any
    orthonormal basis is returned."""
    if not len(matrix) or not matrix.any():
        return [], np.zeros((len(matrix), 0))
    roots, groups = largest_roots(characteristic_polynomial(spark, matrix), most), []
    for root in roots:
        if groups and groups[-1][0] - root < 1 << BITS // 2:
            groups[-1][1] += 1
        else:
            groups.append([root, 1])
    shared = spark.sparkContext.broadcast(matrix)
    vectors = spark.sparkContext.parallelize(groups, len(groups)).flatMap(lambda group: null_vectors(shared.value, *group)).collect()
    return roots, np.array(vectors).T
