"""Exact integer convolution of many short rows, by number-theoretic transforms.

All numbers are residues of a prime so small that sums of up to 128 products stay exact in 64-bit
floats, so the transforms are plain matrix products.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# 7 * 2^20 + 1, with the generator 3: rows may have up to 2^20 numbers.
PRIME = 7_340_033
GENERATOR = 3


def reduced(x: np.ndarray) -> np.ndarray:
    """Each number's residue, in place; it may lie a few units outside 0 to PRIME."""
    x -= np.floor(x * (1 / PRIME)) * PRIME
    return x


@cache
def _powers(n: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """w^(i*j) for the n-th root of unity w or its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // n * (n - 1 if inverse else 1), PRIME)
    steps = np.ones(n, np.int64)
    for k in range(1, n):
        steps[k] = steps[k - 1] * root % PRIME
    return steps[np.outer(np.arange(rows), np.arange(columns)) % n].astype(np.float64)


def transformed(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The transform of every row; a row's length is a power of two. The inverse isn't scaled."""
    m, n = x.shape
    if n <= 64:
        return reduced(x @ _powers(n, n, n, inverse))
    high = 1 << (n.bit_length() // 2)
    low = n // high
    columns = np.ascontiguousarray(x.reshape(m, high, low).transpose(0, 2, 1)).reshape(-1, high)
    inner = transformed(columns, inverse).reshape(m, low, high)
    inner = reduced(inner * _powers(n, low, high, inverse)).transpose(0, 2, 1)
    outer = transformed(np.ascontiguousarray(inner).reshape(-1, low), inverse)
    return np.ascontiguousarray(outer.reshape(m, high, low).transpose(0, 2, 1)).reshape(m, n)


def convolved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the cyclic convolution of a and b as residues from 0 to PRIME - 1."""
    n = a.shape[1]
    product = reduced(transformed(a) * transformed(b))
    product = reduced(product * pow(n, -1, PRIME))
    return np.mod(transformed(product, inverse=True), PRIME)
