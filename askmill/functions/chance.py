"""Deterministic, hash-based pseudorandom values that are stable across task retries."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_XXH64_SEED = 42


def uniform_hash(key: ColumnOrName, seed: int) -> Column:
    """Hash the key and seed to a deterministic value uniformly distributed in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), key), 11) / 2**53


def uniform_hash_array(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute ``uniform_hash`` for a NumPy array of 64-bit integers, for use inside a task."""
    seed_hash = _xxhash64(
        np.array([seed], np.int64), np.array([_XXH64_SEED], np.uint64)
    )
    return (_xxhash64(keys, seed_hash) >> 11) / 2**53


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    acc = values.view(np.uint64) * prime2
    acc = (seed + prime5 + 8) ^ ((acc << 31 | acc >> 33) * prime1)
    acc = (acc << 27 | acc >> 37) * prime1 + prime4
    acc = (acc ^ acc >> 33) * prime2
    acc = (acc ^ acc >> 29) * prime3
    return acc ^ acc >> 32
