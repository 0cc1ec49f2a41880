"""Deterministic hash-based sampling by key, stable across retries and repartitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring

NUM_BUCKETS = 1_000_000


def hash_bucket(key_col: str, salt: str | int) -> Column:
    """Hash the key to a bucket in ``[0, NUM_BUCKETS)`` that any engine can reproduce.

    Uses the first eight hex digits of the MD5 of ``salt|key``. Different salts give independent buckets.
    """
    digest = md5(concat_ws("|", lit(str(salt)), col(key_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS


def is_key_sampled(key_col: str, salt: str | int, fraction: float) -> Column:
    """Return true for `fraction` of the keys. With the same salt, smaller samples are subsets of larger ones."""
    return (
        lit(True)
        if fraction >= 1
        else hash_bucket(key_col, salt) < round(fraction * NUM_BUCKETS)
    )


def uniform_draws(hashes: np.ndarray, stream_id: int) -> np.ndarray:
    """Map each 64-bit hash to a uniform value in ``[0, 1)`` using SplitMix64. Random streams are independent."""
    state = hashes.view(np.uint64) + np.uint64(
        (stream_id + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
