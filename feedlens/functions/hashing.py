"""Stable user hashing for experiment buckets.

A user's bucket is the 64-bit XXH64 hash (seed 0) of the user id's 8-byte
little-endian two's-complement encoding, read as unsigned, modulo the number
of buckets.  It depends on the id alone, so a user lands in the same bucket in
every group, run and engine.  Spark's built-in ``xxhash64`` uses another seed
and encoding, so the hash is evaluated here with vectorised NumPy over Arrow
batches; it is applied once per user after aggregation, not per event.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# XXH64 prime constants, from the published algorithm.
PRIME64_1 = np.uint64(0x9E3779B185EBCA87)
PRIME64_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME64_3 = np.uint64(0x165667B19E3779F9)
PRIME64_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME64_5 = np.uint64(0x27D4EB2F165667C5)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def xxh64_of_int64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of each int64's 8-byte little-endian encoding, as uint64."""
    with np.errstate(over="ignore"):
        lane = values.astype(np.int64).view(np.uint64)
        h = np.full(lane.shape, np.uint64(seed) + PRIME64_5 + np.uint64(8), dtype=np.uint64)
        k = _rotl(lane * PRIME64_2, 31) * PRIME64_1
        h ^= k
        h = _rotl(h, 27) * PRIME64_1 + PRIME64_4
        h ^= h >> np.uint64(33)
        h *= PRIME64_2
        h ^= h >> np.uint64(29)
        h *= PRIME64_3
        h ^= h >> np.uint64(32)
    return h


def xxh64_bucket_numpy(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return (xxh64_of_int64(values) % np.uint64(n_buckets)).astype(np.int32)


def user_bucket(user_id: Column | str, n_buckets: int) -> Column:
    """Bucket ``0 .. n_buckets - 1`` of a bigint user id (NULL stays NULL)."""
    if n_buckets <= 0:
        raise ValueError("n_buckets must be positive")

    @F.pandas_udf("int")
    def _bucket(ids: pd.Series) -> pd.Series:
        out = pd.Series(pd.NA, index=ids.index, dtype="Int32")
        present = ids.notna()
        if present.any():
            out[present] = xxh64_bucket_numpy(ids[present].to_numpy(dtype=np.int64), n_buckets)
        return out

    col = F.col(user_id) if isinstance(user_id, str) else user_id
    return _bucket(col.cast("bigint"))
