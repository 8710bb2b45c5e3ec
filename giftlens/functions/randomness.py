"""Repeatable pseudo-random numbers derived from row keys.

``rand``/``randn`` depend on partitioning and row order. Hashing a seed, a
stream name and the row's key instead gives the same number for the same
row wherever and whenever it is computed, which keeps reruns, incremental
refreshes and recovered tasks consistent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def hashed_uniform(seed: int, stream: str, *keys: Column | str) -> Column:
    """A uniform number in (0, 1) determined by ``seed``, ``stream`` and ``keys``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def hashed_normal(seed: int, stream: str, *keys: Column | str, clip: float = 6.0) -> Column:
    """A standard normal number by the Box-Muller transform, clipped to +-clip."""
    u1 = hashed_uniform(seed, stream + ":u1", *keys)
    u2 = hashed_uniform(seed, stream + ":u2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.greatest(F.lit(-clip), F.least(F.lit(clip), z))
