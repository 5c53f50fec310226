"""Seeded, partitioning-independent randomness.

`rand(seed)` depends on how rows fall into partitions.  Here every draw is a
hash of (seed, tag, row key, attempt), so the same seed gives the same value
for the same row however the data is split.  Each column and each attempt
uses its own tag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_52 = (1 << 52) - 1
_TWO_52 = float(1 << 52)


def uniform(seed: Column | int, tag: str, *keys: Column | int) -> Column:
    """A uniform number in [0, 1) from 52 hash bits of (seed, tag, keys)."""
    parts = [F.lit(seed) if isinstance(seed, int) else seed, F.lit(tag)]
    parts += [F.lit(k) if isinstance(k, int) else k for k in keys]
    bits = F.xxhash64(*parts).bitwiseAND(F.lit(_MASK_52))
    return bits.cast("double") / F.lit(_TWO_52)


def uniform_int(seed: Column | int, tag: str, low: int, high: int, *keys: Column | int) -> Column:
    """A uniform integer in [low, high], both included."""
    return (F.lit(low) + F.floor(uniform(seed, tag, *keys) * F.lit(high - low + 1))).cast("bigint")


def uuid4(seed: Column | int, tag: str, *keys: Column | int) -> Column:
    """A lower-case UUID version 4 text drawn from a 128-bit hash of the keys."""
    parts = [F.lit(seed) if isinstance(seed, int) else seed, F.lit(tag)]
    parts += [F.lit(k) if isinstance(k, int) else k for k in keys]
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
