"""Seeded, partition-independent keys and random draws.

A row's key is ``md5("<seed>:<purpose>:<id>...")``. It depends only on the
row's own identity, so it is the same under any partitioning, repartition or
task retry, unlike ``rand(seed)``. ``purpose`` keeps different uses (two
split cuts, a sample, each augmentation parameter of each epoch) independent.
Draws read the first 8 hex digits of a key as a fraction of 2**32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_key(seed: int, purpose: str, *ids) -> Column:
    """Hex md5 key of a row for one seed and purpose."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [_as_col(c).cast("string") for c in ids]
    return F.md5(F.concat_ws(":", *parts))


def unit_draw(seed: int, purpose: str, *ids) -> Column:
    """Uniform draw in [0, 1)."""
    key = seeded_key(seed, purpose, *ids)
    return F.conv(F.substring(key, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_32)


def uniform(low: float, high: float, seed: int, purpose: str, *ids) -> Column:
    """Uniform real draw in [low, high)."""
    return F.lit(float(low)) + F.lit(float(high - low)) * unit_draw(seed, purpose, *ids)


def uniform_int(low, high, seed: int, purpose: str, *ids) -> Column:
    """Uniform integer draw in [low, high]; bounds may be columns."""
    low_c = low if isinstance(low, Column) else F.lit(int(low))
    high_c = high if isinstance(high, Column) else F.lit(int(high))
    span = (high_c - low_c + 1).cast("double")
    return (F.floor(unit_draw(seed, purpose, *ids) * span) + low_c).cast("int")


def coin(probability: float, seed: int, purpose: str, *ids) -> Column:
    """True with the given probability."""
    return unit_draw(seed, purpose, *ids) < F.lit(float(probability))
