"""Expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_missing(col: Column | str, dtype: T.DataType) -> Column:
    """True where the value is NULL, or NaN for a floating column."""
    c = F.col(col) if isinstance(col, str) else col
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a double half away from zero on its binary value.

    ``round(x * 10^d) / 10^d`` with ties away from zero, so 0.285 becomes
    0.28 because 0.285 * 100 is just below 28.5 in binary. Spark's ``round``
    decides on the shortest decimal text instead and would give 0.29.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return (F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5))
            / F.lit(scale))


def seeded_hash(seed: int | str, key: Column | str) -> Column:
    """A 32-bit non-negative hash of (seed, key) taken from MD5.

    It depends only on the seed and the key text, so assignments made from
    it do not change with partitioning or row order, and the same value can
    be computed outside Spark.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_unit(seed: int | str, key: Column | str) -> Column:
    """A uniform draw in [0, 1) from (seed, key), see ``seeded_hash``."""
    return seeded_hash(seed, key).cast("double") / F.lit(4294967296.0)
