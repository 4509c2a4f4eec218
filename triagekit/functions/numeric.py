"""Numeric helpers: rounding, keyed pseudo-random numbers and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, places: int = 0) -> Column:
    """Round half to even on the binary value, the way R and NumPy do.

    ``bround(x, 2)`` rounds the decimal text of a double (1.015 becomes 1.02);
    scaling first and rounding to a whole number rounds the stored value
    instead (1.015 is slightly below, so 1.01).
    """
    if places == 0:
        return F.bround(x, 0)
    scale = float(10 ** places)
    return F.bround(x * scale, 0) / scale


def keyed_uniform(seed, *keys: Column) -> Column:
    """A number in [0, 1) from a seed and a row key, the same on any cluster.

    The first 8 hex digits of ``md5("seed:key...")`` divided by 2^32: it
    depends only on the values, never on partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def keyed_normal(seed, *keys: Column) -> Column:
    """A standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform(f"{seed}:a", *keys)
    u2 = keyed_uniform(f"{seed}:b", *keys)
    return F.sqrt(-2.0 * F.log(F.lit(1.0) - u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``, null when ``b`` is zero or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))
