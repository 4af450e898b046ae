"""Repeatable pseudo-random numbers from a seed and a key.

``h(seed, key)`` is the first 8 hex digits of ``md5('<seed>:<key>')`` read as
an unsigned 32-bit integer. It depends only on the seed and the row's key,
never on partitioning or task order, so a draw repeats on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def h(seed, key: Column) -> Column:
    """Unsigned 32-bit hash of ``'<seed>:<key>'``, as a long."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit(seed, key: Column) -> Column:
    """A value in [0, 1) from ``h``."""
    return h(seed, key) / F.lit(2.0**32)


def key_text(*cols: Column) -> Column:
    """One text key from several columns; nulls and separators cannot collide."""
    return F.to_json(F.array(*[c.cast("string") for c in cols]))
