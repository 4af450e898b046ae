"""Loading raw rows into keyed tables.

Identical rows collapse to one. A key that still has more than one distinct
row conflicts: all its rows are left out and quarantined, as are rows with a
null key part. One aggregate per key compares the smallest and largest full
row, so the decision needs a single shuffle and bounded state even when one
key holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodeck.sources.csv import position_cast


def typed(df: DataFrame, schema: T.StructType, positional: bool = False) -> DataFrame:
    """Cast ``df`` to ``schema``; by name, or by column position when ``positional``."""
    if positional:
        cols = [position_cast(F.col(src), f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
        return df.select(*cols)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _null_key(key: list[str]):
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return cond


def keyed_load(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (loaded, quarantined) by key health.

    ``loaded`` has one row per key whose rows are all identical.
    ``quarantined`` holds every input row of a conflicting or null key, with a
    ``reason`` column (``null_key`` or ``conflicting_key``).
    """
    cols = df.columns
    row = F.struct(*cols)
    per_key = (
        df.filter(~_null_key(key))
        .groupBy(*key)
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    )
    loaded = per_key.filter(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*")
    bad_keys = per_key.filter(~F.col("lo").eqNullSafe(F.col("hi"))).select(*key)
    conflicting = df.join(bad_keys, key, "left_semi").withColumn("reason", F.lit("conflicting_key"))
    null_rows = df.filter(_null_key(key)).withColumn("reason", F.lit("null_key"))
    return loaded, conflicting.unionByName(null_rows)
