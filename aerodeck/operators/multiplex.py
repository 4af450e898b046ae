"""Turning tables back into a feed of JSON messages (the inverse of routing)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodeck.functions.times import MINUTE_TEXT

JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_json(df: DataFrame, time_format: str = MINUTE_TEXT) -> DataFrame:
    """One JSON object per row with every column as a key; nulls as JSON null.

    Timestamps are written in ``time_format``; numbers stay JSON numbers.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, time_format)
        cols.append(c.alias(f.name))
    return df.select(F.to_json(F.struct(*cols), JSON_OPTIONS).alias("value"))


def multiplex(**frames: DataFrame) -> DataFrame:
    """Merge differently shaped tables into one feed of (kind, value); repeats are kept."""
    parts = [encode_json(df).select(F.lit(kind).alias("kind"), "value") for kind, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
