"""Joins in which one key may hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def join_hot_key(many: DataFrame, one: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner join of ``many`` to the small rows of ``one`` on ``key``, with every key spread over several tasks.

    Rows of ``many`` are dealt by a hash of all their columns, and each row of
    ``one`` is repeated for every share. Both sides are shuffled for the join, so
    adaptive execution can split a hot share once more.
    """
    dealt = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(SALTS)).cast("int"))
    repeated = one.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(repeated, [*([key] if isinstance(key, str) else key), "_salt"]).drop("_salt")


def mark_keys(rows: DataFrame, keys: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Add ``out``: whether a row's ``columns`` are among ``keys``, with every key spread over several tasks.

    ``keys`` has one row for each key; a null equals nothing.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    repeated = keys.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"), F.lit(True).alias(out))
    return dealt.join(repeated, [*columns, "_salt"], "left").withColumn(out, F.coalesce(out, F.lit(False))).drop("_salt")
