"""Reading corpus tables and writing intermediate ones to shared storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from aerodeck.config import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back, which cuts its lineage.

    Later steps then reread stored rows instead of repeating the work, also
    after an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator's first table have any columns.

    Operators name their intermediate columns with a leading underscore. Columns
    of the table that begin so are renamed while the operator works.
    """

    @wraps(operator)
    def apply(documents: DataFrame, *args, **named) -> DataFrame:
        hidden = {c: f"column {i}" for i, c in enumerate(documents.columns) if c.startswith("_")}
        call = signature(operator).bind(documents.withColumnsRenamed(hidden), *args, **named)
        if call.arguments.get("keep"):
            call.arguments["keep"] = [hidden.get(c, c) for c in call.arguments["keep"]]
        return operator(*call.args, **call.kwargs).withColumnsRenamed({name: c for c, name in hidden.items()})

    return apply
