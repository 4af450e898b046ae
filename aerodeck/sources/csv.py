"""CSV sources and sinks.

CSV is the exchange format of the raw dimension lists. Files are written
with a header and no index column, replacing earlier output, and read back
with a declared schema so text such as ``NA`` or ``718`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that make a written CSV read back unchanged. Spark's reader cannot
# tell an unquoted empty field from a quoted one when both mean "empty", so
# nulls are written as the marker \N and empty strings as "".
NULL_MARK = "\\N"
_WRITE = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def csv_sink(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` as CSV with a header line and no index column.

    ``mode="overwrite"`` replaces earlier output; pass it only for a folder
    the caller created for this run. ``single_file`` writes one part file, as
    consumers of the dimension lists expect one file; it is meant for
    dimension-sized outputs. Large outputs should pass ``single_file=False``.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    for k, v in _WRITE.items():
        writer = writer.option(k, v)
    writer.csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read a CSV with a header; a declared schema skips type inference."""
    reader = spark.read
    for k, v in _READ.items():
        reader = reader.option(k, v)
    reader = reader.option("encoding", encoding)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.option("enforceSchema", "false").schema(schema).csv(path)


def csv_load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV into ``schema`` by column position, not by header name.

    Every field is read as text, renamed to the table's column names and cast
    with ``try_cast``; in integer columns ``2.0`` gives 2.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=True)
    named = raw.toDF(*[f.name for f in schema.fields][: len(raw.columns)])
    return named.select(*[position_cast(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def position_cast(c, data_type: T.DataType):
    """Cast text or numbers to ``data_type``; integers accept a zero fraction only."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        d = c.try_cast("double")
        return F.coalesce(c.cast("string").try_cast(data_type), F.when(d == F.floor(d), d.try_cast(data_type)))
    return c.try_cast(data_type)
