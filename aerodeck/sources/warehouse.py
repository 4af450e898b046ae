"""Parquet tables in a shared folder: the eight typed tables and warehouse tables.

``create_tables`` makes the eight tables (empty, typed) and registers them
by name so that SQL can read and insert into them. Appends add files; they
never rewrite what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodeck.schemas import TABLES


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def create_table(spark: SparkSession, location: str, table: str, schema: T.StructType, register: bool = True) -> str:
    """Create an empty typed Parquet table unless it exists; register it by name."""
    path = table_path(location, table)
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    if register:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{table}` ({cols}) USING parquet LOCATION '{path}'")
    return path


def create_tables(spark: SparkSession, location: str, register: bool = True) -> dict[str, str]:
    """Create the eight typed tables under ``location``; returns table -> path."""
    return {t: create_table(spark, location, t, s, register) for t, s in TABLES.items()}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, location: str, table: str, schema: T.StructType | None = None, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the table folder, creating it on first write."""
    path = table_path(location, table)
    out = conform(df, schema) if schema is not None else df
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, location: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(location, table))


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    Cuts the lineage before operators that scan their input more than once
    (range partitioning samples it first), so upstream work runs once and a
    lost executor recomputes from the written files.
    """
    from aerodeck.config import run_dir

    path = f"{run_dir(spark, 'stage')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
