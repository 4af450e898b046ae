"""Read the raw input tables of a folder with their declared schemas.

An input folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reading with a declared schema skips inference and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerodeck.schemas import RAW


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw input table."""
    return spark.read.schema(RAW[name]).parquet(input_path(root, name))


def stream_input(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw input table with its declared schema.

    The folder is watched for files named ``<name>.parquet``, or for files
    anywhere below a folder of that name, so new deliveries become new
    micro-batches.
    """
    reader = spark.readStream.schema(RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = input_path(root, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
