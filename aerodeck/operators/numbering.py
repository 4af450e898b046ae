"""Gap-free numbering of rows within groups, safe for very large groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group
to one task, so one group holding a third of the rows would run in one
task. Instead rows are range-partitioned on ``(g, o)`` (a hot group is split
over many partitions), sorted within partitions, and given their position
in the global order. The rows are stored with their partition and position,
as both partition sizes and row positions are taken from them and must come
from one and the same partitioning. A row's number is its position minus the
position of its group's first row, which an aggregate per group finds;
per-partition row counts (one row per partition, a bounded table) are
broadcast to turn local positions into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from aerodeck.sources.warehouse import stage


def number_rows(df: DataFrame, group: list[str], order: list[str], out: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..size within each group in ``order``; ``order`` must be unique within a group.

    With an empty ``group`` the whole frame is numbered 1..N.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    placed = ranged.withColumn("_pid", pid).withColumn(
        "_i", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    local = stage(spark, placed, "numbered_rows")
    # Rows before each partition: a table with one row per non-empty partition.
    sizes = local.groupBy("_pid").agg(F.count("*").alias("_rows"))
    before = sizes.select(
        "_pid", (F.sum("_rows").over(Window.orderBy("_pid")) - F.col("_rows")).alias("_before")
    )
    placed = local.join(F.broadcast(before), "_pid").withColumn("_pos", F.col("_before") + F.col("_i"))
    if not group:
        return placed.select(*df.columns, (F.col("_pos") + 1).cast("long").alias(out))
    starts = placed.groupBy(*group).agg(F.min("_pos").alias("_start"))
    starts = starts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_start")
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    joined = placed.join(starts, cond)
    return joined.select(*df.columns, (F.col("_pos") - F.col("_start") + 1).cast("long").alias(out))


def assign_sequential_ids(df: DataFrame, order_by: list[str], pattern: str = "AC%05d", out: str = "id") -> DataFrame:
    """Gap-free formatted ids from 1 across the whole frame, in ``order_by`` order.

    ``format_string`` pads to at least the pattern's width and never truncates,
    so number 100000 gives ``AC100000``.
    """
    numbered = number_rows(df, [], order_by, out="_seq")
    return numbered.withColumn(out, F.format_string(pattern, F.col("_seq"))).drop("_seq")
