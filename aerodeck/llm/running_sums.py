"""Running sums within groups that stay parallel when one group holds most rows.

Rows of a group are dealt by a hash of their order columns to a fixed number
of buckets. A window runs inside each bucket, and bucket totals (a small
table) give what lies before the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def sum_before(df: DataFrame, group: str, order: list[str], weight: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows that precede a row in its group.

    The order is pseudorandom but repeatable: by bucket, then by ``order``. It
    depends on the rows alone, not on partitions. ``group`` and ``weight`` are
    never null; rows equal in ``order`` follow each other in any order.
    """
    rows = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    before = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_bucket").agg(F.sum(weight).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    return (
        rows.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
        .join(starts, [group, "_bucket"])
        .select(*df.columns, (F.col("_start") + F.col("_local")).cast("long").alias(out))
    )
