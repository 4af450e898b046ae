"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodeck.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node that isn't the smallest itself.

    ``links`` has two columns of integers, in any direction, repeats allowed.
    Each round links the larger neighbours of a node, then the smaller ones, to
    the smallest; the number of links never grows, and after a few rounds each
    component is a star. Rounds are written to shared storage.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    pairs, before = stage(pairs.distinct(), "components"), None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = pairs.union(pairs.select("component", "node"))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        large = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        pairs = stage(small.union(least).distinct(), "components")
    return pairs
