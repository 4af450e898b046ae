"""Re-publishing the Flight and Ticket tables as one message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerodeck.config import run_dir
from aerodeck.operators.multiplex import multiplex
from aerodeck.plans.feed import feed
from aerodeck.sources.streams import publish_messages


def multiplex_feed(spark: SparkSession, root: str) -> DataFrame:
    """Flight and Ticket rows as (kind, JSON value) messages."""
    f = feed(spark, root)
    return multiplex(flight=f.flights, ticket=f.tickets)


def publish_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the multiplexed feed to a file sink, one UTF-8 message per line; read back."""
    out = run_dir(spark, "published_feed")
    publish_messages(multiplex_feed(spark, root).select("value"), out, batch_id=0)
    return spark.read.text(f"{out}/batch=*").select("value")
