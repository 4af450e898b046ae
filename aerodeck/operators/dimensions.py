"""Dimension builds from the raw airport, runway and country lists.

All steps are one lazy plan: filter the airport list, count runways per
airport, attach the counts, conform to the Airport table. Spark picks the joins
by the size of the lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LARGE_AIRPORT = "large_airport"
NO_CODE = "0"
UNKNOWN_TIMEZONE = "TBD"


def clean_airport_codes(airports: DataFrame) -> DataFrame:
    """Large airports with a usable IATA code: type, name, iso_country, iata_code unchanged."""
    return airports.filter(
        (F.col("type") == LARGE_AIRPORT) & F.col("iata_code").isNotNull() & (F.col("iata_code") != NO_CODE)
    ).select("type", "name", "iso_country", "iata_code")


def count_runways(runways: DataFrame) -> DataFrame:
    """Runways per ``airport_ref`` as ``runway_count``; null references are dropped."""
    return (
        runways.filter(F.col("airport_ref").isNotNull())
        .groupBy("airport_ref")
        .agg(F.count("*").cast("int").alias("runway_count"))
    )


def resolve_airport_ids(codes: DataFrame, airports: DataFrame) -> DataFrame:
    """Each code row joined to every airport carrying that code: adds ``id``."""
    ids = airports.select("id", "iata_code").filter(F.col("iata_code").isNotNull())
    return codes.join(ids, "iata_code", "inner")


def attach_runway_counts(ids: DataFrame, counts: DataFrame) -> DataFrame:
    """(iata_code, runway_count); an airport without runways gets null, not 0."""
    joined = ids.join(counts, ids["id"] == counts["airport_ref"], "left")
    return joined.select("iata_code", "runway_count")


def runway_counts_by_code(codes: DataFrame, airports: DataFrame, runways: DataFrame) -> DataFrame:
    """Runway counts per filtered code and airport carrying it."""
    return attach_runway_counts(resolve_airport_ids(codes, airports), count_runways(runways))


def build_airport_dim(codes: DataFrame, runway_counts: DataFrame) -> DataFrame:
    """The Airport table: inner join on ``iata_code``; repeated codes multiply."""
    joined = codes.join(runway_counts, "iata_code", "inner")
    return joined.select(
        F.col("iata_code").alias("Airport_Code"),
        F.col("name").alias("Airport_Name"),
        F.col("iso_country").alias("Country"),
        F.col("runway_count").cast("int").alias("Runway_Count"),
        F.lit(UNKNOWN_TIMEZONE).alias("Timezone"),
    )


def clean_country_codes(countries: DataFrame) -> DataFrame:
    """Countries with a non-null ``iso3``; empty codes and repeats are kept."""
    return countries.filter(F.col("iso3").isNotNull()).select("iso3", "country")


def distinct_codes(df: DataFrame, column: str, exclude: tuple = ()) -> DataFrame:
    """Distinct non-null values of ``column``, without the values in ``exclude``."""
    out = df.select(column).filter(F.col(column).isNotNull())
    if exclude:
        out = out.filter(~F.col(column).isin(*exclude))
    return out.distinct()


def non_null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``non_null`` values and total ``rows``, from one aggregate."""
    columns = columns or df.columns
    aggs = [F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(columns)] + [F.count("*").alias("rows")]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{i}").alias("non_null")) for i, c in enumerate(columns)])
    return wide.select(F.explode(pairs).alias("p"), "rows").select("p.column_name", "p.non_null", "rows")
