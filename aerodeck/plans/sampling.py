"""Numbering, sampling and generation jobs over people, flights and airlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.operators import sampling as SM
from aerodeck.operators.numbering import number_rows
from aerodeck.plans import entities as E
from aerodeck.plans import reports as RP
from aerodeck.plans.feed import feed
from aerodeck.sources.tables import read_input
from aerodeck.sources.warehouse import stage
from aerodeck.plans.entities import PEOPLE_TABLE_SQL
from aerodeck.plans.feed import INGEST_FEED_TICKETS_SQL

DEFAULT_SEED = 42
PEOPLE_KEY = ["Passport_No", "Citizenship"]


def number_seats(spark: SparkSession, root: str) -> DataFrame:
    """Seats 1..n per flight for its distinct bookings, ordered by passport then citizenship."""
    bookings = feed(spark, root).tickets.select("Flight_ID", "Passport_No", "Citizenship").distinct()
    seated = number_rows(stage(spark, bookings, "bookings"), ["Flight_ID"], PEOPLE_KEY, out="seat")
    return seated.select("Flight_ID", "Passport_No", "Citizenship", F.col("seat").cast("int").alias("seat"))


def sample_passengers(spark: SparkSession, root: str, n: int = 1000, seed=DEFAULT_SEED) -> DataFrame:
    """``n`` distinct People rows drawn uniformly without replacement."""
    return SM.sample_n(E.people(spark, root), n, PEOPLE_KEY, seed)


def fill_flights_with_passengers(spark: SparkSession, root: str, seed=DEFAULT_SEED) -> DataFrame:
    """Every flight filled with as many distinct people as its aircraft has seats."""
    flights = feed(spark, root).flights.select("Flight_ID", "Aircraft_ID")
    cap = RP.aircraft_capacity(spark, root).select("Aircraft_ID", "seats_qty")
    with_cap = flights.join(cap, "Aircraft_ID", "inner").filter(F.col("seats_qty").isNotNull())
    return SM.fill_flights(with_cap, "seats_qty", E.people(spark, root), PEOPLE_KEY, seed).select(
        "Flight_ID", "Seat_No", "Passport_No", "Citizenship"
    )


def assign_flight_status(spark: SparkSession, root: str, seed=DEFAULT_SEED) -> DataFrame:
    """A status per flight drawn by the producer's weights."""
    flights = feed(spark, root).flights.select("Flight_ID")
    return SM.weighted_assign(flights, "Flight_ID", SM.STATUS_WEIGHTS, seed, out="status")


def preview_people(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first rows of People by passport, then citizenship."""
    return SM.preview(E.people(spark, root), n, PEOPLE_KEY)


def generate_fleet_aircraft(spark: SparkSession, root: str, seed=DEFAULT_SEED) -> DataFrame:
    """Aircraft rows expanded from the airlines' fleet sizes; written as a file and read back."""
    from aerodeck.config import run_dir

    models = read_input(spark, root, "airplane_models").select(F.col("model").alias("Model_ID"))
    fleet = SM.generate_fleet(read_input(spark, root, "airlines"), models, seed)
    out = f"{run_dir(spark, 'generated_aircraft')}/aircraft.parquet"
    fleet.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---- reference SQL (DuckDB, over the raw input tables registered by name) ---------

NUMBER_SEATS_SQL = f"""
SELECT Flight_ID, Passport_No, Citizenship,
       CAST(row_number() OVER (PARTITION BY Flight_ID ORDER BY Passport_No, Citizenship) AS INTEGER) AS seat
FROM (SELECT DISTINCT Flight_ID, Passport_No, Citizenship FROM ({INGEST_FEED_TICKETS_SQL}) t) b
"""
PREVIEW_PEOPLE_SQL = f"SELECT * FROM ({PEOPLE_TABLE_SQL}) p ORDER BY Passport_No, Citizenship LIMIT 20"
