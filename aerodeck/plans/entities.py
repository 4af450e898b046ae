"""Dimension builds and table loads from the raw entity lists.

Each public job takes ``(spark, root)``. Jobs whose purpose includes a
written output (a CSV file, a table, a quarantine) write it below a fresh
folder in the session's shared checkpoint folder and return what was
written, read back. Pure helpers (``airport_table`` and friends) return
lazy plans for reuse by other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck import schemas
from aerodeck.config import run_dir
from aerodeck.operators import dimensions as dim
from aerodeck.operators.loading import keyed_load, typed
from aerodeck.sources import warehouse
from aerodeck.sources.csv import csv_scan, csv_sink
from aerodeck.sources.tables import read_input
from aerodeck.functions.times import parse_flight_time

CODES_SCHEMA = "type string, name string, iso_country string, iata_code string"
COUNTS_SCHEMA = "iata_code string, runway_count int"
COUNTRIES_SCHEMA = "iso3 string, country string"


# ---- lazy building blocks ---------------------------------------------------
def airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Large airports with a usable IATA code, as a lazy plan."""
    return dim.clean_airport_codes(read_input(spark, root, "airport_list"))


def runway_counts(spark: SparkSession, root: str) -> DataFrame:
    """(iata_code, runway_count) for every filtered code and airport carrying it, as a lazy plan."""
    airports = read_input(spark, root, "airport_list")
    return dim.runway_counts_by_code(
        dim.clean_airport_codes(airports), airports, read_input(spark, root, "runway_list")
    )


def airport_table(spark: SparkSession, root: str) -> DataFrame:
    """The Airport table as one lazy plan over the raw airport and runway lists."""
    return dim.build_airport_dim(airport_codes(spark, root), runway_counts(spark, root))


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Countries with a 3-letter code, as a lazy plan."""
    return dim.clean_country_codes(read_input(spark, root, "country_codes"))


def airline_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) Airline rows from the airline file."""
    raw = read_input(spark, root, "airlines")
    return keyed_load(typed(raw, schemas.AIRLINE), schemas.KEYS["Airline"])


def airplane_model_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) Airplane_Model rows, columns mapped by position."""
    raw = read_input(spark, root, "airplane_models")
    return keyed_load(typed(raw, schemas.AIRPLANE_MODEL, positional=True), schemas.KEYS["Airplane_Model"])


def aircraft_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) Aircraft rows from the aircraft file."""
    raw = read_input(spark, root, "aircraft")
    return keyed_load(typed(raw, schemas.AIRCRAFT), schemas.KEYS["Aircraft"])


def people_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) People rows keyed by passport and citizenship."""
    raw = read_input(spark, root, "people")
    return keyed_load(typed(raw, schemas.PEOPLE), schemas.KEYS["People"])


def staff_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantined) Staff rows keyed by passport and citizenship."""
    raw = read_input(spark, root, "staff")
    return keyed_load(typed(raw, schemas.STAFF), schemas.KEYS["Staff"])


def batch_flight_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Batch flight file in table spelling; identical text lines collapse before parsing."""
    raw = read_input(spark, root, "batch_flights").withColumnsRenamed(
        {"Destination_Airport": "Destination_airport", "Departure_Airport": "Departure_airport"}
    )
    loaded, quarantined = keyed_load(raw, schemas.KEYS["Flight"])
    parsed = loaded.withColumns(
        {"Departure_Time": parse_flight_time(F.col("Departure_Time")), "Arrival_Time": parse_flight_time(F.col("Arrival_Time"))}
    )
    return parsed, quarantined


def airlines(spark, root):
    """The loaded Airline table, as a lazy plan."""
    return airline_rows(spark, root)[0]


def airplane_models(spark, root):
    """The loaded Airplane_Model table, as a lazy plan."""
    return airplane_model_rows(spark, root)[0]


def aircraft(spark, root):
    """The loaded Aircraft table, as a lazy plan."""
    return aircraft_rows(spark, root)[0]


def people(spark, root):
    """The loaded People table, as a lazy plan."""
    return people_rows(spark, root)[0]


def staff(spark, root):
    """The loaded Staff table, as a lazy plan."""
    return staff_rows(spark, root)[0]


# ---- jobs with written outputs ------------------------------------------------
def _csv_job(spark: SparkSession, name: str, df: DataFrame, schema: str) -> DataFrame:
    out = f"{run_dir(spark, name)}/{name}.csv"
    csv_sink(df, out, mode="overwrite")
    return csv_scan(spark, out, schema=_schema(spark, schema))


def _schema(spark: SparkSession, ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


def clean_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Filtered airport-code file: written as one CSV and read back."""
    return _csv_job(spark, "filtered_airport_codes", airport_codes(spark, root), CODES_SCHEMA)


def count_airport_runways(spark: SparkSession, root: str) -> DataFrame:
    """Runway-count file: written as one CSV and read back."""
    return _csv_job(spark, "airport_runways_count", runway_counts(spark, root), COUNTS_SCHEMA)


def clean_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Filtered country list: written as one CSV and read back."""
    return _csv_job(spark, "filtered_country_codes", country_codes(spark, root), COUNTRIES_SCHEMA)


def build_airport_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the Airport table and its report of repeated codes; return the table."""
    location = run_dir(spark, "airport")
    table = airport_table(spark, root)
    warehouse.append(table, location, "Airport", schemas.AIRPORT)
    stored = warehouse.read_table(spark, location, "Airport", schemas.AIRPORT)
    repeated = stored.groupBy("Airport_Code").count().filter("count > 1")
    warehouse.append(repeated, location, "Airport_repeated_codes")
    return stored


def csv_round_trip_airports(spark: SparkSession, root: str) -> DataFrame:
    """The Airport table written as CSV with a header and read back with its schema."""
    out = f"{run_dir(spark, 'airport_csv')}/Airport.csv"
    csv_sink(airport_table(spark, root), out, mode="overwrite")
    return csv_scan(spark, out, schema=schemas.AIRPORT)


def _load_job(spark: SparkSession, table: str, rows: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Append loaded rows to ``table`` (created if missing) and quarantine the rest."""
    location = run_dir(spark, f"load_{table.lower()}")
    schema = schemas.TABLES[table]
    loaded, quarantined = rows
    warehouse.create_table(spark, location, table, schema, register=False)
    warehouse.append(loaded, location, table, schema)
    warehouse.append(quarantined, location, f"{table}_quarantine")
    return warehouse.read_table(spark, location, table, schema)


def load_airline_table(spark, root):
    """Load the airline file into the Airline table; conflicting names are quarantined."""
    return _load_job(spark, "Airline", airline_rows(spark, root))


def load_airplane_model_table(spark, root):
    """Load the model file into Airplane_Model by column position; conflicting models are quarantined."""
    return _load_job(spark, "Airplane_Model", airplane_model_rows(spark, root))


def load_aircraft_table(spark, root):
    """Load the aircraft file into the Aircraft table; conflicting ids are quarantined."""
    return _load_job(spark, "Aircraft", aircraft_rows(spark, root))


def load_people_table(spark, root):
    """Load the people file into People; conflicting or null keys are quarantined."""
    return _load_job(spark, "People", people_rows(spark, root))


def load_staff_table(spark, root):
    """Load the staff file into Staff; conflicting or null keys are quarantined."""
    return _load_job(spark, "Staff", staff_rows(spark, root))


def load_batch_flights(spark, root):
    """Load the batch flight file into Flight, parsing its text times; conflicting ids are quarantined."""
    return _load_job(spark, "Flight", batch_flight_rows(spark, root))


# ---- simple reports over the dimension lists ------------------------------------
def distinct_destination_codes(spark, root):
    """Airport codes a hub flight may fly to or from, without the hub."""
    return dim.distinct_codes(airport_table(spark, root), "Airport_Code", exclude=(schemas.HUB,))


def distinct_citizenships(spark, root):
    """Citizenship codes people may hold, from the cleaned country list."""
    return dim.distinct_codes(country_codes(spark, root), "iso3")


def non_null_counts_airports(spark, root):
    """Non-null values per column of the Airport table."""
    return dim.non_null_counts(airport_table(spark, root), [f.name for f in schemas.AIRPORT.fields])


def non_null_counts_people(spark, root):
    """Non-null values per column of the people file, repeats included."""
    return dim.non_null_counts(read_input(spark, root, "people"), [f.name for f in schemas.PEOPLE.fields])


# ---- reference SQL (DuckDB, over the raw input tables registered by name) ---------
CLEAN_AIRPORT_CODES_SQL = """
SELECT type, name, iso_country, iata_code FROM airport_list
WHERE type = 'large_airport' AND iata_code IS NOT NULL AND iata_code <> '0'
"""

RUNWAY_COUNTS_SQL = f"""
WITH c AS ({CLEAN_AIRPORT_CODES_SQL}),
n AS (SELECT airport_ref, count(*) AS runway_count FROM runway_list WHERE airport_ref IS NOT NULL GROUP BY airport_ref)
SELECT c.iata_code, CAST(n.runway_count AS INTEGER) AS runway_count
FROM c JOIN airport_list a ON a.iata_code = c.iata_code LEFT JOIN n ON n.airport_ref = a.id
"""

AIRPORT_TABLE_SQL = f"""
WITH c AS ({CLEAN_AIRPORT_CODES_SQL}), r AS ({RUNWAY_COUNTS_SQL})
SELECT c.iata_code AS Airport_Code, c.name AS Airport_Name, c.iso_country AS Country,
       r.runway_count AS Runway_Count, 'TBD' AS Timezone
FROM c JOIN r ON c.iata_code = r.iata_code
"""

CLEAN_COUNTRY_CODES_SQL = "SELECT iso3, country FROM country_codes WHERE iso3 IS NOT NULL"


def keyed_load_sql(source: str, key: list[str]) -> str:
    """Distinct rows of ``source`` whose key is non-null and held by one distinct row."""
    k = ", ".join(key)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return f"""
WITH d AS (SELECT DISTINCT * FROM ({source}) s WHERE {nn}),
k AS (SELECT {k} FROM d GROUP BY {k} HAVING count(*) = 1)
SELECT d.* FROM d SEMI JOIN k USING ({k})
"""


AIRLINE_TABLE_SQL = keyed_load_sql("SELECT Airline_Name, CAST(Aircraft_Count AS INTEGER) AS Aircraft_Count FROM airlines", ["Airline_Name"])
AIRPLANE_MODEL_TABLE_SQL = keyed_load_sql(
    "SELECT iata_code AS IATA_Code, model AS Model_ID, CAST(passenger_capacity AS INTEGER) AS seats_qty, "
    "CAST(crew AS INTEGER) AS crew_seats_qty FROM airplane_models", ["Model_ID"])
AIRCRAFT_TABLE_SQL = keyed_load_sql("SELECT Aircraft_ID, Airline_Name, Model_ID, Manufactured_Date FROM aircraft", ["Aircraft_ID"])
PEOPLE_TABLE_SQL = keyed_load_sql("SELECT First_Name, Last_Name, DOB, Citizenship, Passport_No FROM people", ["Passport_No", "Citizenship"])
STAFF_TABLE_SQL = keyed_load_sql("SELECT Passport_No, Citizenship, CAST(Staff_ID AS BIGINT) AS Staff_ID, Airline_Name FROM staff",
                                 ["Passport_No", "Citizenship"])


def flight_time_sql(col: str) -> str:
    """DuckDB form of the accepted flight time texts."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?|T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})') "
        f"THEN try_strptime(replace({col}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END"
    )


BATCH_FLIGHTS_TABLE_SQL = f"""
WITH l AS ({keyed_load_sql(
    "SELECT Flight_ID, Flight_Status, Aircraft_ID, Destination_Airport AS Destination_airport, "
    "Departure_Airport AS Departure_airport, Departure_Time, Arrival_Time FROM batch_flights", ["Flight_ID"])})
SELECT Flight_ID, Flight_Status, Aircraft_ID, Destination_airport, Departure_airport,
       {flight_time_sql('Departure_Time')} AS Departure_Time, {flight_time_sql('Arrival_Time')} AS Arrival_Time
FROM l
"""

DISTINCT_DESTINATION_CODES_SQL = f"SELECT DISTINCT Airport_Code FROM ({AIRPORT_TABLE_SQL}) a WHERE Airport_Code IS NOT NULL AND Airport_Code <> 'SYD'"
DISTINCT_CITIZENSHIPS_SQL = f"SELECT DISTINCT iso3 FROM ({CLEAN_COUNTRY_CODES_SQL}) c WHERE iso3 IS NOT NULL"


def non_null_counts_sql(source: str, columns: list[str]) -> str:
    """DuckDB form of per-column non-null counts over ``source``."""
    parts = [f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) AS rows FROM ({source}) s" for c in columns]
    return "\nUNION ALL\n".join(parts)


NON_NULL_COUNTS_AIRPORTS_SQL = non_null_counts_sql(AIRPORT_TABLE_SQL, ["Airport_Code", "Airport_Name", "Country", "Runway_Count", "Timezone"])
NON_NULL_COUNTS_PEOPLE_SQL = non_null_counts_sql("SELECT * FROM people", ["First_Name", "Last_Name", "DOB", "Citizenship", "Passport_No"])
