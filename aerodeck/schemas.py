"""Declared schemas of the eight relational tables and of the raw inputs.

Key columns and text widths follow the table definitions of the airport
operations database: ``KEYS`` lists each table's primary key, ``WIDTHS`` the
declared ``varchar``/``char`` sizes, ``NOT_NULL`` the required columns, and
``FOREIGN_KEYS`` the nine references between tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- the eight tables -------------------------------------------------------
AIRLINE = struct(("Airline_Name", S), ("Aircraft_Count", I))
AIRPLANE_MODEL = struct(("IATA_Code", S), ("Model_ID", S), ("seats_qty", I), ("crew_seats_qty", I))
AIRCRAFT = struct(("Aircraft_ID", S), ("Airline_Name", S), ("Model_ID", S), ("Manufactured_Date", D))
AIRPORT = struct(("Airport_Code", S), ("Airport_Name", S), ("Country", S), ("Runway_Count", I), ("Timezone", S))
FLIGHT = struct(
    ("Flight_ID", S), ("Flight_Status", S), ("Aircraft_ID", S), ("Destination_airport", S),
    ("Departure_airport", S), ("Departure_Time", TS), ("Arrival_Time", TS),
)
PEOPLE = struct(("First_Name", S), ("Last_Name", S), ("DOB", D), ("Citizenship", S), ("Passport_No", S))
STAFF = struct(("Passport_No", S), ("Citizenship", S), ("Staff_ID", L), ("Airline_Name", S))
TICKET = struct(("Passport_No", S), ("Citizenship", S), ("Seat_No", I), ("Flight_ID", S))

TABLES: dict[str, T.StructType] = {
    "Airline": AIRLINE,
    "Airplane_Model": AIRPLANE_MODEL,
    "Aircraft": AIRCRAFT,
    "Airport": AIRPORT,
    "Flight": FLIGHT,
    "People": PEOPLE,
    "Staff": STAFF,
    "Ticket": TICKET,
}

# Primary keys of the eight tables.
KEYS: dict[str, list[str]] = {
    "Airline": ["Airline_Name"],
    "Airplane_Model": ["Model_ID"],
    "Aircraft": ["Aircraft_ID"],
    "Airport": ["Airport_Code"],
    "Flight": ["Flight_ID"],
    "People": ["Passport_No", "Citizenship"],
    "Staff": ["Passport_No", "Citizenship"],
    "Ticket": ["Passport_No", "Citizenship", "Seat_No", "Flight_ID"],
}

# Declared text widths (varchar(n) / char(n)) per table and column.
WIDTHS: dict[str, dict[str, int]] = {
    "Airline": {"Airline_Name": 255},
    "Airplane_Model": {"IATA_Code": 3, "Model_ID": 255},
    "Aircraft": {"Aircraft_ID": 255, "Airline_Name": 255, "Model_ID": 255},
    "Airport": {"Airport_Code": 3, "Airport_Name": 255, "Country": 3, "Timezone": 3},
    "Flight": {"Flight_ID": 255, "Flight_Status": 10, "Aircraft_ID": 255,
               "Destination_airport": 3, "Departure_airport": 3},
    "People": {"First_Name": 255, "Last_Name": 255, "Citizenship": 3, "Passport_No": 255},
    "Staff": {"Passport_No": 255, "Citizenship": 3, "Airline_Name": 255},
    "Ticket": {"Passport_No": 255, "Citizenship": 3, "Flight_ID": 255},
}

# The nine foreign keys: name -> (child table, child columns, parent table, parent columns).
FOREIGN_KEYS: dict[str, tuple[str, list[str], str, list[str]]] = {
    "Aircraft_ibfk_1": ("Aircraft", ["Airline_Name"], "Airline", ["Airline_Name"]),
    "Aircraft_ibfk_2": ("Aircraft", ["Model_ID"], "Airplane_Model", ["Model_ID"]),
    "Flight_ibfk_1": ("Flight", ["Aircraft_ID"], "Aircraft", ["Aircraft_ID"]),
    "Flight_ibfk_2": ("Flight", ["Destination_airport"], "Airport", ["Airport_Code"]),
    "Flight_ibfk_3": ("Flight", ["Departure_airport"], "Airport", ["Airport_Code"]),
    "Staff_ibfk_1": ("Staff", ["Passport_No", "Citizenship"], "People", ["Passport_No", "Citizenship"]),
    "Staff_ibfk_2": ("Staff", ["Airline_Name"], "Airline", ["Airline_Name"]),
    "Ticket_ibfk_1": ("Ticket", ["Passport_No", "Citizenship"], "People", ["Passport_No", "Citizenship"]),
    "Ticket_ibfk_2": ("Ticket", ["Flight_ID"], "Flight", ["Flight_ID"]),
}

# ---- raw inputs ---------------------------------------------------------------
RAW: dict[str, T.StructType] = {
    "country_codes": struct(("iso3", S), ("country", S)),
    "airport_list": struct(("id", L), ("ident", S), ("type", S), ("name", S), ("iso_country", S), ("iata_code", S)),
    "runway_list": struct(("id", L), ("airport_ref", L), ("airport_ident", S), ("length_ft", I), ("surface", S), ("closed", I)),
    "airlines": AIRLINE,
    "airplane_models": struct(("iata_code", S), ("model", S), ("passenger_capacity", I), ("crew", I)),
    "aircraft": AIRCRAFT,
    "people": PEOPLE,
    "staff": STAFF,
    "batch_flights": struct(
        ("Flight_ID", S), ("Flight_Status", S), ("Aircraft_ID", S), ("Destination_Airport", S),
        ("Departure_Airport", S), ("Departure_Time", S), ("Arrival_Time", S),
    ),
    "flight_feed": struct(("msg_id", L), ("publish_time", TS), ("payload", S)),
    "airport_events": struct(("id", L), ("event", S), ("airport", S), ("ts", S)),
}

# Flight statuses a producer may send.
FLIGHT_STATUSES = ["Cancelled", "Delayed", "Boarding", "Landed", "En Route"]

# The hub airport every generated route starts or ends at.
HUB = "SYD"
