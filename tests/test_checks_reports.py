"""Key checks and reports against brute-force Python over small made-up tables."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F
from aerodeck.operators import dimensions as dim
from aerodeck.operators import reports as R


def test_airport_build_keeps_null_runway_counts(spark):
    airports = spark.createDataFrame(
        [(1, "large_airport", "A", "KV", "SYD"), (2, "large_airport", "B", "NA", "DUP"), (3, "large_airport", "C", "", "DUP"),
         (4, "small_airport", "D", "KV", "SML"), (5, "large_airport", "E", None, "0"), (6, "large_airport", "F", "X", None)],
        "id long, type string, name string, iso_country string, iata_code string",
    )
    runways = spark.createDataFrame([(1,), (1,), (2,), (None,), (99,)], "airport_ref long")
    codes = dim.clean_airport_codes(airports)
    counts = dim.runway_counts_by_code(codes, airports, runways)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [("SYD", 2), ("DUP", 1), ("DUP", None), ("DUP", 1), ("DUP", None)], key=str)
    table = dim.build_airport_dim(codes, counts)
    assert table.count() == 1 + 2 * 4
    assert {r.Country for r in table.collect()} == {"KV", "NA", ""}


def test_flight_rules(spark):
    t = dt.datetime
    now = t(2026, 3, 2, 10, 0)
    rows = [
        ("B", "Boarding", "KEF", "SYD", t(2026, 3, 2, 10, 30), t(2026, 3, 2, 22, 30)),
        ("B2", "Boarding", "KEF", "SYD", t(2026, 3, 2, 10, 31), t(2026, 3, 2, 12, 0)),
        ("L", "Landed", "KEF", "SYD", t(2026, 3, 1, 22, 0), now),
        ("E", "En Route", "SYD", "KEF", t(2026, 3, 2, 9, 0), t(2026, 3, 2, 10, 1)),
        ("E2", "En Route", "KEF", "SYD", t(2026, 3, 2, 9, 0), t(2026, 3, 2, 10, 1)),
        ("D", "Delayed", "SYD", "KEF", t(2026, 3, 2, 11, 0), t(2026, 3, 2, 12, 0)),
        ("C", "Cancelled", "KEF", "SYD", None, t(2026, 3, 2, 12, 0)),
        ("U", "landed", "KEF", "SYD", t(2026, 3, 1, 22, 0), now),
    ]
    df = spark.createDataFrame(rows, "Flight_ID string, Flight_Status string, Destination_airport string, "
                               "Departure_airport string, Departure_Time timestamp_ntz, Arrival_Time timestamp_ntz")
    df = df.withColumn("now", F.lit(now))
    got = {r.Flight_ID: (r.direction, r.status_known, r.route_ok, r.times_ok) for r in R.check_flight_rules(df).collect()}
    assert got == {
        "B": ("outbound", True, True, True), "B2": ("outbound", True, True, False),
        "L": ("outbound", True, True, True), "E": ("inbound", True, True, True),
        "E2": ("outbound", True, False, True), "D": ("inbound", True, True, True),
        "C": ("outbound", True, False, False), "U": ("outbound", False, False, False),
    }


def test_every_broken_rule_of_a_status_is_named(spark):
    now, minute = dt.datetime(2026, 3, 2, 12), lambda m: dt.datetime(2026, 3, 2, 12) + dt.timedelta(minutes=m)
    flights = [
        ("kept", "Boarding", "SYD", "MEL", minute(1), minute(61)), ("late", "Boarding", "SYD", "MEL", minute(31), minute(90)),
        ("inbound", "Boarding", "MEL", "SYD", minute(30), minute(90)), ("odd", "boarding", None, None, None, None), ("none", None, "SYD", "MEL", None, None),
        ("landed", "Landed", "SYD", "MEL", minute(-60), minute(1)), ("on the way", "En Route", "MEL", "SYD", minute(-59), None),
        ("no departure", "Delayed", "SYD", None, None, minute(200)), ("cancelled", "Cancelled", "SYD", "SYD", minute(5), minute(5 + 12 * 60)),
    ]
    frame = spark.createDataFrame(
        [(*f, now) for f in flights],
        "Flight_ID string, Flight_Status string, Departure_airport string, Destination_airport string, Departure_Time timestamp_ntz, Arrival_Time timestamp_ntz, now timestamp_ntz")
    broken = {(r.Flight_ID, r.rule) for r in R.flight_rule_violations(frame).collect()}
    assert broken == {
        ("late", "departure"), ("late", "arrival"), ("inbound", "route"), ("odd", "status"), ("none", "status"), ("landed", "arrival"),
        ("on the way", "departure"), ("on the way", "arrival"), ("no departure", "departure"), ("no departure", "arrival"), ("cancelled", "route"),
    }
    flagged = R.check_flight_rules(frame).where("NOT (status_known AND route_ok AND times_ok)").collect()
    assert {r.Flight_ID for r in flagged} == {f for f, _ in broken}


def test_report_has_every_flight_once(spark):
    frame = spark.createDataFrame
    flights = frame(
        [("F1", "Landed", "AC1", "SYD", "MEL"), ("F2", None, "AC2", "TWO", None), ("F3", "Delayed", None, "XXX", "MEL")],
        "Flight_ID string, Flight_Status string, Aircraft_ID string, Departure_airport string, Destination_airport string",
    ).selectExpr("*", "CAST(NULL AS timestamp_ntz) AS Departure_Time", "CAST(NULL AS timestamp_ntz) AS Arrival_Time")
    airports = frame([("SYD", "Sydney", None), ("SYD", "Sydney", None), ("MEL", "Melbourne ", "AU"), ("TWO", "A", "AU"), ("TWO", "A", None)], "Airport_Code string, Airport_Name string, Country string")
    report = R.flight_report(
        flights, frame([("F1",), ("F1",), ("F9",)], "Flight_ID string"), frame([("AC1", "Line", "M1"), ("AC2", None, "M9")], "Aircraft_ID string, Airline_Name string, Model_ID string"),
        frame([("M1", 200)], "Model_ID string, seats_qty int"), airports)
    got = {(r.Flight_ID, r.Airline_Name, r.Model_ID, r.seats_qty, r.Departure_Name, r.Departure_Country, r.Destination_Name, r.tickets) for r in report.collect()}
    assert got == {("F1", "Line", "M1", 200, "Sydney", None, "Melbourne ", 2), ("F2", None, "M9", None, None, None, None, 0), ("F3", None, None, None, None, None, "Melbourne ", 0)}
