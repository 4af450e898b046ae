"""Lookups and reports over the ingested Flight and Ticket tables and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.config import run_dir
from aerodeck.operators import bookings as B
from aerodeck.operators import lookups as LK
from aerodeck.operators import reports as R
from aerodeck.operators.feed import first_flight_per_id, flight_candidates, flight_messages, latest_flight_state
from aerodeck.operators.history import status_periods
from aerodeck.plans import entities as E
from aerodeck.plans.feed import feed
from aerodeck.plans.entities import (
    AIRCRAFT_TABLE_SQL, AIRPLANE_MODEL_TABLE_SQL, AIRPORT_TABLE_SQL, CLEAN_COUNTRY_CODES_SQL, PEOPLE_TABLE_SQL,
)
from aerodeck.plans.feed import DECODE_FLIGHT_MESSAGES_SQL, FLIGHT_CURRENT_STATUS_SQL, INGEST_FEED_FLIGHTS_SQL, INGEST_FEED_TICKETS_SQL
from aerodeck.sources.warehouse import stage


def aircraft_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft rows for every aircraft id the flights refer to."""
    ids = feed(spark, root).flights.filter(F.col("Aircraft_ID").isNotNull()).select("Aircraft_ID")
    return LK.aircraft_lookup(E.aircraft(spark, root), ids)


def flight_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Passport, citizenship and seat of every ticket on every known flight."""
    f = feed(spark, root)
    return LK.flight_manifest(f.tickets, f.flights.select("Flight_ID"))


def passenger_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Name, birth date and citizenship for every passport holding a ticket."""
    return LK.passenger_lookup(E.people(spark, root), feed(spark, root).tickets.select("Passport_No"))


def aircraft_capacity(spark, root):
    """Every aircraft with its model's seat and crew capacity."""
    return R.aircraft_capacity(E.aircraft(spark, root), E.airplane_models(spark, root))


def passenger_flight_rows(spark, root):
    """One wide row per ticket whose flight exists."""
    f = feed(spark, root)
    return R.passenger_flight_rows(f.tickets, f.flights)


def passengers_per_flight(spark, root):
    """Tickets, passengers, capacity and load factor per flight."""
    f = feed(spark, root)
    return R.passengers_per_flight(f.flights, f.tickets, aircraft_capacity(spark, root))


def flights_without_tickets(spark, root):
    """Flights no ticket has landed for."""
    f = feed(spark, root)
    return R.flights_without_tickets(f.flights, f.tickets)


def airline_passenger_totals(spark, root):
    """Flights, tickets and distinct passengers per airline."""
    f = feed(spark, root)
    return R.airline_passenger_totals(f.flights, f.tickets, E.aircraft(spark, root))


def airport_daily_traffic(spark, root):
    """Departures and arrivals per airport and day."""
    return R.airport_daily_traffic(feed(spark, root).flights)


def route_flight_counts(spark, root):
    """Flights per route and status."""
    return R.route_flight_counts(feed(spark, root).flights)


def passenger_itineraries(spark, root):
    """Flights, tickets and travel span per passenger."""
    return R.passenger_itineraries(passenger_flight_rows(spark, root))


def frequent_flyers(spark, root, n: int = 100):
    """The passengers with the most flights, ranked."""
    return R.top_passengers(passenger_itineraries(spark, root), n)


def passengers_by_citizenship(spark, root):
    """Tickets and distinct passengers per citizenship, with the country name."""
    return R.passengers_by_citizenship(feed(spark, root).tickets, E.country_codes(spark, root))


def aircraft_utilization(spark, root):
    """Flights, minutes in the air and airline per aircraft."""
    return R.aircraft_utilization(feed(spark, root).flights, E.aircraft(spark, root))


def fleet_by_airline_model(spark, root):
    """Aircraft count, seats and age range per airline and model."""
    return R.fleet_by_airline_model(E.aircraft(spark, root), aircraft_capacity(spark, root))


def staff_by_airline(spark, root):
    """Staff rows, staff people and known people per airline."""
    from aerodeck.sources.tables import read_input

    return R.staff_by_airline(read_input(spark, root, "staff"), E.people(spark, root))


def approx_distinct_passengers_by_day(spark, root):
    """Estimated distinct passengers departing per day."""
    return R.approx_passengers_by_day(passenger_flight_rows(spark, root))


def _judged_flights(spark, root):
    """Every flight with ``now``, its first message's publish time truncated to the minute."""
    winners = first_flight_per_id(flight_messages(feed(spark, root).delivered), provenance=True)
    return winners.withColumn("now", F.date_trunc("minute", "publish_time"))


def check_flight_rules(spark, root):
    """Direction, duration and status-rule flags for every flight."""
    return R.check_flight_rules(_judged_flights(spark, root))


def flight_rule_violations(spark, root):
    """Flights that break the rules of their status, with each rule broken."""
    return R.flight_rule_violations(_judged_flights(spark, root))


def flight_duration_quantiles(spark, root):
    """Approximate median and 90th percentile of flight duration per route."""
    return R.duration_quantiles(feed(spark, root).flights)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a report as a table below the shared folder and read it back."""
    path = f"{run_dir(df.sparkSession, 'reports')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flown_bookings(spark, root):
    """Every passenger's booked flights that are flown, with the flight's latest route and times."""
    f = feed(spark, root)
    # Redelivered messages change nothing but the number of updates, which bookings don't use.
    flights = latest_flight_state(flight_messages(f.delivered)).drop("updates", "first_seen", "last_update")
    return B.flown_bookings(flights, f.tickets)


def hub_transfer_flows(spark, root):
    """Between which airports passengers travel by changing planes at the hub."""
    return B.hub_transfers(flown_bookings(spark, root))


def flight_report_table(spark, root):
    """The flat reporting table of all flights in their latest state, as a written table."""
    f = feed(spark, root)
    flights = latest_flight_state(flight_messages(f.delivered))
    report = R.flight_report(flights, f.tickets, E.aircraft(spark, root), E.airplane_models(spark, root), E.airport_table(spark, root))
    return _written(report, "flight_report")


def overlapping_bookings(spark, root):
    """Bookings of flights that are in the air together, so that a passenger can't take both."""
    bookings = flown_bookings(spark, root).select(*B.PASSENGER, "Flight_ID", "Departure_Time", "Arrival_Time")
    return B.overlapping_bookings(stage(spark, bookings, "flown_bookings"))


def flight_status_history(spark, root):
    """Each period in which a flight had one status, as a written table."""
    return _written(status_periods(flight_candidates(feed(spark, root).flight_messages)), "flight_status_history")


# ---- reference SQL (DuckDB, over the raw input tables registered by name) ---------

_F = f"({INGEST_FEED_FLIGHTS_SQL})"
_T = f"({INGEST_FEED_TICKETS_SQL})"

AIRCRAFT_LOOKUP_SQL = f"""
SELECT * FROM ({AIRCRAFT_TABLE_SQL}) a WHERE Aircraft_ID IN (SELECT Aircraft_ID FROM {_F} f WHERE Aircraft_ID IS NOT NULL)
"""
FLIGHT_MANIFEST_SQL = f"""
SELECT Flight_ID, Passport_No, Citizenship, Seat_No FROM {_T} t WHERE Flight_ID IN (SELECT Flight_ID FROM {_F} f)
"""
PASSENGER_LOOKUP_SQL = f"""
SELECT Passport_No, arg_min(First_Name, Citizenship) AS First_Name, arg_min(Last_Name, Citizenship) AS Last_Name,
       arg_min(DOB, Citizenship) AS DOB, min(Citizenship) AS Citizenship
FROM ({PEOPLE_TABLE_SQL}) p WHERE Passport_No IN (SELECT Passport_No FROM {_T} t) GROUP BY Passport_No
"""
AIRCRAFT_CAPACITY_SQL = f"""
SELECT a.Aircraft_ID, a.Model_ID, m.seats_qty, m.crew_seats_qty
FROM ({AIRCRAFT_TABLE_SQL}) a LEFT JOIN ({AIRPLANE_MODEL_TABLE_SQL}) m ON a.Model_ID = m.Model_ID
"""
PASSENGER_FLIGHT_ROWS_SQL = f"""
SELECT f.Flight_ID, f.Flight_Status, f.Aircraft_ID, f.Destination_airport, f.Departure_airport, f.Departure_Time,
       f.Arrival_Time, t.Passport_No, t.Citizenship, t.Seat_No
FROM {_T} t JOIN {_F} f ON t.Flight_ID = f.Flight_ID
"""
PASSENGERS_PER_FLIGHT_SQL = f"""
WITH t AS (SELECT Flight_ID, count(*) AS tickets, count(DISTINCT (Passport_No, Citizenship)) AS passengers FROM {_T} x GROUP BY Flight_ID),
c AS ({AIRCRAFT_CAPACITY_SQL})
SELECT f.Flight_ID, coalesce(t.tickets, 0) AS tickets, coalesce(t.passengers, 0) AS passengers, c.seats_qty AS capacity,
       CASE WHEN c.seats_qty <> 0 THEN coalesce(t.tickets, 0) / c.seats_qty END::DOUBLE AS load_factor
FROM {_F} f LEFT JOIN t ON f.Flight_ID = t.Flight_ID LEFT JOIN c ON f.Aircraft_ID = c.Aircraft_ID
"""
FLIGHTS_WITHOUT_TICKETS_SQL = f"""
SELECT Flight_ID, Flight_Status FROM {_F} f WHERE Flight_ID NOT IN (SELECT Flight_ID FROM {_T} t)
"""
AIRLINE_PASSENGER_TOTALS_SQL = f"""
WITH fl AS (SELECT f.Flight_ID, a.Airline_Name FROM {_F} f LEFT JOIN ({AIRCRAFT_TABLE_SQL}) a ON f.Aircraft_ID = a.Aircraft_ID),
tk AS (SELECT fl.Airline_Name, t.Passport_No, t.Citizenship FROM {_T} t JOIN fl ON t.Flight_ID = fl.Flight_ID)
SELECT g.Airline_Name, g.flights, coalesce(p.tickets, 0) AS tickets, coalesce(p.passengers, 0) AS passengers
FROM (SELECT Airline_Name, count(*) AS flights FROM fl GROUP BY Airline_Name) g
LEFT JOIN (SELECT Airline_Name, count(*) AS tickets, count(DISTINCT (Passport_No, Citizenship)) AS passengers
           FROM tk GROUP BY Airline_Name) p ON g.Airline_Name IS NOT DISTINCT FROM p.Airline_Name
"""
AIRPORT_DAILY_TRAFFIC_SQL = f"""
SELECT airport, day, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals FROM (
  SELECT Departure_airport AS airport, CAST(Departure_Time AS DATE) AS day, 1 AS d, 0 AS a FROM {_F} f
  UNION ALL
  SELECT Destination_airport, CAST(Arrival_Time AS DATE), 0, 1 FROM {_F} f
) u WHERE airport IS NOT NULL AND day IS NOT NULL GROUP BY airport, day
"""
ROUTE_FLIGHT_COUNTS_SQL = f"""
SELECT Departure_airport, Destination_airport, Flight_Status, count(*) AS flights FROM {_F} f GROUP BY ALL
"""
PASSENGER_ITINERARIES_SQL = f"""
SELECT Passport_No, Citizenship, count(DISTINCT Flight_ID) AS flights, count(*) AS tickets,
       min(Departure_Time) AS first_departure, max(Arrival_Time) AS last_arrival
FROM ({PASSENGER_FLIGHT_ROWS_SQL}) r GROUP BY Passport_No, Citizenship
"""
FREQUENT_FLYERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flights DESC, Passport_No, Citizenship) AS INTEGER) AS rank, Passport_No, Citizenship, flights
FROM ({PASSENGER_ITINERARIES_SQL}) i ORDER BY flights DESC, Passport_No, Citizenship LIMIT 100
"""
PASSENGERS_BY_CITIZENSHIP_SQL = f"""
SELECT t.Citizenship, c.country, t.tickets, t.passengers
FROM (SELECT Citizenship, count(*) AS tickets, count(DISTINCT Passport_No) AS passengers FROM {_T} x GROUP BY Citizenship) t
LEFT JOIN (SELECT iso3, min(country) AS country FROM ({CLEAN_COUNTRY_CODES_SQL}) k GROUP BY iso3) c ON t.Citizenship = c.iso3
"""
AIRCRAFT_UTILIZATION_SQL = f"""
SELECT f.Aircraft_ID, a.Airline_Name, count(*) AS flights,
       coalesce(sum(date_diff('minute', Departure_Time, Arrival_Time)) FILTER (WHERE Arrival_Time >= Departure_Time), 0)::BIGINT AS flown_minutes,
       min(Departure_Time) AS first_departure
FROM {_F} f LEFT JOIN ({AIRCRAFT_TABLE_SQL}) a ON f.Aircraft_ID = a.Aircraft_ID
WHERE f.Aircraft_ID IS NOT NULL GROUP BY f.Aircraft_ID, a.Airline_Name
"""
FLEET_BY_AIRLINE_MODEL_SQL = f"""
SELECT a.Airline_Name, a.Model_ID, count(*) AS aircraft, sum(c.seats_qty)::BIGINT AS seats,
       min(a.Manufactured_Date) AS oldest, max(a.Manufactured_Date) AS newest
FROM ({AIRCRAFT_TABLE_SQL}) a JOIN ({AIRCRAFT_CAPACITY_SQL}) c ON a.Aircraft_ID = c.Aircraft_ID
GROUP BY a.Airline_Name, a.Model_ID
"""
STAFF_BY_AIRLINE_SQL = f"""
SELECT s.Airline_Name, count(*) AS staff_rows,
       count(DISTINCT (s.Passport_No, s.Citizenship)) FILTER (WHERE s.Passport_No IS NOT NULL AND s.Citizenship IS NOT NULL) AS staff_people,
       count(DISTINCT (s.Passport_No, s.Citizenship)) FILTER (WHERE p.Passport_No IS NOT NULL) AS known_people
FROM staff s LEFT JOIN ({PEOPLE_TABLE_SQL}) p ON s.Passport_No = p.Passport_No AND s.Citizenship = p.Citizenship
GROUP BY s.Airline_Name
"""
CHECK_FLIGHT_RULES_SQL = f"""
WITH w AS (
  SELECT Flight_ID, arg_min(struct_pack(Flight_Status, Destination_airport, Departure_airport, Departure_Time, Arrival_Time,
                                        publish_time), (publish_time, msg_id)) AS v
  FROM ({DECODE_FLIGHT_MESSAGES_SQL}) m WHERE Flight_ID IS NOT NULL GROUP BY Flight_ID
), f AS (
  SELECT Flight_ID, v.Flight_Status AS s, v.Destination_airport AS dest, v.Departure_airport AS orig,
         v.Departure_Time AS d, v.Arrival_Time AS a, date_trunc('minute', v.publish_time) AS now FROM w
), g AS (
  SELECT *, CASE WHEN orig = 'SYD' AND dest IS DISTINCT FROM 'SYD' THEN 'outbound'
                 WHEN dest = 'SYD' AND orig IS DISTINCT FROM 'SYD' THEN 'inbound' END AS direction,
         coalesce(s IN ('Cancelled', 'Delayed', 'Boarding', 'Landed', 'En Route'), false) AS known FROM f
)
SELECT Flight_ID, s AS Flight_Status, direction, date_diff('minute', d, a) AS duration_minutes, known AS status_known,
  coalesce(known AND d IS NOT NULL AND a IS NOT NULL AND CASE
    WHEN s IN ('Boarding', 'Landed') THEN direction = 'outbound'
    WHEN s = 'En Route' THEN direction = 'inbound'
    ELSE direction IS NOT NULL END, false) AS route_ok,
  coalesce(known AND CASE
    WHEN s IN ('Boarding', 'Cancelled') THEN d BETWEEN now + INTERVAL 1 MINUTE AND now + INTERVAL 30 MINUTE
                                         AND a BETWEEN d + INTERVAL 1 HOUR AND d + INTERVAL 12 HOUR
    WHEN s = 'Landed' THEN now BETWEEN d + INTERVAL 1 HOUR AND d + INTERVAL 12 HOUR AND a = now
    WHEN s = 'En Route' THEN now BETWEEN d + INTERVAL 1 HOUR AND d + INTERVAL 12 HOUR
                         AND a BETWEEN now + INTERVAL 1 MINUTE AND now + INTERVAL 30 MINUTE
    WHEN s = 'Delayed' THEN d BETWEEN now + INTERVAL 1 HOUR AND now + INTERVAL 12 HOUR
                        AND a BETWEEN d + INTERVAL 1 HOUR AND d + INTERVAL 12 HOUR END, false) AS times_ok
FROM g
"""

FLOWN_BOOKINGS_SQL = f"""
SELECT DISTINCT t.Passport_No, t.Citizenship, f.* FROM {_T} t JOIN ({FLIGHT_CURRENT_STATUS_SQL}) f ON t.Flight_ID = f.Flight_ID
WHERE f.Flight_Status IS DISTINCT FROM 'Cancelled' AND f.Arrival_Time > f.Departure_Time
"""
OVERLAPPING_BOOKINGS_SQL = f"""
WITH b AS ({FLOWN_BOOKINGS_SQL})
SELECT b.Passport_No, b.Citizenship, b.Flight_ID, b.Departure_Time, b.Arrival_Time, count(*) AS conflicts
FROM b JOIN b o ON b.Passport_No = o.Passport_No AND b.Citizenship = o.Citizenship AND b.Flight_ID <> o.Flight_ID
               AND b.Departure_Time < o.Arrival_Time AND o.Departure_Time < b.Arrival_Time
GROUP BY ALL
"""
FLIGHT_STATUS_HISTORY_SQL = f"""
WITH m AS (SELECT * FROM ({DECODE_FLIGHT_MESSAGES_SQL}) f WHERE Flight_ID IS NOT NULL),
r AS (SELECT *, row_number() OVER w = 1 OR Flight_Status IS DISTINCT FROM lag(Flight_Status) OVER w AS begins FROM m
      WINDOW w AS (PARTITION BY Flight_ID ORDER BY publish_time, msg_id)),
p AS (SELECT *, CAST(sum(CAST(begins AS INTEGER)) OVER (PARTITION BY Flight_ID ORDER BY publish_time, msg_id) AS INTEGER) AS period FROM r),
g AS (SELECT Flight_ID, period, Flight_Status, min(publish_time) AS valid_from, count(*) AS messages FROM p GROUP BY ALL)
SELECT Flight_ID, period, Flight_Status, valid_from, lead(valid_from) OVER (PARTITION BY Flight_ID ORDER BY period) AS valid_to, messages FROM g
"""

HUB_TRANSFER_FLOWS_SQL = f"""
WITH b AS ({FLOWN_BOOKINGS_SQL}),
n AS (SELECT *, lead(struct_pack(f := Departure_airport, t := Destination_airport, d := Departure_Time)) OVER
      (PARTITION BY Passport_No, Citizenship ORDER BY Departure_Time, Flight_ID) AS s FROM b),
w AS (SELECT *, date_diff('microsecond', Arrival_Time, s.d) / 6e7 AS wait FROM n WHERE Destination_airport = 'SYD' AND s.f = 'SYD')
SELECT Departure_airport AS origin, s.t AS destination, count(*) AS transfers, count(DISTINCT (Passport_No, Citizenship)) AS passengers,
       avg(wait) AS mean_wait_minutes FROM w WHERE wait BETWEEN 0 AND 1440 GROUP BY ALL
"""
FLIGHT_REPORT_TABLE_SQL = f"""
WITH p AS (SELECT Airport_Code, any_value(Airport_Name) AS n, any_value(Country) AS c FROM
           (SELECT DISTINCT Airport_Code, Airport_Name, Country FROM ({AIRPORT_TABLE_SQL}) a) d GROUP BY Airport_Code HAVING count(*) = 1),
t AS (SELECT Flight_ID, count(*) AS tickets FROM {_T} x GROUP BY Flight_ID)
SELECT f.Flight_ID, f.Flight_Status, f.Departure_Time, f.Arrival_Time, a.Airline_Name, a.Model_ID, m.seats_qty,
       o.n AS Departure_Name, o.c AS Departure_Country, d.n AS Destination_Name, d.c AS Destination_Country, coalesce(t.tickets, 0) AS tickets
FROM ({FLIGHT_CURRENT_STATUS_SQL}) f LEFT JOIN ({AIRCRAFT_TABLE_SQL}) a ON f.Aircraft_ID = a.Aircraft_ID
LEFT JOIN ({AIRPLANE_MODEL_TABLE_SQL}) m ON a.Model_ID = m.Model_ID
LEFT JOIN p o ON f.Departure_airport = o.Airport_Code LEFT JOIN p d ON f.Destination_airport = d.Airport_Code
LEFT JOIN t ON f.Flight_ID = t.Flight_ID
"""
FLIGHT_RULE_VIOLATIONS_SQL = f"""
WITH w AS (
  SELECT Flight_ID, arg_min(struct_pack(s := Flight_Status, dest := Destination_airport, orig := Departure_airport, d := Departure_Time,
                                        a := Arrival_Time, p := publish_time), (publish_time, msg_id)) AS v
  FROM ({DECODE_FLIGHT_MESSAGES_SQL}) m WHERE Flight_ID IS NOT NULL GROUP BY Flight_ID
), f AS (SELECT Flight_ID, v.s AS s, v.d AS d, v.a AS a, date_trunc('minute', v.p) AS now,
                v.orig = 'SYD' AND v.dest IS DISTINCT FROM 'SYD' AS outb, v.dest = 'SYD' AND v.orig IS DISTINCT FROM 'SYD' AS inb FROM w),
r AS (
  SELECT Flight_ID, s, 'status' AS rule, coalesce(s IN ('Cancelled', 'Delayed', 'Boarding', 'Landed', 'En Route'), false) AS ok FROM f
  UNION ALL SELECT Flight_ID, s, 'route', CASE WHEN s IN ('Boarding', 'Landed') THEN outb WHEN s = 'En Route' THEN inb ELSE outb OR inb END FROM f
  UNION ALL SELECT Flight_ID, s, 'departure', CASE
    WHEN s IN ('Boarding', 'Cancelled') THEN d BETWEEN now + INTERVAL 1 MINUTE AND now + INTERVAL 30 MINUTE
    WHEN s = 'Delayed' THEN d BETWEEN now + INTERVAL 1 HOUR AND now + INTERVAL 12 HOUR
    ELSE now BETWEEN d + INTERVAL 1 HOUR AND d + INTERVAL 12 HOUR END FROM f
  UNION ALL SELECT Flight_ID, s, 'arrival', CASE WHEN s = 'Landed' THEN a = now
    WHEN s = 'En Route' THEN a BETWEEN now + INTERVAL 1 MINUTE AND now + INTERVAL 30 MINUTE
    ELSE a BETWEEN d + INTERVAL 1 HOUR AND d + INTERVAL 12 HOUR END FROM f)
SELECT Flight_ID, s AS Flight_Status, rule FROM r
WHERE NOT coalesce(ok, false) AND (rule = 'status' OR s IN ('Cancelled', 'Delayed', 'Boarding', 'Landed', 'En Route'))
"""
