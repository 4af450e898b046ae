"""Reporting aggregates over flights, tickets, aircraft and people.

Counts of distinct things are computed in two levels (group by the finer
key first, then by the report key) rather than with ``count(distinct)``, so
every step is a partial-aggregating hash aggregate and no group is held in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodeck.functions.times import whole_minutes
from aerodeck.operators.joins import join_hot_key
from aerodeck.schemas import FLIGHT_STATUSES, HUB


def aircraft_capacity(aircraft: DataFrame, models: DataFrame) -> DataFrame:
    """Each aircraft with its model's seat and crew capacity; unknown models give nulls."""
    m = models.select("Model_ID", "seats_qty", "crew_seats_qty")
    return aircraft.select("Aircraft_ID", "Model_ID").join(m, "Model_ID", "left").select(
        "Aircraft_ID", "Model_ID", "seats_qty", "crew_seats_qty"
    )


def passenger_flight_rows(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """One wide row per ticket whose flight exists, with the flight's columns repeated."""
    return join_hot_key(tickets, flights, "Flight_ID").select(
        "Flight_ID", "Flight_Status", "Aircraft_ID", "Destination_airport", "Departure_airport",
        "Departure_Time", "Arrival_Time", "Passport_No", "Citizenship", "Seat_No",
    )


def passengers_per_flight(flights: DataFrame, tickets: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per flight: tickets, distinct passengers, seat capacity and load factor."""
    per_pax = tickets.groupBy("Flight_ID", "Passport_No", "Citizenship").count()
    per_flight = per_pax.groupBy("Flight_ID").agg(F.sum("count").alias("tickets"), F.count("*").alias("passengers"))
    cap = capacity.select("Aircraft_ID", F.col("seats_qty").alias("capacity"))
    out = flights.select("Flight_ID", "Aircraft_ID").join(per_flight, "Flight_ID", "left").join(cap, "Aircraft_ID", "left")
    tickets_col = F.coalesce("tickets", F.lit(0)).cast("long")
    return out.select(
        "Flight_ID",
        tickets_col.alias("tickets"),
        F.coalesce("passengers", F.lit(0)).cast("long").alias("passengers"),
        "capacity",
        F.when(F.col("capacity") != 0, tickets_col / F.col("capacity")).cast("double").alias("load_factor"),
    )


def flights_without_tickets(flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Flights whose id matches no ticket."""
    return flights.join(tickets.select("Flight_ID"), "Flight_ID", "left_anti").select("Flight_ID", "Flight_Status")


def airline_passenger_totals(flights: DataFrame, tickets: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights, tickets and distinct passengers per airline (null airline is a group)."""
    owner = aircraft.select("Aircraft_ID", "Airline_Name")
    fl = flights.select("Flight_ID", "Aircraft_ID").join(owner, "Aircraft_ID", "left")
    per_airline = fl.groupBy("Airline_Name").agg(F.count("*").alias("flights"))
    tk = join_hot_key(tickets, fl.select("Flight_ID", "Airline_Name"), "Flight_ID")
    per_pax = tk.groupBy("Airline_Name", "Passport_No", "Citizenship").count()
    pax = per_pax.groupBy("Airline_Name").agg(F.sum("count").alias("tickets"), F.count("*").alias("passengers"))
    joined = per_airline.join(pax, per_airline["Airline_Name"].eqNullSafe(pax["Airline_Name"]), "left")
    return joined.select(
        per_airline["Airline_Name"], "flights",
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce("passengers", F.lit(0)).cast("long").alias("passengers"),
    )


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per (airport, day), from one union and one aggregate."""
    dep = flights.select(
        F.col("Departure_airport").alias("airport"), F.to_date("Departure_Time").alias("day"),
        F.lit(1).alias("d"), F.lit(0).alias("a"),
    )
    arr = flights.select(
        F.col("Destination_airport").alias("airport"), F.to_date("Arrival_Time").alias("day"),
        F.lit(0).alias("d"), F.lit(1).alias("a"),
    )
    both = dep.unionByName(arr).filter(F.col("airport").isNotNull() & F.col("day").isNotNull())
    return both.groupBy("airport", "day").agg(
        F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals")
    )


def route_flight_counts(flights: DataFrame) -> DataFrame:
    """Flights per (origin, destination, status); nulls are group values."""
    return flights.groupBy("Departure_airport", "Destination_airport", "Flight_Status").agg(F.count("*").alias("flights"))


def passenger_itineraries(rows: DataFrame) -> DataFrame:
    """Per passenger: distinct flights, tickets, first departure, last arrival."""
    per_flight = rows.groupBy("Passport_No", "Citizenship", "Flight_ID").agg(
        F.count("*").alias("n"), F.min("Departure_Time").alias("dep"), F.max("Arrival_Time").alias("arr")
    )
    return per_flight.groupBy("Passport_No", "Citizenship").agg(
        F.count("*").alias("flights"), F.sum("n").alias("tickets"),
        F.min("dep").alias("first_departure"), F.max("arr").alias("last_arrival"),
    )


def top_passengers(itineraries: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` passengers with most flights, ties by passport then citizenship; ranked 1..n.

    ``orderBy().limit()`` is a distributed top-k: each task keeps its best n
    rows, so only n rows per task reach the final merge.
    """
    from pyspark.sql import Window

    top = itineraries.orderBy(F.desc("flights"), "Passport_No", "Citizenship").limit(n)
    w = Window.orderBy(F.desc("flights"), "Passport_No", "Citizenship")
    return top.select(F.row_number().over(w).alias("rank"), "Passport_No", "Citizenship", "flights")


def passengers_by_citizenship(tickets: DataFrame, countries: DataFrame) -> DataFrame:
    """Tickets and distinct passports per citizenship, with the least country name."""
    per_pass = tickets.groupBy("Citizenship", "Passport_No").count()
    per_cit = per_pass.groupBy("Citizenship").agg(F.sum("count").alias("tickets"), F.count("*").alias("passengers"))
    names = countries.groupBy("iso3").agg(F.min("country").alias("country"))
    out = per_cit.join(names, per_cit["Citizenship"] == names["iso3"], "left")
    return out.select("Citizenship", "country", "tickets", "passengers")


def aircraft_utilization(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Per aircraft: flights, whole minutes flown and first departure, with its airline."""
    minutes = whole_minutes(F.col("Departure_Time"), F.col("Arrival_Time"))
    ok = F.col("Departure_Time").isNotNull() & F.col("Arrival_Time").isNotNull() & (F.col("Arrival_Time") >= F.col("Departure_Time"))
    per = flights.filter(F.col("Aircraft_ID").isNotNull()).groupBy("Aircraft_ID").agg(
        F.count("*").alias("flights"),
        F.coalesce(F.sum(F.when(ok, minutes)), F.lit(0)).cast("long").alias("flown_minutes"),
        F.min("Departure_Time").alias("first_departure"),
    )
    return per.join(aircraft.select("Aircraft_ID", "Airline_Name"), "Aircraft_ID", "left").select(
        "Aircraft_ID", "Airline_Name", "flights", "flown_minutes", "first_departure"
    )


def fleet_by_airline_model(aircraft: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per (airline, model): aircraft, known seats, oldest and newest build date."""
    joined = capacity.join(aircraft.select("Aircraft_ID", "Airline_Name", "Manufactured_Date"), "Aircraft_ID", "inner")
    return joined.groupBy("Airline_Name", "Model_ID").agg(
        F.count("*").alias("aircraft"),
        F.sum("seats_qty").cast("long").alias("seats"),
        F.min("Manufactured_Date").alias("oldest"),
        F.max("Manufactured_Date").alias("newest"),
    )


def staff_by_airline(staff: DataFrame, people: DataFrame) -> DataFrame:
    """Per airline: staff rows, distinct staff people, and how many are People keys."""
    keys = people.select("Passport_No", "Citizenship").distinct().withColumn("known", F.lit(1))
    per_person = staff.groupBy("Airline_Name", "Passport_No", "Citizenship").count()
    flagged = per_person.join(keys, ["Passport_No", "Citizenship"], "left")
    has_key = F.col("Passport_No").isNotNull() & F.col("Citizenship").isNotNull()
    return flagged.groupBy("Airline_Name").agg(
        F.sum("count").alias("staff_rows"),
        F.count_if(has_key).alias("staff_people"),
        F.count_if(has_key & F.col("known").isNotNull()).alias("known_people"),
    )


def approx_passengers_by_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (passport, citizenship) departing per day (HyperLogLog++)."""
    return (
        rows.filter(F.col("Departure_Time").isNotNull())
        .groupBy(F.to_date("Departure_Time").alias("day"))
        .agg(F.approx_count_distinct(F.struct("Passport_No", "Citizenship"), rsd).cast("double").alias("passengers"))
    )


def _flight_rules(now: str, hub: str) -> dict[str, Column]:
    """What the status of a flight asks for, by rule: each is true, false, or null where a value is missing.

    ``departure`` and ``arrival`` are bounds on the times, ``route`` says which
    end of the route is the hub. ``now`` names the flight's reference time.
    """
    dep, arr, t = F.col("Departure_Time"), F.col("Arrival_Time"), F.col(now)
    status, direction = F.col("Flight_Status"), flight_direction(hub)

    def within(a, b, lo, hi, unit):
        """Inclusive: lo <= b - a <= hi, in whole ``unit``s."""
        return (F.timestamp_add(unit, F.lit(lo), a) <= b) & (b <= F.timestamp_add(unit, F.lit(hi), a))

    soon = within(t, dep, 1, 30, "MINUTE")
    left = within(dep, t, 1, 12, "HOUR")
    return {
        "route": F.when(status.isin("Boarding", "Landed"), direction == "outbound")
        .when(status == "En Route", direction == "inbound").when(status.isin("Delayed", "Cancelled"), direction.isNotNull()),
        "departure": F.when(status.isin("Boarding", "Cancelled"), soon).when(status.isin("Landed", "En Route"), left)
        .when(status == "Delayed", within(t, dep, 1, 12, "HOUR")),
        "arrival": F.when(status == "Landed", arr == t).when(status == "En Route", within(t, arr, 1, 30, "MINUTE"))
        .when(status.isin("Boarding", "Delayed", "Cancelled"), within(dep, arr, 1, 12, "HOUR")),
    }


def flight_direction(hub: str = HUB) -> Column:
    """``outbound`` or ``inbound`` where exactly one end of the route is the hub, else null."""
    origin, dest = F.col("Departure_airport"), F.col("Destination_airport")
    return (
        F.when((origin == hub) & ~dest.eqNullSafe(F.lit(hub)), F.lit("outbound"))
        .when((dest == hub) & ~origin.eqNullSafe(F.lit(hub)), F.lit("inbound"))
    )


def check_flight_rules(flights: DataFrame, now: str = "now", hub: str = HUB) -> DataFrame:
    """Direction, duration and whether route and times agree with the status.

    ``now`` names the column holding each flight's reference time.
    """
    dep, arr = F.col("Departure_Time"), F.col("Arrival_Time")
    rules, known = _flight_rules(now, hub), F.coalesce(F.col("Flight_Status").isin(*FLIGHT_STATUSES), F.lit(False))
    return flights.select(
        "Flight_ID", "Flight_Status", flight_direction(hub).alias("direction"),
        whole_minutes(dep, arr).alias("duration_minutes"),
        known.alias("status_known"),
        F.coalesce(known & dep.isNotNull() & arr.isNotNull() & rules["route"], F.lit(False)).alias("route_ok"),
        F.coalesce(known & rules["departure"] & rules["arrival"], F.lit(False)).alias("times_ok"),
    )


def flight_rule_violations(flights: DataFrame, now: str = "now", hub: str = HUB) -> DataFrame:
    """One row per flight and broken rule: ``status`` for an unknown one, else ``route``, ``departure`` or ``arrival``.

    A missing time breaks every bound it enters. ``now`` names the column holding
    each flight's reference time.
    """
    known = F.coalesce(F.col("Flight_Status").isin(*FLIGHT_STATUSES), F.lit(False))
    broken = [F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in _flight_rules(now, hub).items()]
    rules = F.when(known, F.array_compact(F.array(*broken))).otherwise(F.array(F.lit("status")))
    return flights.select("Flight_ID", "Flight_Status", F.explode(rules).alias("rule"))


def flight_report(flights: DataFrame, tickets: DataFrame, aircraft: DataFrame, models: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight with its airline, model and seats, its airports' names and countries, and its number of tickets.

    An airport code that stands for several names or countries gives neither.
    """
    sold = tickets.groupBy("Flight_ID").agg(F.count("*").alias("tickets"))
    fleet = aircraft.select("Aircraft_ID", "Airline_Name", "Model_ID").join(models.select("Model_ID", "seats_qty"), "Model_ID", "left")
    named = F.struct("Airport_Name", "Country")
    places = airports.groupBy("Airport_Code").agg(F.min(named).alias("place"), F.max(named).alias("other")).where(F.col("place").eqNullSafe(F.col("other")))
    side = lambda code: places.select(F.col("Airport_Code").alias(code), F.col("place.Airport_Name").alias(f"{code}_name"), F.col("place.Country").alias(f"{code}_country"))
    report = flights.join(fleet, "Aircraft_ID", "left").join(side("Departure_airport"), "Departure_airport", "left")
    return report.join(side("Destination_airport"), "Destination_airport", "left").join(sold, "Flight_ID", "left").select(
        "Flight_ID", "Flight_Status", "Departure_Time", "Arrival_Time", "Airline_Name", "Model_ID", "seats_qty",
        F.col("Departure_airport_name").alias("Departure_Name"), F.col("Departure_airport_country").alias("Departure_Country"),
        F.col("Destination_airport_name").alias("Destination_Name"), F.col("Destination_airport_country").alias("Destination_Country"),
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
    )


def duration_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route: flights and approximate 50th and 90th duration percentiles."""
    minutes = whole_minutes(F.col("Departure_Time"), F.col("Arrival_Time")).alias("duration_minutes")
    timed = flights.select("Departure_airport", "Destination_airport", minutes).filter("duration_minutes IS NOT NULL")
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    return timed.groupBy("Departure_airport", "Destination_airport").agg(F.count("*").alias("flights"), q.alias("q")).select(
        "Departure_airport", "Destination_airport", "flights",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
    )
