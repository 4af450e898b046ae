"""Constraint checks over the loaded tables and the feed.

The eight tables' keys and nine foreign keys are checked explicitly: column
rules (NOT NULL and widths), orphaned references, key summaries and
duplicate reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck import schemas
from aerodeck.functions.rules import with_reasons
from aerodeck.operators import quality as Q
from aerodeck.plans import entities as E
from aerodeck.plans.feed import feed
from aerodeck.operators.feed import ticket_candidates, TICKET_FIELDS
from aerodeck.sources.tables import read_input
from aerodeck.plans.entities import (
    AIRCRAFT_TABLE_SQL, AIRLINE_TABLE_SQL, AIRPLANE_MODEL_TABLE_SQL, AIRPORT_TABLE_SQL, PEOPLE_TABLE_SQL,
)
from aerodeck.plans.feed import (
    DECODE_FLIGHT_MESSAGES_SQL, DECODE_TICKET_MESSAGES_SQL, INGEST_FEED_FLIGHTS_SQL, INGEST_FEED_TICKETS_SQL,
)


# ---- column rules -------------------------------------------------------------
def check_flight_columns(spark: SparkSession, root: str) -> DataFrame:
    """Flight messages breaking NOT NULL or width rules of the Flight table."""
    rules = [("Flight_ID", True, 255), ("Flight_Status", False, 10), ("Aircraft_ID", False, 255),
             ("Destination_airport", False, 3), ("Departure_airport", False, 3)]
    return with_reasons(feed(spark, root).flight_messages, rules, ["msg_id"])


def check_ticket_columns(spark: SparkSession, root: str) -> DataFrame:
    """Ticket messages breaking NOT NULL or width rules of the Ticket table."""
    rules = [("Passport_No", True, 255), ("Citizenship", True, 3), ("Seat_No", True, None), ("Flight_ID", True, 255)]
    return with_reasons(feed(spark, root).ticket_messages, rules, ["msg_id"])


def check_people_columns(spark: SparkSession, root: str) -> DataFrame:
    """People rows breaking NOT NULL or width rules of the People table."""
    rules = [("First_Name", False, 255), ("Last_Name", False, 255), ("Citizenship", True, 3), ("Passport_No", True, 255)]
    return with_reasons(read_input(spark, root, "people"), rules, ["Passport_No", "Citizenship"])


def check_airport_columns(spark: SparkSession, root: str) -> DataFrame:
    """Airport rows breaking NOT NULL or width rules."""
    rules = [("Airport_Code", True, 3), ("Airport_Name", False, 255), ("Country", False, 3), ("Timezone", False, 3)]
    return with_reasons(E.airport_table(spark, root), rules, ["Airport_Code"])


# ---- foreign keys ---------------------------------------------------------------
class _Tables:
    """The parent and child tables of the foreign keys, built once per job.

    One shared feed plan means every constraint that needs the Flight or
    Ticket table reuses the same shuffle by ``msg_id``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._feed = None
        self._cache: dict[tuple[str, bool], DataFrame] = {}

    def get(self, name: str, as_child: bool) -> DataFrame:
        key = (name, as_child and name == "Staff")
        if key not in self._cache:
            self._cache[key] = self._build(name, as_child)
        return self._cache[key]

    def _build(self, name: str, as_child: bool) -> DataFrame:
        spark, root = self.spark, self.root
        if name in ("Flight", "Ticket"):
            self._feed = self._feed or feed(spark, root)
            return self._feed.flights if name == "Flight" else self._feed.tickets
        if name == "Staff" and as_child:
            return read_input(spark, root, "staff")
        if name == "Airport":
            return E.airport_table(spark, root)
        return {
            "Airline": E.airlines, "Airplane_Model": E.airplane_models, "Aircraft": E.aircraft,
            "People": E.people, "Staff": E.staff,
        }[name](spark, root)

    def inputs(self, constraint: str):
        """(child, parent, child columns, parent columns) for one foreign key."""
        child_table, child_cols, parent_table, parent_cols = schemas.FOREIGN_KEYS[constraint]
        return self.get(child_table, True), self.get(parent_table, False), child_cols, parent_cols


def _orphans(spark, root, constraints, keep, value_of):
    """Orphans of constraints sharing one child table, reading the child once."""
    tables = _Tables(spark, root)
    checks = []
    for c in constraints:
        child, parent, ccols, pcols = tables.inputs(c)
        checks.append((c, parent, ccols, pcols, value_of(c, ccols)))
    return Q.orphan_report_for_child(child, checks, keep)


def orphan_aircraft_refs(spark, root):
    """Aircraft whose airline or model is not a parent key."""
    out = _orphans(spark, root, ["Aircraft_ibfk_1", "Aircraft_ibfk_2"], ["Aircraft_ID"], lambda c, cols: cols[0])
    return out


def orphan_flight_refs(spark, root):
    """Flights whose aircraft or airports are not parent keys."""
    return _orphans(spark, root, ["Flight_ibfk_1", "Flight_ibfk_2", "Flight_ibfk_3"], ["Flight_ID"], lambda c, cols: cols[0])


def orphan_ticket_refs(spark, root):
    """Tickets whose passenger or flight is not a parent key."""
    out = _orphans(spark, root, ["Ticket_ibfk_1", "Ticket_ibfk_2"], TICKET_FIELDS, lambda c, cols: None)
    return out.drop("value")


def orphan_staff_refs(spark, root):
    """Staff rows (repeats included) whose person or airline is not a parent key."""
    return _orphans(
        spark, root, ["Staff_ibfk_1", "Staff_ibfk_2"], ["Passport_No", "Citizenship", "Staff_ID"],
        lambda c, cols: "Airline_Name" if c == "Staff_ibfk_2" else None,
    )


def foreign_key_summary(spark, root):
    """Checked, null and orphaned reference counts for each of the nine foreign keys."""
    tables = _Tables(spark, root)
    by_child: dict[str, list] = {}
    for c, (child_table, *_rest) in schemas.FOREIGN_KEYS.items():
        by_child.setdefault(child_table, []).append(c)
    frames = []
    for child_table, constraints in by_child.items():
        checks = []
        for c in constraints:
            child, parent, ccols, pcols = tables.inputs(c)
            checks.append((c, parent, ccols, pcols))
        frames.append(Q.reference_counts_for_child(tables.get(child_table, True), checks))
    return Q.unions(frames)


# ---- primary keys -----------------------------------------------------------------
def primary_key_summary(spark, root):
    """Rows, null-key rows, distinct and duplicated keys of each table's input."""
    f = feed(spark, root)
    inputs = [
        ("Airline", read_input(spark, root, "airlines"), ["Airline_Name"]),
        ("Airplane_Model", read_input(spark, root, "airplane_models"), ["model"]),
        ("Aircraft", read_input(spark, root, "aircraft"), ["Aircraft_ID"]),
        ("Airport", E.airport_table(spark, root), ["Airport_Code"]),
        ("Flight", f.flight_messages, ["Flight_ID"]),
        ("People", read_input(spark, root, "people"), ["Passport_No", "Citizenship"]),
        ("Staff", read_input(spark, root, "staff"), ["Passport_No", "Citizenship"]),
        ("Ticket", ticket_candidates(f.ticket_messages), TICKET_FIELDS),
    ]
    return Q.unions([Q.key_health(df.select(*key), key, name) for name, df, key in inputs])


def duplicate_people_keys(spark, root):
    """People keys held by more than one row of the people file."""
    return Q.duplicate_keys(read_input(spark, root, "people"), ["Passport_No", "Citizenship"]).select(
        "Passport_No", "Citizenship", "rows", "distinct_rows"
    )


def duplicate_ticket_keys(spark, root):
    """Ticket keys carried by more than one message, with first and last publish time."""
    cands = ticket_candidates(feed(spark, root).ticket_messages)
    return (
        cands.groupBy(*TICKET_FIELDS)
        .agg(F.count("*").alias("messages"), F.min("publish_time").alias("first_publish"),
             F.max("publish_time").alias("last_publish"))
        .filter("messages > 1")
    )


def double_sold_seats(spark, root):
    """Seats held by more than one passenger on the same flight, with the sorted passports."""
    tickets = feed(spark, root).tickets
    # Ticket rows are distinct on all four key columns, so within one (flight,
    # seat) each row is a distinct passenger and a plain count suffices.
    per_seat = tickets.groupBy("Flight_ID", "Seat_No").agg(
        F.count("*").alias("passengers"),
        F.array_sort(F.collect_set("Passport_No")).alias("passports"),
    )
    return per_seat.filter("passengers > 1")


def duplicate_flight_ids(spark, root):
    """Flight ids in more than one message: messages, distinct versions, statuses seen."""
    msgs = feed(spark, root).flight_messages.filter(F.col("Flight_ID").isNotNull())
    others = ["Flight_Status", "Aircraft_ID", "Destination_airport", "Departure_airport", "Departure_Time", "Arrival_Time"]
    versions = msgs.groupBy("Flight_ID", *others).count()
    return (
        versions.groupBy("Flight_ID")
        .agg(F.sum("count").alias("messages"), F.count("*").alias("versions"),
             F.array_sort(F.collect_set("Flight_Status")).alias("statuses"))
        .filter("messages > 1")
    )


def fleet_count_mismatch(spark, root):
    """Airlines whose declared fleet size differs from the aircraft listed for them."""
    declared = E.airlines(spark, root).select("Airline_Name", F.col("Aircraft_Count").alias("declared"))
    actual = E.aircraft(spark, root).filter(F.col("Airline_Name").isNotNull()).groupBy("Airline_Name").agg(
        F.count("*").alias("actual")
    )
    both = declared.join(actual, "Airline_Name", "full_outer").select(
        "Airline_Name", "declared", F.coalesce("actual", F.lit(0)).alias("actual")
    )
    return both.filter(~F.col("declared").cast("long").eqNullSafe(F.col("actual")))


def dual_citizenship_passports(spark, root):
    """Passports under more than one citizenship in the People table."""
    people = E.people(spark, root).select("Passport_No", "Citizenship").distinct()
    return (
        people.groupBy("Passport_No")
        .agg(F.array_sort(F.collect_list("Citizenship")).alias("citizenships"))
        .withColumn("holders", F.size("citizenships").cast("long"))
        .filter("holders > 1")
    )


def non_null_counts_feed_flights(spark, root):
    """Non-null decoded values per field of the flight messages."""
    from aerodeck.operators.dimensions import non_null_counts
    from aerodeck.operators.feed import FLIGHT_FIELDS

    return non_null_counts(feed(spark, root).flight_messages, FLIGHT_FIELDS)


# ---- reference SQL (DuckDB, over the raw input tables registered by name) ---------


def _reasons_sql(rules: list[tuple[str, bool, int | None]]) -> str:
    parts = []
    for name, not_null, width in rules:
        if not_null:
            parts.append(f"CASE WHEN {name} IS NULL THEN '{name}:null' END")
        if width is not None:
            parts.append(f"CASE WHEN length({name}) > {width} THEN '{name}:too_long' END")
    return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"


def _check_sql(source: str, rules, keep: str) -> str:
    return f"SELECT {keep}, reasons FROM (SELECT {keep}, {_reasons_sql(rules)} AS reasons FROM ({source}) s) r WHERE len(reasons) > 0"


CHECK_FLIGHT_COLUMNS_SQL = _check_sql(DECODE_FLIGHT_MESSAGES_SQL, [
    ("Flight_ID", True, 255), ("Flight_Status", False, 10), ("Aircraft_ID", False, 255),
    ("Destination_airport", False, 3), ("Departure_airport", False, 3)], "msg_id")
CHECK_TICKET_COLUMNS_SQL = _check_sql(DECODE_TICKET_MESSAGES_SQL, [
    ("Passport_No", True, 255), ("Citizenship", True, 3), ("Seat_No", True, None), ("Flight_ID", True, 255)], "msg_id")
CHECK_PEOPLE_COLUMNS_SQL = _check_sql("SELECT * FROM people", [
    ("First_Name", False, 255), ("Last_Name", False, 255), ("Citizenship", True, 3), ("Passport_No", True, 255)],
    "Passport_No, Citizenship")
CHECK_AIRPORT_COLUMNS_SQL = _check_sql(AIRPORT_TABLE_SQL, [
    ("Airport_Code", True, 3), ("Airport_Name", False, 255), ("Country", False, 3), ("Timezone", False, 3)], "Airport_Code")

ORPHAN_AIRCRAFT_REFS_SQL = f"""
WITH a AS ({AIRCRAFT_TABLE_SQL}), l AS ({AIRLINE_TABLE_SQL}), m AS ({AIRPLANE_MODEL_TABLE_SQL})
SELECT Aircraft_ID, 'Aircraft_ibfk_1' AS constraint_name, Airline_Name AS value FROM a
WHERE Airline_Name IS NOT NULL AND Airline_Name NOT IN (SELECT Airline_Name FROM l)
UNION ALL
SELECT Aircraft_ID, 'Aircraft_ibfk_2', Model_ID FROM a
WHERE Model_ID IS NOT NULL AND Model_ID NOT IN (SELECT Model_ID FROM m)
"""

ORPHAN_FLIGHT_REFS_SQL = f"""
WITH f AS ({INGEST_FEED_FLIGHTS_SQL}), a AS ({AIRCRAFT_TABLE_SQL}), p AS ({AIRPORT_TABLE_SQL})
SELECT Flight_ID, 'Flight_ibfk_1' AS constraint_name, Aircraft_ID AS value FROM f
WHERE Aircraft_ID IS NOT NULL AND Aircraft_ID NOT IN (SELECT Aircraft_ID FROM a)
UNION ALL
SELECT Flight_ID, 'Flight_ibfk_2', Destination_airport FROM f
WHERE Destination_airport IS NOT NULL AND Destination_airport NOT IN (SELECT Airport_Code FROM p WHERE Airport_Code IS NOT NULL)
UNION ALL
SELECT Flight_ID, 'Flight_ibfk_3', Departure_airport FROM f
WHERE Departure_airport IS NOT NULL AND Departure_airport NOT IN (SELECT Airport_Code FROM p WHERE Airport_Code IS NOT NULL)
"""

ORPHAN_TICKET_REFS_SQL = f"""
WITH t AS ({INGEST_FEED_TICKETS_SQL}), p AS ({PEOPLE_TABLE_SQL}), f AS ({INGEST_FEED_FLIGHTS_SQL})
SELECT Passport_No, Citizenship, Seat_No, Flight_ID, 'Ticket_ibfk_1' AS constraint_name FROM t
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.Passport_No = t.Passport_No AND p.Citizenship = t.Citizenship)
UNION ALL
SELECT Passport_No, Citizenship, Seat_No, Flight_ID, 'Ticket_ibfk_2' FROM t
WHERE Flight_ID NOT IN (SELECT Flight_ID FROM f)
"""

ORPHAN_STAFF_REFS_SQL = f"""
WITH p AS ({PEOPLE_TABLE_SQL}), l AS ({AIRLINE_TABLE_SQL})
SELECT Passport_No, Citizenship, Staff_ID, 'Staff_ibfk_1' AS constraint_name, NULL::VARCHAR AS value FROM staff s
WHERE Passport_No IS NOT NULL AND Citizenship IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.Passport_No = s.Passport_No AND p.Citizenship = s.Citizenship)
UNION ALL
SELECT Passport_No, Citizenship, Staff_ID, 'Staff_ibfk_2', Airline_Name FROM staff s
WHERE Airline_Name IS NOT NULL AND Airline_Name NOT IN (SELECT Airline_Name FROM l)
"""


def _fk_count_sql(name: str, child: str, parent: str, ccols: list[str], pcols: list[str]) -> str:
    null = " OR ".join(f"c.{c} IS NULL" for c in ccols)
    match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(ccols, pcols))
    return f"""
SELECT '{name}' AS constraint_name, count(*) AS child_rows,
       count(*) FILTER (WHERE {null}) AS null_rows,
       count(*) FILTER (WHERE NOT ({null}) AND NOT EXISTS (SELECT 1 FROM ({parent}) p WHERE {match})) AS orphan_rows,
       count(*) FILTER (WHERE NOT ({null}) AND EXISTS (SELECT 1 FROM ({parent}) p WHERE {match})) AS valid_rows
FROM ({child}) c"""


FOREIGN_KEY_SUMMARY_SQL = "\nUNION ALL\n".join([
    _fk_count_sql("Aircraft_ibfk_1", AIRCRAFT_TABLE_SQL, AIRLINE_TABLE_SQL, ["Airline_Name"], ["Airline_Name"]),
    _fk_count_sql("Aircraft_ibfk_2", AIRCRAFT_TABLE_SQL, AIRPLANE_MODEL_TABLE_SQL, ["Model_ID"], ["Model_ID"]),
    _fk_count_sql("Flight_ibfk_1", INGEST_FEED_FLIGHTS_SQL, AIRCRAFT_TABLE_SQL, ["Aircraft_ID"], ["Aircraft_ID"]),
    _fk_count_sql("Flight_ibfk_2", INGEST_FEED_FLIGHTS_SQL, AIRPORT_TABLE_SQL, ["Destination_airport"], ["Airport_Code"]),
    _fk_count_sql("Flight_ibfk_3", INGEST_FEED_FLIGHTS_SQL, AIRPORT_TABLE_SQL, ["Departure_airport"], ["Airport_Code"]),
    _fk_count_sql("Staff_ibfk_1", "SELECT * FROM staff", PEOPLE_TABLE_SQL, ["Passport_No", "Citizenship"], ["Passport_No", "Citizenship"]),
    _fk_count_sql("Staff_ibfk_2", "SELECT * FROM staff", AIRLINE_TABLE_SQL, ["Airline_Name"], ["Airline_Name"]),
    _fk_count_sql("Ticket_ibfk_1", INGEST_FEED_TICKETS_SQL, PEOPLE_TABLE_SQL, ["Passport_No", "Citizenship"], ["Passport_No", "Citizenship"]),
    _fk_count_sql("Ticket_ibfk_2", INGEST_FEED_TICKETS_SQL, INGEST_FEED_FLIGHTS_SQL, ["Flight_ID"], ["Flight_ID"]),
])


def _key_health_sql(table: str, source: str, key: list[str]) -> str:
    k = ", ".join(key)
    null = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""
SELECT '{table}' AS table_name, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE is_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (WHERE NOT is_null) AS distinct_keys, count(*) FILTER (WHERE NOT is_null AND n > 1) AS duplicated_keys
FROM (SELECT {k}, count(*) AS n, bool_or({null}) AS is_null FROM ({source}) s GROUP BY {k}) g"""


PRIMARY_KEY_SUMMARY_SQL = "\nUNION ALL\n".join([
    _key_health_sql("Airline", "SELECT * FROM airlines", ["Airline_Name"]),
    _key_health_sql("Airplane_Model", "SELECT * FROM airplane_models", ["model"]),
    _key_health_sql("Aircraft", "SELECT * FROM aircraft", ["Aircraft_ID"]),
    _key_health_sql("Airport", AIRPORT_TABLE_SQL, ["Airport_Code"]),
    _key_health_sql("Flight", DECODE_FLIGHT_MESSAGES_SQL, ["Flight_ID"]),
    _key_health_sql("People", "SELECT * FROM people", ["Passport_No", "Citizenship"]),
    _key_health_sql("Staff", "SELECT * FROM staff", ["Passport_No", "Citizenship"]),
    _key_health_sql("Ticket", f"""SELECT * FROM ({DECODE_TICKET_MESSAGES_SQL}) t WHERE Passport_No IS NOT NULL
        AND Citizenship IS NOT NULL AND Seat_No IS NOT NULL AND Flight_ID IS NOT NULL AND NOT seat_invalid""",
                    ["Passport_No", "Citizenship", "Seat_No", "Flight_ID"]),
])

DUPLICATE_PEOPLE_KEYS_SQL = """
SELECT Passport_No, Citizenship, count(*) AS rows,
       count(DISTINCT (First_Name, Last_Name, DOB, Citizenship, Passport_No)) AS distinct_rows
FROM people WHERE Passport_No IS NOT NULL AND Citizenship IS NOT NULL
GROUP BY Passport_No, Citizenship HAVING count(*) > 1
"""

DUPLICATE_TICKET_KEYS_SQL = f"""
SELECT Passport_No, Citizenship, Seat_No, Flight_ID, count(*) AS messages,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM ({DECODE_TICKET_MESSAGES_SQL}) t
WHERE Passport_No IS NOT NULL AND Citizenship IS NOT NULL AND Seat_No IS NOT NULL AND Flight_ID IS NOT NULL AND NOT seat_invalid
GROUP BY ALL HAVING count(*) > 1
"""

DOUBLE_SOLD_SEATS_SQL = f"""
SELECT Flight_ID, Seat_No, count(DISTINCT (Passport_No, Citizenship)) AS passengers,
       list_sort(list(DISTINCT Passport_No)) AS passports
FROM ({INGEST_FEED_TICKETS_SQL}) t GROUP BY Flight_ID, Seat_No HAVING count(DISTINCT (Passport_No, Citizenship)) > 1
"""

DUPLICATE_FLIGHT_IDS_SQL = f"""
SELECT Flight_ID, count(*) AS messages,
       count(DISTINCT (Flight_Status, Aircraft_ID, Destination_airport, Departure_airport, Departure_Time, Arrival_Time)) AS versions,
       list_sort(list(DISTINCT Flight_Status) FILTER (WHERE Flight_Status IS NOT NULL)) AS statuses
FROM ({DECODE_FLIGHT_MESSAGES_SQL}) f WHERE Flight_ID IS NOT NULL GROUP BY Flight_ID HAVING count(*) > 1
"""

FLEET_COUNT_MISMATCH_SQL = f"""
WITH d AS (SELECT Airline_Name, Aircraft_Count AS declared FROM ({AIRLINE_TABLE_SQL}) l),
a AS (SELECT Airline_Name, count(*) AS actual FROM ({AIRCRAFT_TABLE_SQL}) x WHERE Airline_Name IS NOT NULL GROUP BY Airline_Name)
SELECT coalesce(d.Airline_Name, a.Airline_Name) AS Airline_Name, d.declared, coalesce(a.actual, 0) AS actual
FROM d FULL OUTER JOIN a ON d.Airline_Name = a.Airline_Name
WHERE d.declared IS DISTINCT FROM coalesce(a.actual, 0)
"""

DUAL_CITIZENSHIP_PASSPORTS_SQL = f"""
SELECT Passport_No, list_sort(list(DISTINCT Citizenship)) AS citizenships, count(DISTINCT Citizenship) AS holders
FROM ({PEOPLE_TABLE_SQL}) p GROUP BY Passport_No HAVING count(DISTINCT Citizenship) > 1
"""

NON_NULL_COUNTS_FEED_FLIGHTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) AS rows FROM ({DECODE_FLIGHT_MESSAGES_SQL}) f"
    for c in ["Flight_ID", "Flight_Status", "Aircraft_ID", "Destination_airport", "Departure_airport", "Departure_Time", "Arrival_Time"]
)
