"""Jobs over the mixed flight and ticket message feed, read as a batch.

The streaming ingest (``aerodeck.streaming.ingest``) lands the same tables
micro-batch by micro-batch; these batch jobs give the identical final
tables in one plan and serve the reports built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck.functions.times import parse_flight_time, text_forms
from aerodeck.operators.feed import Feed
from aerodeck.operators.joins import join_hot_key
from aerodeck.sources.tables import read_input


def feed(spark: SparkSession, root: str) -> Feed:
    """The feed of an input folder with its derived views."""
    return Feed(read_input(spark, root, "flight_feed"))


def route_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct message: JSON object or not, and whether it goes to flights and/or tickets."""
    return feed(spark, root).routes


def decode_flight_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every flight message decoded and typed, one row per message."""
    return feed(spark, root).flight_messages


def decode_ticket_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket message decoded, seat as an integer and a flag for bad seats."""
    return feed(spark, root).ticket_messages


def normalize_flight_times(spark: SparkSession, root: str) -> DataFrame:
    """Each flight message's two time fields as raw text, timestamp and text forms.

    ``raw`` is the field's value only when it is a JSON string; the value's
    type comes from a variant parse of the payload (a payload the variant
    parser refuses, such as one with repeated keys, keeps the decoded text).
    """
    parsed = feed(spark, root).parsed.filter("to_flights")
    v = F.try_parse_json(F.col("payload"))

    def raw(name: str):
        kind = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
        return F.when(v.isNull() | (kind == "STRING"), F.col("m")[name])

    fields = F.array(*[F.struct(F.lit(f).alias("field"), raw(f).alias("raw")) for f in ("Departure_Time", "Arrival_Time")])
    rows = parsed.select("msg_id", F.explode(fields).alias("f")).select("msg_id", "f.field", "f.raw")
    rows = rows.withColumn("ts", parse_flight_time(F.col("raw")))
    return rows.select("msg_id", "field", "raw", "ts", *[c.alias(n) for n, c in text_forms(F.col("ts")).items()])


def ingest_flights_batch(spark: SparkSession, root: str) -> DataFrame:
    """The keyed Flight table the ingest produces, computed in one batch plan."""
    return feed(spark, root).flights


def ingest_tickets_batch(spark: SparkSession, root: str) -> DataFrame:
    """The Ticket table the ingest produces, computed in one batch plan."""
    return feed(spark, root).tickets


def ingest_rejects_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rejects the ingest produces, computed in one batch plan."""
    return feed(spark, root).rejects


def flight_board(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights with status, route, times and aircraft; unordered, no limit."""
    flights = feed(spark, root).flights
    return flights.select(
        "Flight_ID",
        "Flight_Status",
        F.col("Destination_airport").alias("Destination_Airport"),
        F.col("Departure_airport").alias("Departure_Airport"),
        "Departure_Time",
        "Arrival_Time",
        "Aircraft_ID",
    ).distinct()


def flight_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest state per flight from all status updates, computed in one batch plan."""
    from aerodeck.operators.feed import latest_flight_state

    return latest_flight_state(feed(spark, root).flight_messages)


def early_ticket_report(spark: SparkSession, root: str) -> DataFrame:
    """Flights with ticket messages published before the flight's first message."""
    f = feed(spark, root)
    firsts = (
        f.flight_messages.filter(F.col("Flight_ID").isNotNull())
        .groupBy("Flight_ID").agg(F.min("publish_time").alias("first_flight"))
    )
    tickets = f.ticket_messages.filter(F.col("Flight_ID").isNotNull()).select("Flight_ID", "publish_time")
    joined = join_hot_key(tickets, firsts, "Flight_ID")
    return (
        joined.groupBy("Flight_ID", "first_flight")
        .agg(
            F.min("publish_time").alias("first_ticket"),
            F.count_if(F.col("publish_time") < F.col("first_flight")).alias("early_tickets"),
            F.count("*").alias("tickets"),
        )
        .filter("early_tickets > 0")
        .select("Flight_ID", "first_flight", "first_ticket", "early_tickets", "tickets")
    )


# ---- reference SQL (DuckDB, over the raw input tables registered by name) ---------
# Distinct messages with routing flags. DuckDB's parser accepts trailing
# commas, which JSON does not allow, so those are rejected explicitly.
ROUTED_MESSAGES_SQL = r"""
SELECT msg_id, publish_time, payload, is_object, obj,
       coalesce(list_contains(json_keys(obj), 'Flight_Status'), false) AS to_flights,
       coalesce(list_contains(json_keys(obj), 'Passport_No'), false) AS to_tickets
FROM (SELECT *, CASE WHEN is_object THEN payload END AS obj FROM (
  SELECT msg_id, publish_time, payload,
         coalesce(CASE WHEN json_valid(payload) AND NOT regexp_matches(payload, ',\s*[}\]]')
                       THEN json_type(payload) = 'OBJECT' END, false) AS is_object
  FROM (SELECT msg_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload
        FROM flight_feed GROUP BY msg_id) d
) o) v
"""

ROUTE_FEED_MESSAGES_SQL = f"SELECT msg_id, is_object, to_flights, to_tickets FROM ({ROUTED_MESSAGES_SQL}) r"


def parsed_time(text: str) -> str:
    """SQL for the time that a text stands for."""
    return (
        f"CASE WHEN regexp_full_match({text}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?|T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})') "
        f"THEN try_strptime(replace({text}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END"
    )


def _time(field: str) -> str:
    return f"CASE WHEN json_type(obj, '$.{field}') = 'VARCHAR' THEN {parsed_time(f'(obj->>{chr(39)}$.{field}{chr(39)})')} END"


DECODE_FLIGHT_MESSAGES_SQL = f"""
SELECT msg_id, publish_time,
       obj->>'$.Flight_ID' AS Flight_ID, obj->>'$.Flight_Status' AS Flight_Status,
       obj->>'$.Aircraft_ID' AS Aircraft_ID, obj->>'$.Destination_airport' AS Destination_airport,
       obj->>'$.Departure_airport' AS Departure_airport,
       {_time('Departure_Time')} AS Departure_Time, {_time('Arrival_Time')} AS Arrival_Time
FROM ({ROUTED_MESSAGES_SQL}) r WHERE to_flights
"""

_SEAT_TEXT = "(obj->>'$.Seat_No')"
_SEAT_SQL = f"""CASE
  WHEN json_type(obj, '$.Seat_No') IN ('BIGINT', 'UBIGINT') AND TRY_CAST({_SEAT_TEXT} AS HUGEINT) BETWEEN -2147483648 AND 2147483647
    THEN CAST({_SEAT_TEXT} AS INTEGER)
  WHEN json_type(obj, '$.Seat_No') = 'VARCHAR' AND regexp_full_match({_SEAT_TEXT}, '[0-9]+')
       AND TRY_CAST({_SEAT_TEXT} AS HUGEINT) <= 2147483647
    THEN CAST({_SEAT_TEXT} AS INTEGER)
END"""

DECODE_TICKET_MESSAGES_SQL = f"""
SELECT msg_id, publish_time, obj->>'$.Passport_No' AS Passport_No, obj->>'$.Citizenship' AS Citizenship,
       {_SEAT_SQL} AS Seat_No,
       ({_SEAT_TEXT} IS NOT NULL AND ({_SEAT_SQL}) IS NULL) AS seat_invalid,
       obj->>'$.Flight_ID' AS Flight_ID
FROM ({ROUTED_MESSAGES_SQL}) r WHERE to_tickets
"""

FLIGHT_TABLE_SQL = f"""
SELECT Flight_ID, arg_min(struct_pack(Flight_Status, Aircraft_ID, Destination_airport, Departure_airport,
                                      Departure_Time, Arrival_Time), (publish_time, msg_id)) AS w
FROM ({DECODE_FLIGHT_MESSAGES_SQL}) f WHERE Flight_ID IS NOT NULL GROUP BY Flight_ID
"""

INGEST_FEED_FLIGHTS_SQL = f"""
SELECT Flight_ID, w.Flight_Status AS Flight_Status, w.Aircraft_ID AS Aircraft_ID,
       w.Destination_airport AS Destination_airport, w.Departure_airport AS Departure_airport,
       w.Departure_Time AS Departure_Time, w.Arrival_Time AS Arrival_Time
FROM ({FLIGHT_TABLE_SQL}) t
"""

INGEST_FEED_TICKETS_SQL = f"""
SELECT DISTINCT Passport_No, Citizenship, Seat_No, Flight_ID FROM ({DECODE_TICKET_MESSAGES_SQL}) t
WHERE Passport_No IS NOT NULL AND Citizenship IS NOT NULL AND Seat_No IS NOT NULL AND Flight_ID IS NOT NULL
  AND NOT seat_invalid
"""

FLIGHT_BOARD_SQL = f"""
SELECT DISTINCT Flight_ID, Flight_Status, Destination_airport AS Destination_Airport,
       Departure_airport AS Departure_Airport, Departure_Time, Arrival_Time, Aircraft_ID
FROM ({INGEST_FEED_FLIGHTS_SQL}) f
"""

INGEST_FEED_REJECTS_SQL = f"""
SELECT msg_id, publish_time, NULL::VARCHAR AS route, 'not_json_object' AS reason, payload FROM ({ROUTED_MESSAGES_SQL}) r WHERE NOT is_object
UNION ALL
SELECT msg_id, publish_time, NULL, 'no_route', payload FROM ({ROUTED_MESSAGES_SQL}) r WHERE is_object AND NOT to_flights AND NOT to_tickets
UNION ALL
SELECT msg_id, publish_time, 'flight', 'missing_flight_id', payload FROM ({ROUTED_MESSAGES_SQL}) r
WHERE to_flights AND (obj->>'$.Flight_ID') IS NULL
UNION ALL
SELECT msg_id, publish_time, 'ticket',
       CASE WHEN (obj->>'$.Passport_No') IS NULL OR (obj->>'$.Citizenship') IS NULL
                 OR (obj->>'$.Seat_No') IS NULL OR (obj->>'$.Flight_ID') IS NULL THEN 'missing_field'
            WHEN ({_SEAT_SQL}) IS NULL THEN 'bad_seat' END,
       payload
FROM ({ROUTED_MESSAGES_SQL}) r
WHERE to_tickets AND ((obj->>'$.Passport_No') IS NULL OR (obj->>'$.Citizenship') IS NULL
                      OR (obj->>'$.Seat_No') IS NULL OR (obj->>'$.Flight_ID') IS NULL OR ({_SEAT_SQL}) IS NULL)
"""

NORMALIZE_FLIGHT_TIMES_SQL = f"""
SELECT msg_id, field, raw, ts,
       strftime(ts, '%Y-%m-%d %H:%M') AS minute_text, strftime(ts, '%Y-%m-%d %H:%M:%S') AS second_text,
       strftime(ts, '%Y-%m-%dT%H:%M:%S') AS iso_text, strftime(ts, '%Y-%m-%d') AS date_text,
       strftime(ts, '%B ') || CAST(day(ts) AS VARCHAR) || strftime(ts, ', %Y') AS display_date
FROM (
  SELECT msg_id, 'Departure_Time' AS field,
         CASE WHEN json_type(obj, '$.Departure_Time') = 'VARCHAR' THEN obj->>'$.Departure_Time' END AS raw,
         {_time('Departure_Time')} AS ts
  FROM ({ROUTED_MESSAGES_SQL}) r WHERE to_flights
  UNION ALL
  SELECT msg_id, 'Arrival_Time', CASE WHEN json_type(obj, '$.Arrival_Time') = 'VARCHAR' THEN obj->>'$.Arrival_Time' END,
         {_time('Arrival_Time')} FROM ({ROUTED_MESSAGES_SQL}) r WHERE to_flights
) t
"""

FLIGHT_CURRENT_STATUS_SQL = f"""
SELECT Flight_ID, v.Flight_Status AS Flight_Status, v.Aircraft_ID AS Aircraft_ID, v.Destination_airport AS Destination_airport,
       v.Departure_airport AS Departure_airport, v.Departure_Time AS Departure_Time, v.Arrival_Time AS Arrival_Time,
       first_seen, v.publish_time AS last_update, updates
FROM (
  SELECT Flight_ID, arg_max(struct_pack(Flight_Status, Aircraft_ID, Destination_airport, Departure_airport, Departure_Time,
                                        Arrival_Time, publish_time), (publish_time, msg_id)) AS v,
         min(publish_time) AS first_seen, count(DISTINCT msg_id) AS updates
  FROM ({DECODE_FLIGHT_MESSAGES_SQL}) f WHERE Flight_ID IS NOT NULL GROUP BY Flight_ID
) g
"""

EARLY_TICKET_REPORT_SQL = f"""
WITH f AS (SELECT Flight_ID, min(publish_time) AS first_flight FROM ({DECODE_FLIGHT_MESSAGES_SQL}) m
           WHERE Flight_ID IS NOT NULL GROUP BY Flight_ID),
t AS (SELECT Flight_ID, msg_id, publish_time FROM ({DECODE_TICKET_MESSAGES_SQL}) m WHERE Flight_ID IS NOT NULL)
SELECT f.Flight_ID, f.first_flight, min(t.publish_time) AS first_ticket,
       count(*) FILTER (WHERE t.publish_time < f.first_flight) AS early_tickets, count(*) AS tickets
FROM f JOIN t ON f.Flight_ID = t.Flight_ID GROUP BY f.Flight_ID, f.first_flight
HAVING count(*) FILTER (WHERE t.publish_time < f.first_flight) > 0
"""

WAREHOUSE_FLIGHTS_DAILY_SQL = f"""
SELECT msg_id, Flight_ID, Flight_Status, Aircraft_ID, Destination_airport, Departure_airport, Departure_Time, Arrival_Time,
       CAST(publish_time AS DATE) AS ingest_date
FROM ({DECODE_FLIGHT_MESSAGES_SQL}) f
"""

WAREHOUSE_TICKETS_SQL = f"SELECT msg_id, Passport_No, Citizenship, Seat_No, Flight_ID FROM ({DECODE_TICKET_MESSAGES_SQL}) t"

INGEST_FEED_ORDERED_TICKETS_SQL = f"""
SELECT * FROM ({INGEST_FEED_TICKETS_SQL}) t WHERE Flight_ID IN (SELECT Flight_ID FROM ({INGEST_FEED_FLIGHTS_SQL}) f)
"""

DEDUP_FEED_STREAM_SQL = "SELECT DISTINCT msg_id, publish_time, payload FROM flight_feed"

FEED_VOLUME_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', publish_time) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE to_flights) AS flight_messages, count(*) FILTER (WHERE to_tickets) AS ticket_messages,
       count(*) FILTER (WHERE NOT to_flights AND NOT to_tickets) AS other_messages
FROM ({ROUTED_MESSAGES_SQL}) r GROUP BY 1
"""

STREAM_FEED_METRICS_SQL = f"""
WITH r AS ({ROUTED_MESSAGES_SQL})
SELECT 'delivered_rows' AS metric, (SELECT count(*) FROM flight_feed) AS value
UNION ALL SELECT 'messages', count(*) FROM r
UNION ALL SELECT 'not_json_object', count(*) FILTER (WHERE NOT is_object) FROM r
UNION ALL SELECT 'flight_routed', count(*) FILTER (WHERE to_flights) FROM r
UNION ALL SELECT 'ticket_routed', count(*) FILTER (WHERE to_tickets) FROM r
UNION ALL SELECT 'both_routed', count(*) FILTER (WHERE to_flights AND to_tickets) FROM r
UNION ALL SELECT 'no_route', count(*) FILTER (WHERE is_object AND NOT to_flights AND NOT to_tickets) FROM r
UNION ALL SELECT 'flights_landed', count(*) FROM ({INGEST_FEED_FLIGHTS_SQL}) f
UNION ALL SELECT 'tickets_landed', count(*) FROM ({INGEST_FEED_TICKETS_SQL}) t
UNION ALL SELECT 'rejected', count(*) FROM ({INGEST_FEED_REJECTS_SQL}) j
"""

CLOSE_PASSENGER_LISTS_SQL = f"""
WITH m AS (SELECT * FROM ({DECODE_TICKET_MESSAGES_SQL}) t WHERE Flight_ID IS NOT NULL),
g AS (SELECT *, coalesce(publish_time - lag(publish_time) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM m
      WINDOW w AS (PARTITION BY Flight_ID ORDER BY publish_time, msg_id)),
n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY Flight_ID ORDER BY publish_time, msg_id) AS list FROM g)
SELECT Flight_ID, min(publish_time) AS opened, max(publish_time) AS closed, count(*) AS messages,
       count(DISTINCT (Passport_No, Citizenship)) FILTER (WHERE Passport_No IS NOT NULL) AS passengers
FROM n GROUP BY Flight_ID, list
"""
