"""The mixed message feed: routing, decoding and the keyed Flight and Ticket tables.

The feed is one row per delivered message (``msg_id``, ``publish_time``,
``payload``). A redelivered message repeats its row under the same
``msg_id``; a producer retry sends the same payload under a new ``msg_id``.

Routing follows key presence: a JSON object with the key ``Flight_Status``
goes to flights, one with ``Passport_No`` to tickets, one with both (legacy
wide messages) to both, and one with neither nowhere.

All functions are lazy DataFrame transformations. Decoding is a narrow,
whole-stage-compiled projection in the scan; redelivered messages are dropped
from the decoded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodeck.functions import json as J
from aerodeck.functions.times import parse_flight_time

FLIGHT_FIELDS = [
    "Flight_ID", "Flight_Status", "Aircraft_ID", "Destination_airport",
    "Departure_airport", "Departure_Time", "Arrival_Time",
]
TICKET_FIELDS = ["Passport_No", "Citizenship", "Seat_No", "Flight_ID"]
TEXT_FIELDS = FLIGHT_FIELDS + ["Passport_No", "Citizenship", "Seat_No"]

#: The key whose presence sends a message to a table, by routing flag.
ROUTES = {"to_flights": "Flight_Status", "to_tickets": "Passport_No"}


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``msg_id``; redelivered copies, which are equal, collapse before the shuffle where they meet."""
    return feed.select("msg_id", "publish_time", "payload").dropDuplicates(["msg_id"])


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add routing flags and the text-decoded fields ``m`` to each message.

    ``m`` is null unless the payload is exactly one JSON object.
    """
    payload, m = F.col("payload"), F.col("m")
    return J.with_decoded_fields(messages, "m", TEXT_FIELDS).select(
        *messages.columns,
        m.isNotNull().alias("is_object"),
        *[(m.isNotNull() & J.has_field(payload, m[key], key)).alias(route) for route, key in ROUTES.items()],
        "m",
    )


def routed(parsed: DataFrame, route: str) -> DataFrame:
    """The parsed messages with the flag ``route``; texts that cannot hold its key are dropped before they are parsed."""
    return parsed.filter(J.may_have_key(F.col("payload"), ROUTES[route]) & F.col(route))


def route_messages(feed: DataFrame) -> DataFrame:
    """Per distinct message: is it one JSON object, does it go to flights, to tickets."""
    return parse_messages(distinct_messages(feed)).select("msg_id", "is_object", "to_flights", "to_tickets")


def flight_messages(parsed: DataFrame) -> DataFrame:
    """Every flight-routed message decoded and typed; no deduplication by flight."""
    m = F.col("m")
    return routed(parsed, "to_flights").select(
        "msg_id",
        "publish_time",
        *[m[c].alias(c) for c in FLIGHT_FIELDS[:5]],
        parse_flight_time(m["Departure_Time"]).alias("Departure_Time"),
        parse_flight_time(m["Arrival_Time"]).alias("Arrival_Time"),
    )


def ticket_messages(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every ticket-routed message decoded, with the seat as an integer.

    ``seat_invalid`` marks a present, non-null seat that is not a whole
    number in the 32-bit range. The columns in ``keep`` pass through.
    """
    m = F.col("m")
    seat = J.seat_number(F.col("payload"), m["Seat_No"])
    return routed(parsed, "to_tickets").select(
        "msg_id",
        "publish_time",
        *[m[c].alias(c) for c in TICKET_FIELDS[:2]],
        seat.alias("Seat_No"),
        (m["Seat_No"].isNotNull() & seat.isNull()).alias("seat_invalid"),
        m["Flight_ID"].alias("Flight_ID"),
        *(keep or []),
    )


def flight_candidates(flights: DataFrame) -> DataFrame:
    """Flight messages that can land: a non-null Flight_ID."""
    return flights.filter(F.col("Flight_ID").isNotNull())


def first_flight_per_id(flights: DataFrame, provenance: bool = False) -> DataFrame:
    """The Flight table: per Flight_ID the earliest message (publish_time, then msg_id).

    An aggregate (not a window) so a Flight_ID carried by a large share of
    messages is reduced map-side before the shuffle. ``provenance`` keeps the
    winning message's ``publish_time`` and ``msg_id``.
    """
    w = F.min(F.struct("publish_time", "msg_id", *FLIGHT_FIELDS[1:])).alias("w")
    extra = [F.col("w.publish_time").alias("publish_time"), F.col("w.msg_id").alias("msg_id")] if provenance else []
    return flight_candidates(flights).groupBy("Flight_ID").agg(w).select(
        "Flight_ID", *[F.col("w")[c].alias(c) for c in FLIGHT_FIELDS[1:]], *extra
    )


def latest_flight_state(flights: DataFrame) -> DataFrame:
    """Per Flight_ID the latest message's fields, first and last sighting, update count."""
    w = F.max(F.struct("publish_time", "msg_id", *FLIGHT_FIELDS[1:])).alias("w")
    return (
        flight_candidates(flights)
        .groupBy("Flight_ID")
        .agg(w, F.min("publish_time").alias("first_seen"), F.count("msg_id").alias("updates"))
        .select(
            "Flight_ID",
            *[F.col("w")[c].alias(c) for c in FLIGHT_FIELDS[1:]],
            "first_seen",
            F.col("w.publish_time").alias("last_update"),
            "updates",
        )
    )


def ticket_candidates(tickets: DataFrame) -> DataFrame:
    """Ticket messages that can land: all four fields present and a valid seat."""
    cond = F.lit(True)
    for c in TICKET_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return tickets.filter(cond & ~F.col("seat_invalid"))


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """The Ticket table: one row per distinct (Passport_No, Citizenship, Seat_No, Flight_ID)."""
    return ticket_candidates(tickets).select(*TICKET_FIELDS).distinct()


def reject_reasons() -> Column:
    """Of a parsed message, an array of (route, reason) with a null reason where it can land.

    Reasons: ``not_json_object`` and ``no_route`` (route null),
    ``missing_flight_id`` (route flight), ``missing_field`` and ``bad_seat``
    (route ticket).
    """
    m = F.col("m")
    seat = J.seat_number(F.col("payload"), m["Seat_No"])
    missing = F.lit(False)
    for c in TICKET_FIELDS:
        missing = missing | m[c].isNull()
    null_route = F.when(~F.col("is_object"), F.lit("not_json_object")).when(
        ~F.col("to_flights") & ~F.col("to_tickets"), F.lit("no_route")
    )
    flight_reason = F.when(F.col("to_flights") & m["Flight_ID"].isNull(), F.lit("missing_flight_id"))
    ticket_reason = F.when(F.col("to_tickets") & missing, F.lit("missing_field")).when(
        F.col("to_tickets") & seat.isNull(), F.lit("bad_seat")
    )
    return F.array(
        F.struct(F.lit(None).cast("string").alias("route"), null_route.alias("reason")),
        F.struct(F.lit("flight").alias("route"), flight_reason.alias("reason")),
        F.struct(F.lit("ticket").alias("route"), ticket_reason.alias("reason")),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Every (message, route) that cannot land, with a reason."""
    return (
        parsed.select("msg_id", "publish_time", "payload", F.explode(reject_reasons()).alias("r"))
        .filter(F.col("r.reason").isNotNull())
        .select("msg_id", "publish_time", F.col("r.route").alias("route"), F.col("r.reason").alias("reason"), "payload")
    )


def landing_rows(parsed: DataFrame) -> DataFrame:
    """One row for each table a parsed message goes to: ``table_name`` Flight, Ticket or Rejected.

    All have the same columns, those of the other tables null. A message with
    both routes gives a row for each, one that can't land in a keyed table also
    a rejected row with ``route``, ``reason`` and ``payload``. Every payload is
    decoded once, however many tables it goes to.
    """
    m = F.col("m")
    seat = J.seat_number(F.col("payload"), m["Seat_No"])
    land = lambda name: F.struct(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("route"), F.lit(None).cast("string").alias("reason"))
    refused = F.transform(
        F.filter(reject_reasons(), lambda r: r["reason"].isNotNull()),
        lambda r: F.struct(F.lit("Rejected").alias("table_name"), r["route"].alias("route"), r["reason"].alias("reason")),
    )
    landed = F.array_compact(F.array(F.when(F.col("to_flights"), land("Flight")), F.when(F.col("to_tickets"), land("Ticket"))))
    rows = parsed.select("*", F.inline(F.concat(landed, refused)))
    flight, ticket, rejected = (F.col("table_name") == t for t in ("Flight", "Ticket", "Rejected"))
    return rows.select(
        "table_name",
        F.when(~rejected, m["Flight_ID"]).alias("Flight_ID"),
        *[F.when(flight, m[c]).alias(c) for c in FLIGHT_FIELDS[1:5]],
        *[F.when(flight, parse_flight_time(m[c])).alias(c) for c in FLIGHT_FIELDS[5:]],
        *[F.when(ticket, m[c]).alias(c) for c in TICKET_FIELDS[:2]],
        F.when(ticket, seat).alias("Seat_No"),
        "route", "reason", F.when(rejected, F.col("payload")).alias("payload"),
    )


class Feed:
    """Lazily derived views of one feed DataFrame.

    Payloads are decoded in the scan and never shuffled, but for those of
    rejects. Redelivered messages repeat their row, so the decoded rows repeat too
    and collapse before the shuffle where they meet. The keyed Flight and Ticket
    tables are the same with or without them.
    """

    def __init__(self, feed: DataFrame):
        self.raw = feed.select("msg_id", "publish_time", "payload")
        self.delivered = parse_messages(self.raw)

    @property
    def parsed(self) -> DataFrame:
        """Each message once with its payload."""
        return parse_messages(distinct_messages(self.raw))

    @property
    def routes(self) -> DataFrame:
        return self.delivered.select("msg_id", "is_object", "to_flights", "to_tickets").distinct()

    @property
    def flight_messages(self) -> DataFrame:
        return flight_messages(self.delivered).distinct()

    @property
    def ticket_messages(self) -> DataFrame:
        return ticket_messages(self.delivered).distinct()

    @property
    def flights(self) -> DataFrame:
        return first_flight_per_id(flight_messages(self.delivered))

    @property
    def tickets(self) -> DataFrame:
        return distinct_tickets(ticket_messages(self.delivered))

    @property
    def rejects(self) -> DataFrame:
        return rejects(self.delivered).distinct()
