"""Streams into a database: restarts, replayed batches and odd payloads, on made-up messages."""

from __future__ import annotations

import datetime as dt
from aerodeck.operators import feed as FD

FLIGHT = '{"Flight_ID": "%s", "Flight_Status": "%s", "Departure_airport": "SYD", "Departure_Time": "2026-03-02 10:00"}'
TICKET = '{"Passport_No": "%s", "Citizenship": "AAA",\n "Seat_No": %s,\r\n "Flight_ID": "%s"}'


def test_landing_rows_agree_with_the_separate_views(spark):
    payloads = [FLIGHT % ("F1", "Delayed"), TICKET % ("P1", 1, "F1"), TICKET % ("P1", -1, "F1"), "[]", '{"Flight_Status": 1, "Passport_No": null}']
    messages = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], "msg_id long, publish_time timestamp_ntz, payload string")
    parsed = FD.parse_messages(messages)
    rows, bag = FD.landing_rows(parsed), lambda df: sorted(map(tuple, df.collect()), key=str)
    assert bag(rows.where("table_name = 'Flight'").select(*FD.FLIGHT_FIELDS)) == bag(FD.flight_messages(parsed).select(*FD.FLIGHT_FIELDS))
    assert bag(rows.where("table_name = 'Ticket'").select(*FD.TICKET_FIELDS)) == bag(FD.ticket_messages(parsed).select(*FD.TICKET_FIELDS))
    assert bag(rows.where("table_name = 'Rejected'").select("route", "reason", "payload")) == bag(FD.rejects(parsed).select("route", "reason", "payload"))
