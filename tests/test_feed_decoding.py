"""Routing and decoding of feed messages, checked against Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import re

from aerodeck.operators import feed as FD
from aerodeck.plans.quality import check_flight_columns, check_ticket_columns

# Made-up messages for the test, including malformed and oddly shaped ones.
PAYLOADS = [
    '{"Flight_ID": "QZ1", "Flight_Status": "Boarding", "Aircraft_ID": "AC00042", "Destination_airport": "KEF", '
    '"Departure_airport": "SYD", "Departure_Time": "2024-05-07 12:20", "Arrival_Time": "2024-05-07 21:20"}',
    '{"Passport_No": "P1", "Citizenship": "AUS", "Seat_No": 1, "Flight_ID": "QZ1"}',
    '{"Passport_No": "P2", "Citizenship": "AUS", "Seat_No": "12", "Flight_ID": "QZ1"}',
    '{"Passport_No": "P3", "Citizenship": "AUS", "Seat_No": "12A", "Flight_ID": "QZ1"}',
    '{"Passport_No": "P4", "Citizenship": "AUS", "Seat_No": 12.5, "Flight_ID": "QZ1"}',
    '{"Passport_No": "P5", "Citizenship": "AUS", "Seat_No": true, "Flight_ID": "QZ1"}',
    '{"Passport_No": "P6", "Citizenship": "AUS", "Seat_No": -5, "Flight_ID": "QZ1"}',
    '{"Passport_No": "P7", "Citizenship": "AUS", "Seat_No": "-5", "Flight_ID": "QZ1"}',
    '{"Passport_No": "P8", "Citizenship": "AUS", "Seat_No": 99999999999, "Flight_ID": "QZ1"}',
    '{"Passport_No": "P9", "Citizenship": "AUS", "Seat_No": "0012", "Flight_ID": "QZ1"}',
    '{"Passport_No": "P10", "Seat_No": null, "Flight_ID": "QZ1"}',
    '{"Flight_ID": "W1", "Flight_Status": "Landed", "Passport_No": "P11", "Citizenship": "NZL", "Seat_No": 3}',
    '{"Flight_Status": null, "Flight_ID": "N1"}',
    '{"flight_status": "Landed", "Flight_ID": "C1"}',
    '{"Flight_ID": "T1", "Flight_Status": "Delayed", "Departure_Time": "2026-02-30 10:00", '
    '"Arrival_Time": "2026-03-02T10:00:00"}',
    '{"Flight_ID": "T2", "Flight_Status": "Delayed", "Departure_Time": " 2026-03-02 10:00", '
    '"Arrival_Time": "2026-03-02 10:00:07"}',
    '{"Flight_ID": "T3", "Flight_Status": "Delayed", "Departure_Time": "2026-03-02T10:00", "Arrival_Time": 20260302}',
    '{\n  "Flight_ID": "PP1",\n  "Flight_Status": "En Route"\n}',
    '{"Flight_ID": "D1", "Flight_Status": "Boarding", "Flight_ID": "D2"}',
    '{"a": 1} trailing',
    '{"a": 1}{"b": 2}',
    "{'Flight_Status': 'Landed'}",
    '{"Passport_No": "X", "Seat_No": 3,}',
    '{"Passport_No": "Y", "Citizenship',
    "42",
    "null",
    "[]",
    "",
    "{}",
    '{"type": "heartbeat", "seq": 1}',
    "Flight_ID=QZ1;Status=Landed",
]


def _feed(spark):
    rows = [(i, dt.datetime(2026, 3, 2, 10, 0, i % 60), p) for i, p in enumerate(PAYLOADS)]
    rows += rows[:3]  # redelivered copies
    return spark.createDataFrame(rows, "msg_id long, publish_time timestamp_ntz, payload string")


def _py(p):
    try:
        o = json.loads(p)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _seat(o):
    s = o.get("Seat_No")
    seat = None
    if isinstance(s, int) and not isinstance(s, bool):
        seat = s
    elif isinstance(s, str) and re.fullmatch(r"[0-9]+", s, re.ASCII):
        seat = int(s)
    if seat is not None and not (-(2**31) <= seat < 2**31):
        seat = None
    return seat, (s is not None and seat is None)


def _time(v):
    if not isinstance(v, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})", v
    ):
        return None
    for f in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return dt.datetime.strptime(v.replace("T", " "), f)
        except ValueError:
            pass
    return None


def test_routes_match_python(spark):
    feed = FD.Feed(_feed(spark))
    got = {r.msg_id: (r.is_object, r.to_flights, r.to_tickets) for r in feed.routes.collect()}
    assert len(got) == len(PAYLOADS)
    for i, p in enumerate(PAYLOADS):
        o = _py(p)
        want = (o is not None, o is not None and "Flight_Status" in o, o is not None and "Passport_No" in o)
        assert got[i] == want, p


def test_flight_and_ticket_fields_match_python(spark):
    feed = FD.Feed(_feed(spark))
    flights = {r.msg_id: r for r in feed.flight_messages.collect()}
    tickets = {r.msg_id: r for r in feed.ticket_messages.collect()}
    for i, p in enumerate(PAYLOADS):
        o = _py(p)
        if o is not None and "Flight_Status" in o:
            r = flights.pop(i)
            for c in ["Flight_ID", "Flight_Status", "Aircraft_ID", "Destination_airport", "Departure_airport"]:
                assert r[c] == _text(o.get(c)), (p, c)
            assert r.Departure_Time == _time(o.get("Departure_Time")), p
            assert r.Arrival_Time == _time(o.get("Arrival_Time")), p
        if o is not None and "Passport_No" in o:
            r = tickets.pop(i)
            seat, invalid = _seat(o)
            assert (r.Seat_No, r.seat_invalid) == (seat, invalid), p
            assert (r.Passport_No, r.Citizenship, r.Flight_ID) == tuple(
                _text(o.get(c)) for c in ["Passport_No", "Citizenship", "Flight_ID"]
            )
    assert not flights and not tickets


def test_rejects_and_tables(spark):
    feed = FD.Feed(_feed(spark))
    rejects = {(r.msg_id, r.route): r.reason for r in feed.rejects.collect()}
    idx = {p: i for i, p in enumerate(PAYLOADS)}
    assert rejects[(idx["42"], None)] == "not_json_object"
    assert rejects[(idx["{}"], None)] == "no_route"
    # a null status still routes to flights, and a flight with an id lands
    assert (idx['{"Flight_Status": null, "Flight_ID": "N1"}'], "flight") not in rejects
    assert not any(k[0] == idx['{\n  "Flight_ID": "PP1",\n  "Flight_Status": "En Route"\n}'] for k in rejects)
    assert rejects[(idx[PAYLOADS[3]], "ticket")] == "bad_seat"
    assert rejects[(idx[PAYLOADS[10]], "ticket")] == "missing_field"
    # a wide message without Citizenship fails on the ticket route only
    wide = idx[PAYLOADS[11]]
    assert (wide, "flight") not in rejects and (wide, "ticket") not in rejects
    tickets = {tuple(r) for r in feed.tickets.collect()}
    assert ("P2", "AUS", 12, "QZ1") in tickets and ("P6", "AUS", -5, "QZ1") in tickets
    assert all(t[0] not in ("P3", "P4", "P5", "P7", "P8") for t in tickets)
    flights = {r.Flight_ID: r for r in feed.flights.collect()}
    assert flights["D2"].Flight_Status == "Boarding"  # duplicate keys: the last value wins
    assert "C1" not in flights


def test_first_flight_wins_by_publish_time_then_msg_id(spark):
    rows = [
        (3, dt.datetime(2026, 3, 2, 10, 5), '{"Flight_ID": "F", "Flight_Status": "Delayed"}'),
        (2, dt.datetime(2026, 3, 2, 10, 1), '{"Flight_ID": "F", "Flight_Status": "Boarding"}'),
        (1, dt.datetime(2026, 3, 2, 10, 1), '{"Flight_ID": "F", "Flight_Status": "Cancelled"}'),
        (4, dt.datetime(2026, 3, 2, 10, 9), '{"Flight_ID": "F", "Flight_Status": "Landed"}'),
    ]
    df = spark.createDataFrame(rows, "msg_id long, publish_time timestamp_ntz, payload string")
    feed = FD.Feed(df)
    assert [r.Flight_Status for r in feed.flights.collect()] == ["Cancelled"]
    latest = FD.latest_flight_state(feed.flight_messages).collect()[0]
    assert latest.Flight_Status == "Landed" and latest.updates == 4
    assert latest.first_seen == dt.datetime(2026, 3, 2, 10, 1)


def test_redelivered_copies_change_nothing(spark, data_dir):
    from collections import Counter

    from aerodeck.sources.tables import read_input

    raw = read_input(spark, f"{data_dir}/sf0.001", "flight_feed")
    a, b = FD.Feed(raw), FD.Feed(raw.union(raw))
    for view in ("routes", "flight_messages", "ticket_messages", "flights", "tickets", "rejects"):
        assert Counter(map(tuple, getattr(a, view).collect())) == Counter(map(tuple, getattr(b, view).collect())), view


def test_keyed_tables_are_built_without_shuffling_payloads(spark, data_dir):
    from aerodeck.sources.tables import read_input

    feed = FD.Feed(read_input(spark, f"{data_dir}/sf0.001", "flight_feed"))
    for table in (feed.flights, feed.tickets):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert "Deduplicate" not in plan and "msg_id" not in plan.split("Aggregate [")[1].split("]")[0]


def test_text_after_the_object_and_final_line_breaks_are_refused(spark):
    # Made-up messages for the test, damaged on purpose.
    good = '{"Flight_Status": "Landed", "Flight_ID": "A", "Departure_Time": "2026-03-02 10:00\\n"}'
    seat = '{"Passport_No": "P", "Citizenship": "C", "Flight_ID": "A", "Seat_No": "12\\n"}'
    payloads = [good, good + "]", good + "] junk", good + ",", good + "," + good, seat]
    rows = [(i, dt.datetime(2026, 3, 2), p) for i, p in enumerate(payloads)]
    feed = FD.Feed(spark.createDataFrame(rows, "msg_id long, publish_time timestamp_ntz, payload string"))
    assert {r.msg_id for r in feed.routes.collect() if r.is_object} == {0, 5}
    assert [r.Departure_Time for r in feed.flight_messages.collect()] == [None]
    assert [(r.Seat_No, r.seat_invalid) for r in feed.ticket_messages.collect()] == [(None, True)]


def test_raw_time_only_for_json_strings(spark, scratch):
    from aerodeck.plans.feed import normalize_flight_times

    rows = [(1, dt.datetime(2026, 3, 2), '{"Flight_ID": "T3", "Flight_Status": "Delayed", '
                                         '"Departure_Time": "2026-03-02T10:00", "Arrival_Time": 20260302}')]
    spark.createDataFrame(rows, "msg_id long, publish_time timestamp_ntz, payload string").write.parquet(
        f"{scratch}/flight_feed.parquet")
    got = {r.field: (r.raw, r.ts) for r in normalize_flight_times(spark, scratch).collect()}
    assert got == {"Departure_Time": ("2026-03-02T10:00", None), "Arrival_Time": (None, None)}


def test_payload_is_one_whole_object_with_the_key(spark):
    # Made-up payloads for the test: closing brackets that end an array early, and a key written with an escape.
    cases = {
        '{"Passport_No": "A"}]} {"b": [1': False, '{"Passport_No": "A"}]': False, '{"Passport_No": "A"},0]}': False,
        '{"Passport_No": "A"}, {"Passport_No": "B"}': False, '[{"Passport_No": "A"}]': False,
        ' {"Passport_No": "A", "seats": [1, 2]} ': True, '{"Passport\\u005fNo": null}': True, '{"Passport_No": null}': True,
        '{"note": "Passport_No", "seat": "\\u0041"}': False,
    }
    rows = [(i, dt.datetime(2026, 3, 2), p) for i, p in enumerate(cases)]
    feed = FD.Feed(spark.createDataFrame(rows, "msg_id long, publish_time timestamp_ntz, payload string"))
    assert {r.msg_id for r in feed.ticket_messages.collect()} == {i for i, routed in enumerate(cases.values()) if routed}


def test_column_checks_parse_each_payload_once(spark, scratch):
    _feed(spark).write.parquet(f"{scratch}/flight_feed.parquet")
    for check in (check_ticket_columns, check_flight_columns):
        plan = check(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("(columnNameOfCorruptRecord,_malformed)") == 1
