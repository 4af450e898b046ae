"""Queries whose exact rows are open: checked by their laws and error bounds on the smallest folder."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerodeck.operators import feed as FD
from aerodeck.plans import entities as E
from aerodeck.plans import feed as FP
from aerodeck.plans import messages as M
from aerodeck.plans import reports as RP
from aerodeck.plans import sampling as SP


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_multiplex_round_trip(spark, root):
    feed = FP.feed(spark, root)
    msgs = M.multiplex_feed(spark, root)
    assert msgs.count() == feed.flights.count() + feed.tickets.count()
    back = msgs.select(F.monotonically_increasing_id().alias("msg_id"),
                       F.lit("2026-03-02 00:00:00").cast("timestamp_ntz").alias("publish_time"),
                       F.col("value").alias("payload"))
    again = FD.Feed(back)
    assert Counter(map(tuple, again.flights.collect())) == Counter(map(tuple, feed.flights.collect()))
    assert Counter(map(tuple, again.tickets.collect())) == Counter(map(tuple, feed.tickets.collect()))
    assert again.rejects.filter("route IS NULL").count() == 0


def test_publish_feed_writes_every_message_once(spark, root):
    published = M.publish_feed(spark, root)
    assert Counter(r.value for r in published.collect()) == Counter(r.value for r in M.multiplex_feed(spark, root).collect())


def test_approx_distinct_within_five_percent(spark, root):
    rows = RP.passenger_flight_rows(spark, root).filter(F.col("Departure_Time").isNotNull())
    exact = {r.day: r.n for r in rows.groupBy(F.to_date("Departure_Time").alias("day")).agg(
        F.count_distinct("Passport_No", "Citizenship").alias("n")).collect()}
    approx = {r.day: r.passengers for r in RP.approx_distinct_passengers_by_day(spark, root).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, root):
    rules = RP.check_flight_rules(spark, root).filter(F.col("duration_minutes").isNotNull())
    flights = FP.feed(spark, root).flights.select("Flight_ID", "Departure_airport", "Destination_airport")
    groups: dict = {}
    for r in rules.join(flights, "Flight_ID").collect():
        groups.setdefault((r.Departure_airport, r.Destination_airport), []).append(r.duration_minutes)
    got = {(r.Departure_airport, r.Destination_airport): r for r in RP.flight_duration_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].flights == n
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_sample_and_fill_shares(spark, root):
    people = E.people(spark, root)
    pool = Counter(r.Citizenship for r in people.collect())
    total = sum(pool.values())
    sample = SP.sample_passengers(spark, root).collect()
    n = len(sample)
    assert n == min(1000, total) and len({(r.Passport_No, r.Citizenship) for r in sample}) == n
    got = Counter(r.Citizenship for r in sample)
    for c, k in pool.items():
        p = k / total
        assert abs(got[c] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    fill = SP.fill_flights_with_passengers(spark, root).collect()
    t = len(fill)
    shares = Counter(r.Citizenship for r in fill)
    for c, k in pool.items():
        p = k / total
        assert abs(shares[c] / t - p) <= 0.01 + 4 * math.sqrt(p * (1 - p) / t)
    seats = Counter((r.Flight_ID, r.Seat_No) for r in fill)
    assert max(seats.values()) == 1
    per_flight = Counter((r.Flight_ID, r.Passport_No, r.Citizenship) for r in fill)
    assert max(per_flight.values()) == 1


def test_status_assignment_and_fleet(spark, root):
    labels = SP.assign_flight_status(spark, root).collect()
    assert len(labels) == FP.feed(spark, root).flights.count()
    fleet = SP.generate_fleet_aircraft(spark, root)
    declared = sum(r.Aircraft_Count for r in E.airlines(spark, root).collect() if r.Aircraft_Count and r.Aircraft_Count > 0)
    ids = [r.Aircraft_ID for r in fleet.collect()]
    assert sorted(int(i[2:]) for i in ids) == list(range(1, declared + 1))
