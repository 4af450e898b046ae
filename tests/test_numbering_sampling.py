"""Numbering within groups and repeatable sampling: exact, and the same at any partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from aerodeck.operators import sampling as SM
from aerodeck.operators.numbering import number_rows


def _bookings(spark):
    rows = [("HOT", f"P{i:05d}", "AAA") for i in range(3000)]            # one group with most rows
    rows += [(f"F{i % 40}", f"Q{i:05d}", "BBB" if i % 3 else "bbb") for i in range(600)]
    rows += [(None, "Z1", "AAA"), (None, "Z0", "AAA")]                   # null group
    return spark.createDataFrame(rows, "Flight_ID string, Passport_No string, Citizenship string")


def _expected(rows):
    groups = defaultdict(list)
    for g, p, c in rows:
        groups[g].append((p, c))
    out = {}
    for g, items in groups.items():
        for n, (p, c) in enumerate(sorted(items), start=1):
            out[(g, p, c)] = n
    return out


def test_number_rows_matches_sorted_enumeration(spark):
    df = _bookings(spark)
    want = _expected([tuple(r) for r in df.collect()])
    for parts in (1, 3, 16):
        got = {(r.Flight_ID, r.Passport_No, r.Citizenship): r.n
               for r in number_rows(df.repartition(parts), ["Flight_ID"], ["Passport_No", "Citizenship"], partitions=parts).collect()}
        assert got == want


def test_global_numbering_is_gap_free(spark):
    df = spark.range(0, 2500).select(F.format_string("k%05d", "id").alias("k"))
    got = sorted(r.n for r in number_rows(df, [], ["k"], partitions=7).collect())
    assert got == list(range(1, 2501))


def test_numbering_is_exact_when_only_some_columns_are_read(spark):
    df = spark.range(0, 60_000).select(F.md5(F.col("id").cast("string")).alias("k"), F.rand(3).alias("extra"))
    numbered = number_rows(df, [], ["k"], partitions=7)
    assert numbered.select("n").distinct().count() == 60_000
    assert numbered.agg(F.min("n"), F.max("n")).first() == (1, 60_000)


def test_every_flight_is_filled_with_different_people(spark):
    people = spark.range(0, 30_000).select(
        F.format_string("P%06d", "id").alias("Passport_No"), F.lit("KVR").alias("Citizenship"), F.rand(5).alias("extra"))
    flights = spark.range(0, 40).select(F.format_string("F%d", "id").alias("Flight_ID"), F.lit(300).alias("seats"))
    filled = SM.fill_flights(flights, "seats", people, ["Passport_No", "Citizenship"], 42)
    counts = filled.groupBy("Flight_ID").agg(F.count("*"), F.countDistinct("Seat_No"), F.max("Seat_No"), F.countDistinct("Passport_No"))
    assert {tuple(r)[1:] for r in counts.collect()} == {(300, 300, 300, 300)} and counts.count() == 40


def test_sample_n_exact_and_repeatable(spark):
    people = spark.range(0, 5000).select(F.concat(F.lit("P"), F.col("id")).alias("Passport_No"),
                                         (F.col("id") % 5).cast("string").alias("Citizenship"))
    a = {tuple(r) for r in SM.sample_n(people.repartition(3), 700, ["Passport_No", "Citizenship"], 7).collect()}
    b = {tuple(r) for r in SM.sample_n(people.repartition(11), 700, ["Passport_No", "Citizenship"], 7).collect()}
    assert a == b and len(a) == 700
    shares = Counter(c for _, c in a)
    for c in "01234":  # each citizenship holds a fifth of the pool
        assert abs(shares[c] - 140) <= 4 * (700 * 0.2 * 0.8) ** 0.5 + 1
    small = SM.sample_n(people.limit(10), 700, ["Passport_No", "Citizenship"], 7)
    assert small.count() == 10


def test_weighted_assign_shares(spark):
    flights = spark.range(0, 20000).select(F.concat(F.lit("F"), F.col("id")).alias("Flight_ID"))
    labels = SM.weighted_assign(flights, "Flight_ID", SM.STATUS_WEIGHTS, 3)
    counts = Counter(r.status for r in labels.collect())
    n = 20000
    for status, w in SM.STATUS_WEIGHTS.items():
        assert abs(counts[status] / n - w) <= 4 * (w * (1 - w) / n) ** 0.5 + 0.002
    again = {tuple(r) for r in SM.weighted_assign(flights.repartition(5), "Flight_ID", SM.STATUS_WEIGHTS, 3).collect()}
    assert again == {tuple(r) for r in labels.collect()}
    uniform = Counter(r.status for r in SM.weighted_assign(flights, "Flight_ID", {"a": -1, "b": 0, "c": 0}, 1).collect())
    assert set(uniform) == {"a", "b", "c"}


def test_fill_flights_distinct_people_per_flight(spark):
    flights = spark.createDataFrame([("F1", 5), ("F2", 50), ("F3", 0), ("F4", None)], "Flight_ID string, cap int")
    pool = spark.createDataFrame([(f"P{i}", "AAA" if i % 2 else "BBB") for i in range(20)], "Passport_No string, Citizenship string")
    rows = SM.fill_flights(flights, "cap", pool, ["Passport_No", "Citizenship"], 9).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.Flight_ID].append(r)
    assert sorted(r.Seat_No for r in by["F1"]) == [1, 2, 3, 4, 5]
    assert len({(r.Passport_No, r.Citizenship) for r in by["F1"]}) == 5
    assert len(by["F2"]) == 20 and len({r.Passport_No for r in by["F2"]}) == 20  # pool smaller than capacity
    assert "F3" not in by and "F4" not in by


def test_expand_and_fleet_ids(spark):
    airlines = spark.createDataFrame([("A", 3), ("B", 0), ("C", None), ("D", 25001)], "Airline_Name string, Aircraft_Count int")
    models = spark.createDataFrame([("M1",), ("M2",)], "Model_ID string")
    fleet = SM.generate_fleet(airlines, models, 1)
    ids = [r.Aircraft_ID for r in fleet.collect()]
    assert len(ids) == 25004 and len(set(ids)) == 25004
    assert sorted(int(i[2:]) for i in ids) == list(range(1, 25005))
    assert all(len(i) >= 7 for i in ids)
    per = fleet.groupBy("Airline_Name").agg(F.min("fleet_ordinal"), F.max("fleet_ordinal"), F.count("*")).collect()
    assert sorted(tuple(r) for r in per) == [("A", 1, 3, 3), ("D", 1, 25001, 25001)]
    dates = fleet.agg(F.min("Manufactured_Date"), F.max("Manufactured_Date")).first()
    assert str(dates[0]) >= "1995-01-01" and str(dates[1]) <= "2022-12-31"
