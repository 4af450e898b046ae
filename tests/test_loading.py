"""Keyed loads: identical rows collapse, conflicting and null keys are quarantined."""

from __future__ import annotations

from aerodeck.operators.loading import keyed_load, typed
from aerodeck.schemas import AIRPLANE_MODEL


def test_keyed_load_splits_rows(spark):
    rows = [
        ("P1", "AAA", "x"), ("P1", "AAA", "x"),          # exact repeat: one row
        ("P2", "AAA", "x"), ("P2", "AAA", "y"),          # conflict: quarantined
        ("P3", "AAA", None), ("P3", "AAA", None),        # repeat with a null value
        ("P1", "aaa", "x"),                              # case matters in the key
        (None, "AAA", "z"),                              # null key part
    ]
    df = spark.createDataFrame(rows, "Passport_No string, Citizenship string, v string")
    loaded, quarantined = keyed_load(df, ["Passport_No", "Citizenship"])
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(
        [("P1", "AAA", "x"), ("P3", "AAA", None), ("P1", "aaa", "x")], key=str
    )
    q = sorted((r.Passport_No, r.v, r.reason) for r in quarantined.collect() if r.Passport_No)
    assert q == [("P2", "x", "conflicting_key"), ("P2", "y", "conflicting_key")]
    assert quarantined.filter("reason = 'null_key'").count() == 1


def test_positional_load_keeps_text_codes_and_whole_numbers(spark):
    raw = spark.createDataFrame(
        [("718", "Corvid 180", 180.0, 6.0), ("077", "M2", 2.5, None), ("72W", "M3", None, 7.0)],
        "code string, name string, cap double, crew double",
    )
    out = {r.Model_ID: r for r in typed(raw, AIRPLANE_MODEL, positional=True).collect()}
    assert out["Corvid 180"].IATA_Code == "718" and out["Corvid 180"].seats_qty == 180
    assert out["M2"].IATA_Code == "077" and out["M2"].seats_qty is None
    assert out["M3"].crew_seats_qty == 7
