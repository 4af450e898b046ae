"""Small building blocks: table creation, key splits, sequential ids, JSON decoding, observed streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerodeck import schemas
from aerodeck.functions.json import decode_json
from aerodeck.operators.numbering import assign_sequential_ids
from aerodeck.sources.warehouse import create_tables


def test_create_tables_register_typed_empty_tables(spark, scratch):
    paths = create_tables(spark, f"{scratch}/db")
    assert set(paths) == set(schemas.TABLES)
    assert spark.table("Flight").schema == schemas.FLIGHT and spark.table("Flight").count() == 0
    spark.sql("INSERT INTO Airline VALUES ('Air A', 3)")
    assert [tuple(r) for r in spark.table("Airline").collect()] == [("Air A", 3)]


def test_sequential_ids_do_not_truncate(spark):
    df = spark.range(0, 100001).select(F.col("id").alias("k"))
    ids = assign_sequential_ids(df, ["k"], out="Aircraft_ID")
    got = {r.k: r.Aircraft_ID for r in ids.filter("k IN (0, 99998, 100000)").collect()}
    assert got == {0: "AC00001", 99998: "AC99999", 100000: "AC100001"}


def test_decode_json_from_bytes(spark):
    df = spark.createDataFrame([(bytearray(b'{"Flight_ID": "F1", "Seat_No": 3}'),)], "value binary")
    out = decode_json(df, "Flight_ID string, Seat_No int").collect()
    assert [tuple(r) for r in out] == [("F1", 3)]
