"""CSV round trips, database slices and ad-hoc SQL over small made-up tables."""

from __future__ import annotations

import pytest

from aerodeck import schemas
from aerodeck.plans import adhoc
from aerodeck.sources.csv import csv_load_table, csv_scan, csv_sink


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    rows = [
        ("SYD", "Kingsford, \"Smith\" Intl", "AU", 2, "TBD"),
        ("WDH", "  Hosea Kutako", "NA", None, "TBD"),
        ("XXX", "Ünïcödé Ãirport", "", 0, "TBD"),
        ("YYY", None, None, 1, "TBD"),
        ("ZZZ", "x" * 300, "NZ", 3, "TBD"),
        ("MLN", "line\nbreak", "NZ", 3, "TBD"),
    ]
    df = spark.createDataFrame(rows, schemas.AIRPORT)
    csv_sink(df, f"{scratch}/airport.csv")
    back = csv_scan(spark, f"{scratch}/airport.csv", schema=schemas.AIRPORT)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_load_by_position_casts_whole_numbers(spark, scratch):
    path = f"{scratch}/models.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("IATA Code,Model,Passenger Capacity,Crew\n738,Tern 737,189.0,6\n77W,Big,2.5,x\n")
    out = {r.Model_ID: r for r in csv_load_table(spark, path, schemas.AIRPLANE_MODEL).collect()}
    assert out["Tern 737"].IATA_Code == "738" and out["Tern 737"].seats_qty == 189
    assert out["Big"].seats_qty is None and out["Big"].crew_seats_qty is None


def test_adhoc_select_insert_delete(spark, scratch):
    air = spark.createDataFrame([("A1", "Air A", "M1", None), ("A2", "Air B", "M1", None)], schemas.AIRCRAFT)
    staff = spark.createDataFrame([("P1", "AAA", 5, "Air A"), ("P2", "AAA", 20, "Air B"), ("P3", "AAA", None, "Air B")], schemas.STAFF)
    airline = spark.createDataFrame([("Air A", 1), ("Air B", 1)], schemas.AIRLINE)
    for name, df in [("Aircraft", air), ("Staff", staff), ("Airline", airline)]:
        path = f"{scratch}/{name}/v0"
        df.write.parquet(path)
        adhoc.register(spark, name, path)
    res = adhoc.adhoc_sql(spark, "SELECT Airline_Name, count(*) AS n FROM Staff GROUP BY Airline_Name")
    assert res.error is None and res.columns == ["Airline_Name", "n"]
    assert sorted(map(tuple, res.frame.collect())) == [("Air A", 1), ("Air B", 2)]
    bad = adhoc.adhoc_sql(spark, "SELECT nope FROM Staff")
    assert bad.frame is None and "nope" in bad.error
    assert adhoc.adhoc_sql(spark, "INSERT INTO Airline VALUES ('Air C', NULL)").error is None
    assert spark.table("Airline").count() == 3
    kept = adhoc.delete_where(spark, "Staff", "Staff_ID > 10", scratch)
    assert sorted(r.Passport_No for r in kept.collect()) == ["P1", "P3"]  # null predicate keeps P3
    with pytest.raises(ValueError):
        adhoc.delete_where(spark, "Airline", "Airline_Name = 'Air A'", scratch)  # Staff and Aircraft refer to it
    assert spark.table("Airline").count() == 3


def test_load_by_position_keeps_quotes_and_large_numbers(spark, scratch):
    from pyspark.sql import types as T

    from aerodeck.sources.csv import csv_load_table

    with open(f"{scratch}/in.csv", "w") as file:
        file.write('a,b,c\n"Big ""X"", wide",9007199254740993,2.0\nplain,,2.5\n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType()), T.StructField("n", T.IntegerType())])
    rows = [tuple(r) for r in csv_load_table(spark, f"{scratch}/in.csv", schema).collect()]
    assert rows == [('Big "X", wide', 9007199254740993, 2), ("plain", None, None)]
