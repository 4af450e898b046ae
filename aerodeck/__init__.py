"""aerodeck: airport-operations data processing on Apache Spark.

The package turns raw airport, fleet and people lists plus a mixed JSON
message feed of flights and tickets into typed tables, checks them, and
answers flight-board, manifest, lookup and reporting queries. Everything is
expressed with DataFrames, Spark SQL and Structured Streaming so that the
same code runs on a laptop and on a large cluster.

Layout:

* ``schemas``      declared table and input schemas, key and width rules
* ``sources``      readers and writers: Parquet inputs, CSV, JDBC, streams
* ``functions``    column-level helpers: JSON decoding, times, hashing, rule checks
* ``operators``    DataFrame -> DataFrame building blocks
* ``plans``        named jobs that read the input folder and compose operators
* ``streaming``    Structured Streaming ingest and stream reports
"""

__all__ = ["schemas", "sources", "functions", "operators", "plans", "streaming"]
