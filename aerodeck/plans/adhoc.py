"""Ad-hoc SQL over the eight tables: select, insert and delete.

``open_tables`` builds the eight tables from an input folder, writes them
as Parquet below a fresh folder and registers each under its table name
(as a temporary view over the files, so ``INSERT INTO`` works and nothing
leaks into the shared catalog). ``adhoc_sql`` runs user text with Spark SQL
and returns rows and column names, or the error. Parquet tables have no
``DELETE``; ``delete_where`` rewrites a table to a new folder keeping the
rows for which the predicate is not true (a null predicate keeps the row),
and refuses a delete that would leave child rows without their parent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodeck import schemas
from aerodeck.config import run_dir
from aerodeck.plans import entities as E
from aerodeck.plans.feed import feed
from aerodeck.sources.warehouse import conform


@dataclass
class SqlResult:
    """Rows and column names of a statement, or the error it raised."""

    columns: list[str]
    frame: DataFrame | None
    error: str | None = None


def open_tables(spark: SparkSession, root: str, location: str | None = None) -> str:
    """Write the eight tables from ``root`` below ``location`` and register them by name."""
    location = location or run_dir(spark, "adhoc_tables")
    f = feed(spark, root)
    frames = {
        "Airline": E.airlines(spark, root),
        "Airplane_Model": E.airplane_models(spark, root),
        "Aircraft": E.aircraft(spark, root),
        "Airport": E.airport_table(spark, root),
        "Flight": f.flights,
        "People": E.people(spark, root),
        "Staff": E.staff(spark, root),
        "Ticket": f.tickets,
    }
    for name, df in frames.items():
        path = f"{location}/{name}/v0"
        conform(df, schemas.TABLES[name]).write.mode("overwrite").parquet(path)
        register(spark, name, path)
    return location


def register(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{table}` USING parquet OPTIONS (path '{path}')")


def adhoc_sql(spark: SparkSession, text: str, args: dict | None = None) -> SqlResult:
    """Run one statement; errors are returned, not raised."""
    try:
        df = spark.sql(text, args=args) if args else spark.sql(text)
        return SqlResult(df.columns, df)
    except Exception as exc:  # the error text is part of the result
        return SqlResult([], None, f"{type(exc).__name__}: {exc}")


def delete_where(spark: SparkSession, table: str, predicate: str, location: str) -> DataFrame:
    """Delete rows of ``table`` where ``predicate`` is true; rows where it is null stay.

    The kept rows are written to a new version folder and the table name is
    pointed at it. Raises ``ValueError`` when a removed key still has child
    rows in another open table.
    """
    current = spark.table(table)
    doomed = F.coalesce(F.expr(predicate), F.lit(False))
    removed = current.filter(doomed)
    kept = current.filter(~doomed)
    for name, (child, ccols, parent, pcols) in schemas.FOREIGN_KEYS.items():
        if parent != table or not spark.catalog.tableExists(child):
            continue
        gone = removed.select(*pcols).join(kept.select(*pcols), pcols, "left_anti")
        cond = [spark.table(child)[c] == gone[p] for c, p in zip(ccols, pcols)]
        if spark.table(child).join(gone, cond, "left_semi").limit(1).count():
            raise ValueError(f"delete from {table} would orphan rows of {child} ({name})")
    version = f"{location}/{table}/v{spark.sql('SELECT uuid()').first()[0]}"
    kept.write.mode("overwrite").parquet(version)
    register(spark, table, version)
    return spark.table(table)


# ---- jobs over an input folder -------------------------------------------------
# The statements below stand for what a user types into the SQL box.
SELECT_EXAMPLE = """
SELECT f.Flight_Status, a.Airline_Name, count(*) AS tickets, count(DISTINCT t.Passport_No) AS passports
FROM Ticket t
JOIN Flight f ON t.Flight_ID = f.Flight_ID
LEFT JOIN Aircraft a ON f.Aircraft_ID = a.Aircraft_ID
GROUP BY f.Flight_Status, a.Airline_Name
"""
INSERT_EXAMPLE = "INSERT INTO Airline VALUES ('Harbour Test Air', 3), ('Harbour Test Air 2', NULL)"
DELETE_EXAMPLE = ("Staff", "Staff_ID > 10")


def adhoc_select(spark: SparkSession, root: str) -> DataFrame:
    """A user's join over the eight tables: tickets and passports per status and airline."""
    open_tables(spark, root)
    res = adhoc_sql(spark, SELECT_EXAMPLE)
    if res.error:
        raise RuntimeError(res.error)
    return res.frame


def adhoc_insert(spark: SparkSession, root: str) -> DataFrame:
    """Insert user rows into Airline and return the table with them kept."""
    open_tables(spark, root)
    res = adhoc_sql(spark, INSERT_EXAMPLE)
    if res.error:
        raise RuntimeError(res.error)
    return spark.table("Airline")


def adhoc_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete Staff rows matching a predicate; rows where it is null stay."""
    location = open_tables(spark, root)
    table, predicate = DELETE_EXAMPLE
    return delete_where(spark, table, predicate, location)
