"""The relational datamart that serves the gold daily statistics.

The datamart table is declared with ``trip_date`` as its primary key, a 32-bit
``total_trips`` and an ``updated_at`` load time. Loading checks the key, the
count range and the columns of the table first and fails before touching it, then
truncates and inserts so the declared layout survives (a plain overwrite would
drop and recreate the table without its key).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INT32_MAX = 2**31 - 1


class DatamartLoadError(RuntimeError):
    """The rows break the datamart's declared layout; nothing was written."""


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC table: connection URL, table name and connection properties (user, password, driver)."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


def write_jdbc(df: DataFrame, target: JdbcTarget, truncate: bool = False) -> None:
    """Replace all rows of the JDBC table with ``df``.

    Without ``truncate`` Spark drops and recreates the table from the frame's
    schema; with it the table and its declared constraints stay.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true" if truncate else "false")
        .jdbc(target.url, target.table, properties=dict(target.properties))
    )


def check_day_key(df: DataFrame, key: str = "trip_date", count_col: str = "total_trips") -> None:
    """Fail unless every key is non-null and unique and every count fits in 32 bits."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(key).alias("keyed"),
        F.count_distinct(key).alias("distinct_keys"),
        F.max(count_col).alias("max_count"),
    ).first()
    problems = []
    if row["keyed"] != row["rows"]:
        problems.append(f"{row['rows'] - row['keyed']} row(s) with a null {key}")
    if row["distinct_keys"] != row["keyed"]:
        problems.append(f"{row['keyed'] - row['distinct_keys']} repeated {key} value(s)")
    if row["max_count"] is not None and row["max_count"] > INT32_MAX:
        problems.append(f"{count_col} {row['max_count']} exceeds the 32-bit range")
    if problems:
        raise DatamartLoadError("datamart load refused: " + "; ".join(problems))


def datamart_rows(df: DataFrame) -> DataFrame:
    """Gold rows in the datamart's declared layout, stamped with the load time."""
    return df.select(
        "trip_date",
        F.col("total_trips").cast("int").alias("total_trips"),
        "avg_fare",
        "max_fare",
        "total_revenue",
        F.current_timestamp().alias("updated_at"),
    )


def jdbc_columns(spark: SparkSession, target: JdbcTarget) -> StructType:
    """The columns of an existing JDBC table; no rows are read."""
    return spark.read.jdbc(target.url, target.table, properties=dict(target.properties)).schema


def check_layout(declared: StructType, rows: DataFrame) -> None:
    """Fail unless the table has exactly the columns of ``rows``, names regardless of case, in any order."""
    there = {f.name.lower(): f.dataType.simpleString() for f in declared}
    wanted = {f.name.lower(): f.dataType.simpleString() for f in rows.schema}
    if there != wanted:
        raise DatamartLoadError(f"datamart load refused: the table has columns {there}, the rows {wanted}")


def publish_datamart(df: DataFrame, target: JdbcTarget, columns=jdbc_columns, write=write_jdbc) -> DataFrame:
    """Check the day key and the table's columns, then replace the datamart's rows in one load.

    Returns the rows that were loaded. There is one row per day, so they are
    cached rather than computed twice and written from one partition, which makes
    the insert a single transaction. ``columns`` and ``write`` reach the database.
    """
    rows = datamart_rows(df).coalesce(1).persist()
    check_day_key(df)
    check_layout(columns(df.sparkSession, target), rows)
    write(rows, target, truncate=True)
    return rows
