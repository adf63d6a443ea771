"""Checks on raw trip records: recomputed totals, unreadable times, trips outside their file's month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, NumericType, TimestampNTZType, TimestampType

from tripstack.functions.times import wallclock
from tripstack.functions.trips import computed_total

MONTHLY_FILE = r"yellow_tripdata_(\d{4})-(\d{2})"


def recompute_total(df: DataFrame) -> DataFrame:
    """Stored parts and total beside (fare + tip) + tolls recomputed in double arithmetic."""
    return df.select(
        "source_file",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
        computed_total().alias("computed_total"),
    )


def trip_time_rejects(
    df: DataFrame, pickup_col: str = "tpep_pickup_datetime", dropoff_col: str = "tpep_dropoff_datetime"
) -> DataFrame:
    """Rows whose pickup or drop-off text is present but unreadable, with which one failed.

    A null text is missing, not rejected. The texts are returned as stored.
    """
    pickup, dropoff = F.col(pickup_col), F.col(dropoff_col)
    bad_pickup = pickup.isNotNull() & wallclock(pickup).isNull()
    bad_dropoff = dropoff.isNotNull() & wallclock(dropoff).isNull()
    bad_field = (
        F.when(bad_pickup & bad_dropoff, "both").when(bad_pickup, "pickup").when(bad_dropoff, "dropoff")
    )
    return (
        df.select("source_file", pickup_col, dropoff_col, bad_field.alias("bad_field"))
        .where(F.col("bad_field").isNotNull())
    )


def out_of_period(enriched: DataFrame) -> DataFrame:
    """Per monthly trip file, trips with a pickup day, how many fall outside the file's month, and their range.

    Only files whose name carries ``yellow_tripdata_<yyyy>-<MM>`` are reported.
    """
    year_text = F.regexp_extract("source_file", MONTHLY_FILE, 1)
    month_text = F.regexp_extract("source_file", MONTHLY_FILE, 2)
    day = F.col("trip_date")
    outside = day.isNotNull() & (
        (F.year(day) != year_text.cast("int")) | (F.month(day) != month_text.cast("int"))
    )
    return (
        enriched.where(year_text != "")
        .select(
            "source_file",
            F.concat(year_text, F.lit("-"), month_text).alias("file_month"),
            day.alias("trip_date"),
            outside.alias("outside"),
        )
        .groupBy("source_file", "file_month")
        .agg(
            F.count("trip_date").alias("trips"),
            F.count_if("outside").alias("out_of_period"),
            F.min(F.when(F.col("outside"), F.col("trip_date"))).alias("first_out"),
            F.max(F.when(F.col("outside"), F.col("trip_date"))).alias("last_out"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: missing and exact distinct values, and the range of numbers or times.

    Texts count as different when any character differs, numbers by value. Every
    value is first counted under its column, with partial sums before the
    shuffle, so a value that fills a column costs one row per map partition.
    """
    cells = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        number = value.cast("double") if isinstance(field.dataType, NumericType) else F.lit(None).cast("double")
        is_time = isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))
        # Adding zero turns minus zero into zero, which is the same number.
        text = (value + F.lit(0).cast(field.dataType) if isinstance(field.dataType, FractionalType) else value).cast("string")
        cells.append(
            F.struct(
                F.lit(field.name).alias("column"),
                text.alias("value"),
                number.alias("number"),
                (value if is_time else F.lit(None)).cast("timestamp_ntz").alias("time"),
            )
        )
    counted = (
        df.select(F.inline(F.array(*cells))).groupBy("column", "value", "number", "time").agg(F.count("*").alias("rows"))
    )
    found = counted.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    names = df.sparkSession.createDataFrame([(name,) for name in df.columns], "column string")
    return names.join(found, "column", "left").fillna(0, ["nulls", "distinct_values"])
