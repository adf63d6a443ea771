"""Silver enrichment: parsed wall-clock times and the calendar columns derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripstack.functions.times import as_wallclock

TIME_COLUMNS = ("pickup_time", "dropoff_time", "trip_date", "pickup_month", "pickup_year")


def _type_of(df: DataFrame, name: str):
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    raise KeyError(f"column {name!r} not in {df.columns}")


def add_calendar_columns(df: DataFrame, time_col: str = "pickup_time") -> DataFrame:
    """Append trip_date, pickup_month and pickup_year, all from one parsed time, null together."""
    t = F.col(time_col)
    return df.withColumns(
        {"trip_date": F.to_date(t), "pickup_month": F.month(t), "pickup_year": F.year(t)}
    )


def enrich_trips(
    df: DataFrame,
    pickup_col: str = "tpep_pickup_datetime",
    dropoff_col: str = "tpep_dropoff_datetime",
) -> DataFrame:
    """Keep every row and column and append pickup_time, dropoff_time, trip_date, pickup_month, pickup_year.

    Text times are parsed by the wall-clock rule (unreadable text gives null);
    typed times are kept as wall-clock values. Nothing is filtered or repaired,
    so drop-offs before pickups, refunds and stray years pass through.
    """
    parsed = df.withColumns(
        {
            "pickup_time": as_wallclock(pickup_col, _type_of(df, pickup_col)),
            "dropoff_time": as_wallclock(dropoff_col, _type_of(df, dropoff_col)),
        }
    )
    return add_calendar_columns(parsed)


# Silver layout shared by both landed file layouts; the raw time columns are
# replaced by the parsed ones and every type is the wider of the two layouts.
_MERGED_FIELDS = (
    ("source_file", StringType()),
    ("VendorID", LongType()),
    ("pickup_time", TimestampNTZType()),
    ("dropoff_time", TimestampNTZType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", DoubleType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("payment_type", LongType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
)
MERGED_TRIP_SCHEMA = StructType([StructField(name, kind) for name, kind in _MERGED_FIELDS])


def to_merged_layout(
    df: DataFrame,
    pickup_col: str = "tpep_pickup_datetime",
    dropoff_col: str = "tpep_dropoff_datetime",
    schema: StructType = MERGED_TRIP_SCHEMA,
) -> DataFrame:
    """Project one landed layout onto the merged silver layout.

    Columns match by name with case ignored, are cast to the merged type, and
    are null where the layout lacks them.
    """
    by_lower = {name.lower(): name for name in df.columns}
    times = {
        "pickup_time": as_wallclock(pickup_col, _type_of(df, pickup_col)),
        "dropoff_time": as_wallclock(dropoff_col, _type_of(df, dropoff_col)),
    }
    cols = []
    for field in schema.fields:
        if field.name in times:
            value = times[field.name]
        elif field.name.lower() in by_lower:
            value = F.col(by_lower[field.name.lower()]).cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def merge_trip_layouts(*layouts: DataFrame) -> DataFrame:
    """Union trip files of different layouts into one silver frame with calendar columns."""
    merged = None
    for df in layouts:
        part = to_merged_layout(df)
        merged = part if merged is None else merged.unionByName(part)
    return add_calendar_columns(merged)
