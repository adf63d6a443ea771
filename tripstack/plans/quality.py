"""Checks on trips: raw files before they reach silver, files sent twice, and fares that look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators import quality
from tripstack.operators.enrich import enrich_trips
from tripstack.operators.fares import estimated_fare, learn_fares
from tripstack.operators.resends import files_by_trips, shared_trips
from tripstack.plans.common import raw_table
from tripstack.plans.silver import merged_silver_rows, silver_rows
from tripstack.session import run_dir


def recompute_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip's stored total beside the total recomputed from its parts."""
    return quality.recompute_total(raw_table(spark, data_dir, "trip_records"))


def trip_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose pickup or drop-off text is present but cannot be read as a time."""
    return quality.trip_time_rejects(raw_table(spark, data_dir, "trip_records"))


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly trip file, trips whose pickup day lies outside the file's month."""
    return quality.out_of_period(enrich_trips(raw_table(spark, data_dir, "trip_records")))


def resent_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trip files, of either layout, that share trips, to catch deliveries sent twice."""
    path = run_dir(spark, "resent_file_pairs") + "/file_sets"
    merged = merged_silver_rows(spark, data_dir).drop("trip_date", "pickup_month", "pickup_year")
    files_by_trips(merged).write.parquet(path)
    return shared_trips(spark.read.parquet(path))


def fare_estimates(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    """Every trip of one pickup month beside the fare that trips before that month would make one expect."""
    silver = silver_rows(spark, data_dir)
    start = F.make_timestamp_ntz(*map(F.lit, (year, month, 1, 0, 0, 0)))
    model = learn_fares(silver.where(F.col("pickup_time") < start))
    return silver.where((F.col("pickup_year") == year) & (F.col("pickup_month") == month)).select(
        "source_file",
        "VendorID",
        "pickup_time",
        "dropoff_time",
        "passenger_count",
        "trip_distance",
        "PULocationID",
        "DOLocationID",
        "fare_amount",
        estimated_fare(model).alias("estimated_fare"),
    )
