"""Silver trips: enriched raw trip records in a lake table, and the table operations on them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions.trips import computed_total
from tripstack.operators.dedupe import deduplicate_trips as dedupe_rows
from tripstack.operators.enrich import enrich_trips, merge_trip_layouts
from tripstack.operators.quality import profile_columns
from tripstack.plans.common import namespace, raw_table, report
from tripstack.session import run_dir
from tripstack.sinks.files import export_trips_csv as write_trips_csv
from tripstack.sinks.files import read_trips_csv
from tripstack.sinks.tables import (
    Written,
    append_rows,
    delete_rows,
    describe_schema,
    replace_counted,
    replace_partition,
    replace_table,
    update_rows,
)
from tripstack.sources.files import scan_parquet, table_path

SILVER_TRIPS = "silver.trips"
SILVER_TRIPS_BY_MONTH = "silver.trips_by_month"
SILVER_TRIPS_DEDUPLICATED = "silver.trips_deduplicated"
SILVER_TRIPS_MERGED = "silver.trips_merged"
MONTH_PARTITIONING = ("pickup_year", "pickup_month")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver trips as computed from the raw trip records, before any write."""
    return enrich_trips(raw_table(spark, data_dir, "trip_records"))


def run_raw_to_silver(spark: SparkSession, source: str, table: str, root: str) -> Written:
    """Scan landed trip Parquet, enrich it, and replace ``table``; returns it with its row count.

    Reports the schema before and the count after the write. A read failure, or
    stored files that lack a row, raise before the table changes.
    """
    silver = enrich_trips(scan_parquet(spark, source))
    namespace(spark, table.split(".")[0])
    report(f"schema of {table}:\n{silver.schema.treeString()}")
    stored = replace_counted(silver, table, root)
    report(f"{table} holds {stored.rows} rows")
    return stored


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the silver trips table with every raw trip record, enriched."""
    return run_raw_to_silver(
        spark, table_path(data_dir, "trip_records"), SILVER_TRIPS, run_dir(spark, "raw_to_silver")
    ).table


def describe_silver_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table's columns, types and nullability, from the plan alone (no data is read)."""
    return describe_schema(silver_rows(spark, data_dir))


def silver_preview(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Any ``n`` silver rows, all columns, for a look before the write."""
    return silver_rows(spark, data_dir).limit(n)


def write_partitioned_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a silver table partitioned by pickup year and month; unparsed pickups share one null partition."""
    silver = silver_rows(spark, data_dir)
    namespace(spark, "silver")
    stored = replace_table(silver, SILVER_TRIPS_BY_MONTH, run_dir(spark, "write_partitioned_silver"), MONTH_PARTITIONING)
    return stored.select(*silver.columns)


def read_month(spark: SparkSession, table: str, year: int, month: int) -> DataFrame:
    """Rows of one pickup month; the filter prunes the scan to that partition."""
    return spark.table(table).where((F.col("pickup_year") == year) & (F.col("pickup_month") == month))


def first_half_year() -> Column:
    """Rows of the monthly files from January to June 2024."""
    months = [F.col("source_file").contains(f"yellow_tripdata_2024-{month:02d}/") for month in range(1, 7)]
    return reduce(or_, months)


def append_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the silver table from the January-June monthly files, then append every other file's rows."""
    silver = silver_rows(spark, data_dir)
    first = first_half_year()
    namespace(spark, "silver")
    replace_table(silver.where(first), SILVER_TRIPS, run_dir(spark, "append_trips"))
    return append_rows(silver.where(~first), SILVER_TRIPS).select(*silver.columns)


def _store_by_month(spark: SparkSession, silver: DataFrame, root: str) -> None:
    namespace(spark, "silver")
    replace_table(silver, SILVER_TRIPS_BY_MONTH, root, MONTH_PARTITIONING)


def update_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null totals from (fare + tip) + tolls; only the silver months that lack a total are written again."""
    root = run_dir(spark, "update_missing_totals")
    silver = silver_rows(spark, data_dir)
    _store_by_month(spark, silver, root)
    return fill_missing_totals(spark, SILVER_TRIPS_BY_MONTH, root).select(*silver.columns)


def delete_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete trips with a negative total from the silver months that hold any; null totals stay."""
    root = run_dir(spark, "delete_refunds")
    silver = silver_rows(spark, data_dir)
    _store_by_month(spark, silver, root)
    return drop_refunds(spark, SILVER_TRIPS_BY_MONTH, root).select(*silver.columns)


def fill_missing_totals(spark: SparkSession, table: str, root: str) -> DataFrame:
    return update_rows(spark, table, F.col("total_amount").isNull(), {"total_amount": computed_total()}, root)


def drop_refunds(spark: SparkSession, table: str, root: str) -> DataFrame:
    return delete_rows(spark, table, F.col("total_amount") < 0, root)


def maintain_trips(spark: SparkSession, table: str, landed: DataFrame, root: str) -> DataFrame:
    """Maintain an existing silver table: append ``landed`` trips, fill missing totals, then delete refunds.

    Each change works on what the one before left in the table.
    """
    append_rows(landed, table)
    fill_missing_totals(spark, table, root)
    return drop_refunds(spark, table, root)


def maintain_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first half year's trips by month, then maintain that table with all later files."""
    root = run_dir(spark, "maintain_silver_trips")
    silver = silver_rows(spark, data_dir)
    _store_by_month(spark, silver.where(first_half_year()), root)
    later = silver.where(~first_half_year())
    return maintain_trips(spark, SILVER_TRIPS_BY_MONTH, later, root).select(*silver.columns)


def silver_row_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, parsed pickups and rows with an unreadable time per landed file, counted in the stored table."""
    unread = [
        F.col(f"tpep_{when}_datetime").isNotNull() & F.col(f"{when}_time").isNull() for when in ("pickup", "dropoff")
    ]
    return (
        raw_to_silver(spark, data_dir)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows"),
            F.count("pickup_time").alias("parsed_pickups"),
            F.count_if(reduce(or_, unread)).alias("time_rejects"),
        )
    )


def overwrite_month_partition(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Rebuild one month of the partitioned silver table from its own rows with repeated trips removed."""
    root = run_dir(spark, "overwrite_month_partition")
    silver = silver_rows(spark, data_dir)
    namespace(spark, "silver")
    replace_table(silver, SILVER_TRIPS_BY_MONTH, root, MONTH_PARTITIONING)
    month_rows = dedupe_rows(read_month(spark, SILVER_TRIPS_BY_MONTH, year, month).select(*silver.columns))
    stored = replace_partition(month_rows, SILVER_TRIPS_BY_MONTH, {"pickup_year": year, "pickup_month": month}, root)
    return stored.select(*silver.columns)


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver trips with repeated trips (re-sent copies included) stored once."""
    silver = silver_rows(spark, data_dir)
    namespace(spark, "silver")
    stored = replace_table(dedupe_rows(silver), SILVER_TRIPS_DEDUPLICATED, run_dir(spark, "deduplicate_trips"))
    return stored.select(*silver.columns)


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver trips as header-first CSV and read the files back."""
    path = run_dir(spark, "export_trips_csv") + "/trips_csv"
    write_trips_csv(silver_rows(spark, data_dir), path)
    return read_trips_csv(spark, path)


def merged_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_trip_layouts(
        raw_table(spark, data_dir, "trip_records"), raw_table(spark, data_dir, "trip_records_typed")
    )


def merged_layouts_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a silver table holding both landed layouts, types widened, with derived time columns."""
    merged = merged_silver_rows(spark, data_dir)
    namespace(spark, "silver")
    stored = replace_table(merged, SILVER_TRIPS_MERGED, run_dir(spark, "merged_layouts_to_silver"))
    return stored.select(*merged.columns)


def zone_pair_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, median minutes and median distance between each pickup and drop-off zone, over both layouts.

    Minutes count only where both times are known and the drop-off is not before
    the pickup; they are wall-clock differences. A null zone is a zone of its own.
    """
    seconds = (F.col("dropoff_time") - F.col("pickup_time")).cast("interval second").cast("decimal(18,6)").cast("double")
    minutes = F.when(F.col("dropoff_time") >= F.col("pickup_time"), seconds / 60)
    return (
        merged_silver_rows(spark, data_dir)
        .groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count("*").alias("trips"),
            F.median(minutes).alias("median_minutes"),
            F.median("trip_distance").alias("median_distance"),
        )
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the silver trips: missing and distinct values, and the range of its numbers or times."""
    return profile_columns(silver_rows(spark, data_dir))
