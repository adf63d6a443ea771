"""CSV drops from the trip simulator: quarantine, typed silver rows, and columnar copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions.text import as_number
from tripstack.functions.times import year_first
from tripstack.operators.dedupe import deduplicate_trips
from tripstack.operators.enrich import MERGED_TRIP_SCHEMA, enrich_trips, merge_trip_layouts
from tripstack.plans.common import namespace, raw_table, report
from tripstack.session import run_dir
from tripstack.sinks.files import file_key, qualified_uri, write_objects
from tripstack.sinks.tables import replace_counted, replace_table
from tripstack.sources.csv_drops import (
    TRIP_CSV_COLUMNS,
    classify_csv_lines,
    parquet_name_for,
    parse_csv_records,
    rejected_csv_lines,
    rejects,
    store_csv_lines,
    typed_records,
)
from tripstack.sources.files import scan_csv, scan_parquet

SILVER_CSV_TRIPS = "silver.csv_trips"
QUARANTINE_CSV_LINES = "silver.csv_rejected_lines"

TIME_TEXTS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
# What a CSV file may hold of the merged silver layout; the times come as text.
MERGED_CSV_COLUMNS = (
    *((name, "string") for name in TIME_TEXTS),
    *(
        (field.name, field.dataType.simpleString())
        for field in MERGED_TRIP_SCHEMA
        if field.name not in ("source_file", "pickup_time", "dropoff_time")
    ),
)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV drop lines whose field count differs from their file header's."""
    return rejected_csv_lines(raw_table(spark, data_dir, "trip_csv_lines"))


def store_classified(lines: DataFrame, path: str, columns=TRIP_CSV_COLUMNS) -> DataFrame:
    """Records and rejects among the lines, stored once for all tables that are made from them.

    So the header join and the field split run once, and a lost executor does not repeat them.
    """
    kept = classify_csv_lines(lines, columns).where(F.col("kind").isin("record", "reject"))
    kept.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.schema(kept.schema).parquet(path)


def csv_drops_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV drops by their headers into typed, enriched trips; quarantine wrong-width lines; replace silver."""
    root = run_dir(spark, "csv_drops_to_silver")
    classified = store_classified(raw_table(spark, data_dir, "trip_csv_lines"), f"{root}/classified_lines")
    namespace(spark, "silver")
    replace_table(rejects(classified), QUARANTINE_CSV_LINES, root)
    silver = enrich_trips(typed_records(classified))
    return replace_table(silver, SILVER_CSV_TRIPS, root).select(*silver.columns)


def csv_drops_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each CSV drop as one Parquet file named after it (``.csv`` becomes ``.parquet``); CSV stays."""
    records = parse_csv_records(raw_table(spark, data_dir, "trip_csv_lines"))
    root = run_dir(spark, "csv_drops_to_parquet")
    bucket = f"{root}/objects"
    write_objects(
        records.withColumn("target_file", parquet_name_for()), qualified_uri(spark, bucket), "target_file", f"{root}/written"
    )
    stored = scan_parquet(spark, bucket, records.schema, recursive=True)
    return stored.select(file_key(spark, bucket).alias("target_file"), *records.columns)


def run_csv_files_to_silver(spark: SparkSession, bucket: str, table: str, root: str) -> DataFrame:
    """Read the CSV trip files below ``bucket`` with Spark's CSV reader and replace a silver table with their trips.

    For files as the simulator exports them. Records of the wrong width are dropped
    rather than quarantined, and a header line that is repeated within a file is skipped.
    """
    texts = scan_csv(spark, bucket, ", ".join(f"{name} string" for name, _ in TRIP_CSV_COLUMNS), mode="DROPMALFORMED")
    texts = texts.where(F.coalesce(F.col(TRIP_CSV_COLUMNS[0][0]) != TRIP_CSV_COLUMNS[0][0], F.lit(True)))
    numbers = {name: as_number(name, kind) for name, kind in TRIP_CSV_COLUMNS if kind != "string"}
    silver = enrich_trips(texts.withColumns(numbers))
    namespace(spark, table.split(".")[0])
    stored = replace_counted(silver, table, root)
    report(f"{table} holds {stored.rows} rows")
    return stored.table.select(*silver.columns)


def run_bucket_to_clean_silver(
    spark: SparkSession, parquet_folders: list[str], csv_bucket: str, table: str, root: str
) -> DataFrame:
    """Build one clean silver table from landed Parquet and CSV trip files.

    Each Parquet folder holds files of one layout; the CSV files lie anywhere
    below ``csv_bucket`` and are read by their header lines. Dates may be written
    year-month-day or month/day/year. CSV records of the wrong width go to the
    quarantine table, and repeated trips are stored once.
    """
    layouts = [scan_parquet(spark, folder) for folder in parquet_folders]
    lines = store_csv_lines(spark, csv_bucket, f"{root}/csv_lines")
    namespace(spark, "silver")
    classified = store_classified(lines, f"{root}/classified_lines", MERGED_CSV_COLUMNS)
    replace_table(rejects(classified), QUARANTINE_CSV_LINES, root)
    layouts.append(typed_records(classified, MERGED_CSV_COLUMNS))
    same_dates = [
        df.withColumns({name: year_first(name) for name, kind in df.dtypes if name in TIME_TEXTS and kind == "string"})
        for df in layouts
    ]
    silver = deduplicate_trips(merge_trip_layouts(*same_dates))
    stored = replace_counted(silver, table, root)
    report(f"{table} holds {stored.rows} rows")
    return stored.table.select(*silver.columns)
