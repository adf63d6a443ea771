"""Gold daily statistics from the silver trips, published to the lake and the datamart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.operators.daily import GOLD_COLUMNS, daily_stats, first_days
from tripstack.operators.dedupe import deduplicate_trips as dedupe_rows
from tripstack.plans.common import datamart_from_conf, namespace, report
from tripstack.plans.silver import (
    MONTH_PARTITIONING,
    SILVER_TRIPS,
    SILVER_TRIPS_BY_MONTH,
    merged_silver_rows,
    read_month,
    run_raw_to_silver,
    silver_rows,
)
from tripstack.session import run_dir
from tripstack.sinks.datamart import (
    DatamartLoadError,
    JdbcTarget,
    check_day_key,
    datamart_rows,
    publish_datamart as load_datamart,
    write_jdbc,
)
from tripstack.sinks.tables import replace_table
from tripstack.sources.files import table_path

GOLD_DAILY = "gold.daily_trip_stats"
GOLD_KEYED = "gold.datamart_daily_trip_stats"
QUARANTINE_GOLD = "gold.daily_trip_stats_without_day"


def publish_gold(gold: DataFrame, root: str, table: str = GOLD_DAILY, datamart: JdbcTarget | None = None) -> DataFrame:
    """Replace the lake's gold table and, when a datamart is given, overwrite its table too."""
    spark = gold.sparkSession
    namespace(spark, table.split(".")[0])
    stored = replace_table(gold, table, root).select(*GOLD_COLUMNS)
    if datamart is not None:
        write_jdbc(stored.coalesce(1), datamart)
    return stored


def run_silver_to_gold(
    spark: SparkSession, silver_table: str, root: str, datamart: JdbcTarget | None = None, preview: int = 20
) -> DataFrame:
    """Recompute every day's statistics from the silver table, report the first days and publish them."""
    gold = daily_stats(spark.table(silver_table)).select(*GOLD_COLUMNS)
    stored = publish_gold(gold, root, datamart=datamart)
    for row in first_days(stored, preview).collect():
        report(" ".join(map(str, row)))
    return stored


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver trips, then recompute and publish the gold daily statistics."""
    root = run_dir(spark, "silver_to_gold")
    run_raw_to_silver(spark, table_path(data_dir, "trip_records"), SILVER_TRIPS, root)
    return run_silver_to_gold(spark, SILVER_TRIPS, root, datamart_from_conf(spark))


def gold_top_days(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` days of the gold statistics, the null day first."""
    return first_days(daily_stats(silver_rows(spark, data_dir)).select(*GOLD_COLUMNS), n)


def publish_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily statistics into the datamart under its declared key, one row per day.

    The row of trips without a readable day cannot have that key; it goes to a
    quarantine table. A repeated day or too large a count fails the load before
    anything is written. Without a configured datamart the rows are stored as a
    lake table in the datamart's layout instead.
    """
    root = run_dir(spark, "publish_datamart")
    gold = publish_gold(daily_stats(silver_rows(spark, data_dir)).select(*GOLD_COLUMNS), root)
    keyed = gold.where("trip_date is not null")
    check_day_key(keyed)
    replace_table(gold.where("trip_date is null"), QUARANTINE_GOLD, root)
    target = datamart_from_conf(spark, keyed=True)
    if target is not None:
        return load_datamart(keyed, target)
    return replace_table(datamart_rows(keyed), GOLD_KEYED, root)


def deduplicated_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics over the silver trips with repeated trips counted once."""
    return daily_stats(dedupe_rows(silver_rows(spark, data_dir))).select(*GOLD_COLUMNS)


def month_daily_stats(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Daily statistics of one pickup month, read from the month's partition of the partitioned silver table."""
    namespace(spark, "silver")
    replace_table(silver_rows(spark, data_dir), SILVER_TRIPS_BY_MONTH, run_dir(spark, "month_daily_stats"), MONTH_PARTITIONING)
    return daily_stats(read_month(spark, SILVER_TRIPS_BY_MONTH, year, month)).select(*GOLD_COLUMNS)


def merged_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics over both landed layouts, published as the merged gold table."""
    gold = daily_stats(merged_silver_rows(spark, data_dir)).select(*GOLD_COLUMNS)
    return publish_gold(gold, run_dir(spark, "merged_daily_stats"), "gold.daily_trip_stats_merged", datamart_from_conf(spark))


__all__ = [
    "DatamartLoadError",
    "deduplicated_daily_stats",
    "gold_top_days",
    "merged_daily_stats",
    "month_daily_stats",
    "publish_datamart",
    "run_silver_to_gold",
    "silver_to_gold",
]
