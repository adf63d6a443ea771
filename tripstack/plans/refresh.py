"""The platform's periodic update: new trip files from their hosts to the bucket, to silver and to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.operators.enrich import enrich_trips
from tripstack.plans.common import namespace, report
from tripstack.plans.downloads import run_manifest_to_bronze
from tripstack.plans.gold import run_silver_to_gold
from tripstack.sinks.datamart import JdbcTarget
from tripstack.sinks.files import file_key, qualified_uri, stored_objects
from tripstack.sinks.tables import StoredCountError, ensure_partitioned, row_count, write_partitions
from tripstack.streaming.trips import DELIVERY


def load_new_objects(spark: SparkSession, bucket: str, table: str, root: str) -> int:
    """Add the trips of every Parquet object that ``table`` lacks, each as a partition; returns the table's rows.

    What is missing shows from the table itself, so objects that landed just
    before a run broke off are loaded by the next one.
    """
    objects = stored_objects(spark, qualified_uri(spark, bucket)).where("object_key like '%.parquet'")
    if spark.catalog.tableExists(table):
        loaded = spark.table(table).select(F.col(DELIVERY).alias("object_key")).distinct()
        objects = objects.join(loaded, "object_key", "left_anti")
    new = [f"{bucket}/{r.object_key}" for r in objects.collect()]
    if not new:
        return row_count(spark, table) if spark.catalog.tableExists(table) else 0
    trips = enrich_trips(spark.read.parquet(*new)).withColumn(DELIVERY, file_key(spark, bucket))
    ensure_partitioned(spark, table, trips.schema, [DELIVERY], root)
    wanted = row_count(spark, table) + write_partitions(trips, table, root)
    if (held := row_count(spark, table)) != wanted:
        raise StoredCountError(f"{table} should hold {wanted} rows, but holds {held}")
    return held


def run_refresh(
    spark: SparkSession,
    manifests: DataFrame,
    bucket: str,
    silver_table: str,
    root: str,
    mirror: DataFrame | None = None,
    datamart: JdbcTarget | None = None,
) -> DataFrame:
    """Download listed trip files that the bucket lacks, add their trips to silver and refresh gold; returns gold.

    Files that cannot be had are reported as failed and asked for again by the
    next run. A run that finds nothing new changes nothing. ``root`` is a fresh
    folder for each run; ``mirror`` is as in :func:`run_manifest_to_bronze`.
    """
    listing = spark.createDataFrame([], "object_key string")
    lines = run_manifest_to_bronze(spark, manifests, listing, bucket, f"{root}/download", mirror)
    for status, files in lines.groupBy("status").agg(F.count_distinct("object_key")).orderBy("status").collect():
        report(f"{files} files {status}")
    namespace(spark, silver_table.split(".")[0])
    report(f"{silver_table} holds {load_new_objects(spark, bucket, silver_table, root)} rows")
    return run_silver_to_gold(spark, silver_table, root, datamart)
