"""Shared plumbing for the jobs: reading raw tables, namespaces and the datamart target."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tripstack.session import shared_dir
from tripstack.sinks.datamart import JdbcTarget
from tripstack.sinks.tables import ensure_namespace
from tripstack.sources.files import scan_parquet, table_path


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name))


def report(text: str) -> None:
    """Tell whoever runs a job what it did. Standard output stays free for results."""
    print(text, file=sys.stderr, flush=True)


def namespace(spark: SparkSession, name: str) -> None:
    """Create a lake namespace whose default location is under the shared folder."""
    ensure_namespace(spark, name, f"{shared_dir(spark)}/tripstack/warehouse/{name}.db")


DATAMART_CONF = "spark.tripstack.datamart"


def datamart_from_conf(spark: SparkSession, keyed: bool = False) -> JdbcTarget | None:
    """The datamart table named in session settings, or None when no URL is set.

    Settings: ``spark.tripstack.datamart.url`` (required), ``.user``, ``.password``
    and ``.driver``; there are no default credentials. ``.table`` (default
    ``datamart.daily_trip_stats``) is created anew by each load. ``.keyed_table``
    (default ``datamart.daily_trip_stats_keyed``) is declared beforehand with its
    key and load time, and keeps them, so it has to be another table.
    """
    url = spark.conf.get(f"{DATAMART_CONF}.url", None)
    if not url:
        return None
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(f"{DATAMART_CONF}.{key}", None)
        if value:
            props[key] = value
    setting, default = ("keyed_table", "daily_trip_stats_keyed") if keyed else ("table", "daily_trip_stats")
    return JdbcTarget(url, spark.conf.get(f"{DATAMART_CONF}.{setting}", None) or f"datamart.{default}", props)
