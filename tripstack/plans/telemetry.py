"""Reports over routed monitoring events, as the dashboards and log search read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstack.operators import telemetry
from tripstack.plans.common import raw_table


def routed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monitoring event, tagged and given its index, as the router stores it."""
    return telemetry.route_events(raw_table(spark, data_dir, "telemetry_events"))


def scan_index_range(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "metricbeat-*",
    start: str = "2024-03-01 00:00:00",
    end: str = "2024-04-01 00:00:00",
) -> DataFrame:
    """Routed events of matching indices in [start, end) UTC."""
    return telemetry.scan_index(routed_events(spark, data_dir), pattern, start, end)


def index_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index: events, postgres-tagged events, first and last event time."""
    return telemetry.index_event_counts(routed_events(spark, data_dir))


def index_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric events per index and UTC hour."""
    return telemetry.index_time_histogram(routed_events(spark, data_dir))


def container_cpu_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container CPU samples per container and UTC hour."""
    return telemetry.container_cpu_hourly(routed_events(spark, data_dir))


def postgres_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error log lines of postgres-tagged containers."""
    return telemetry.error_logs(routed_events(spark, data_dir))


def error_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each database error log line beside the CPU and memory its container last reported."""
    events = routed_events(spark, data_dir)
    return telemetry.with_last_samples(telemetry.error_logs(events), events)


def container_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container: when it was first and last seen, and its longest time without a metric event."""
    return telemetry.container_silences(routed_events(spark, data_dir))


def log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring message patterns over all stored log lines, to find new or frequent problems."""
    return telemetry.log_patterns(raw_table(spark, data_dir, "telemetry_events"))
