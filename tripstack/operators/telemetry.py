"""Monitoring events: tag postgres containers, route to shipper indices, and query the routed store.

Routing is a pure projection, so the same function serves the streaming
router and batch reports. Reports group by index and UTC hour with two-phase
aggregation; an index holding most events costs one row per map partition.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions.events import index_name, index_pattern_to_like, tag_if_image_matches
from tripstack.functions.text import strip_cr
from tripstack.functions.times import utc_hour

POSTGRES_TAG = "postgres_logs"


def route_events(
    df: DataFrame,
    field: str = "container.image.name",
    regex: str = "postgres",
    tag: str = POSTGRES_TAG,
) -> DataFrame:
    """All input columns, tags updated for matching images, plus the routing ``index``."""
    return df.withColumns(
        {
            "tags": tag_if_image_matches("tags", field, regex, tag),
            "index": index_name("metadata.beat", "metadata.version"),
        }
    )


def _utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value


def scan_index(df: DataFrame, pattern: str, start: datetime | str, end: datetime | str) -> DataFrame:
    """Events whose index matches the wildcard and whose event_time is in [start, end).

    Naive bounds are read as UTC. Both predicates reach the scan: the index
    pattern prunes partitions of a store partitioned by index, and the time
    range becomes a Parquet row-group filter.
    """
    return df.where(
        F.col("index").like(index_pattern_to_like(pattern))
        & (F.col("event_time") >= F.lit(_utc(start)))
        & (F.col("event_time") < F.lit(_utc(end)))
    )


def index_event_counts(df: DataFrame, tag: str = POSTGRES_TAG) -> DataFrame:
    """Per index: events, how many carry ``tag``, first and last event time."""
    return df.groupBy("index").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.array_contains("tags", tag)).alias("tagged"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def index_time_histogram(df: DataFrame, pattern: str = "metricbeat-*") -> DataFrame:
    """Events per matching index and UTC hour; hours without events are absent."""
    return (
        df.where(F.col("index").like(index_pattern_to_like(pattern)))
        .groupBy("index", utc_hour("event_time").alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def container_cpu_hourly(
    df: DataFrame, pattern: str = "metricbeat-*", dataset: str = "docker.cpu"
) -> DataFrame:
    """CPU samples per container name and UTC hour: count, mean and maximum of the total percentage."""
    pct = F.col("docker.cpu.total.pct")
    return (
        df.where(F.col("index").like(index_pattern_to_like(pattern)) & (F.col("event.dataset") == dataset))
        .groupBy(F.col("container.name").alias("container_name"), utc_hour("event_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("samples"), F.avg(pct).alias("avg_cpu_pct"), F.max(pct).alias("max_cpu_pct"))
    )


def error_logs(df: DataFrame, tag: str = POSTGRES_TAG, needle: str = "ERROR:") -> DataFrame:
    """Log lines of tagged containers that contain ``needle`` (case-sensitive), messages in full."""
    return df.where(F.array_contains("tags", tag) & F.col("message").contains(needle)).select(
        "event_time", "index", F.col("container.name").alias("container_name"), "message"
    )


def container_silences(df: DataFrame, pattern: str = "metricbeat-*") -> DataFrame:
    """Per container: first and last event time, and the longest stretch between two neighbouring events.

    Of equally long stretches the earliest counts; a container whose events all
    have one time has none. Stretches are found within each UTC hour first and
    then between the hours that hold events, so the work on a container with very
    many events is spread, and its last step sees one row per hour.
    """
    name, hour = F.col("container.name").alias("container_name"), utc_hour("event_time").alias("hour")
    times = (
        df.where(F.col("index").like(index_pattern_to_like(pattern)) & F.col("container.name").isNotNull())
        .select(name, hour, "event_time")
        .distinct()
    )

    def longest(start: str, end: str) -> Column:
        begin, length = F.unix_micros(start), F.unix_micros(end) - F.unix_micros(start)
        stretch = F.struct(
            length.alias("length"), (-begin).alias("earliness"), F.col(start).alias("from"), F.col(end).alias("until")
        )
        return F.max(F.when(F.col(start).isNotNull(), stretch))

    in_hour = Window.partitionBy("container_name", "hour").orderBy("event_time")
    hours = (
        times.withColumn("previous", F.lag("event_time").over(in_hour))
        .groupBy("container_name", "hour")
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            longest("previous", "event_time").alias("within"),
        )
    )
    by_hour = Window.partitionBy("container_name").orderBy("hour")
    return (
        hours.withColumn("before", F.lag("last").over(by_hour))
        .groupBy("container_name")
        .agg(
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.greatest(F.max("within"), longest("before", "first")).alias("silence"),
        )
        .select(
            "container_name",
            "first_seen",
            "last_seen",
            F.col("silence").getField("from").alias("silent_from"),
            F.col("silence").getField("until").alias("silent_until"),
        )
    )


def log_patterns(events: DataFrame) -> DataFrame:
    """Log lines grouped by what they say apart from numbers: how often, in how many containers and since when.

    A pattern is a message's first line with every run of digits replaced by ``#``.
    Lines are first counted per container, with partial sums before the shuffle,
    so one very frequent pattern costs few rows.
    """
    first_line = strip_cr(F.substring_index("message", "\n", 1))
    lines = events.where(F.col("message").isNotNull()).select(
        F.regexp_replace(first_line, "[0-9]+", "#").alias("pattern"), F.col("container.name").alias("container"), "event_time"
    )
    seen = [F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")]
    return (
        lines.groupBy("pattern", "container")
        .agg(F.count("*").alias("events"), *seen)
        .groupBy("pattern")
        .agg(
            F.sum("events").alias("events"), F.count("container").alias("containers"),
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        )
    )


def with_last_samples(logs: DataFrame, events: DataFrame, pattern: str = "metricbeat-*") -> DataFrame:
    """``logs`` with the CPU share and memory that each line's container last reported, and when.

    The latest sample at or before the line's event_time counts, however old; of
    several at that time the greatest value. Lines without one, or without a
    container name, get nulls. Samples are matched within each UTC hour first and
    then carried from hour to hour, so one busy container is shared among tasks.
    """
    name, time = F.col("container.name"), F.col("event_time")

    def sample(dataset: str, value: Column) -> Column:
        return F.when((F.col("event.dataset") == dataset) & value.isNotNull(), F.struct(time.alias("time"), value.alias("value")))

    samples = events.where(F.col("index").like(index_pattern_to_like(pattern)) & name.isNotNull() & time.isNotNull()).select(
        name.alias("container_name"),
        "event_time",
        sample("docker.cpu", F.col("docker.cpu.total.pct")).alias("cpu"),
        sample("docker.memory", F.col("docker.memory.usage.bytes")).alias("memory"),
    )
    lines = logs.select("container_name", "event_time", F.struct(*logs.columns).alias("line"))
    both = lines.unionByName(samples.where("cpu is not null or memory is not null"), allowMissingColumns=True)
    both = both.withColumn("hour", utc_hour("event_time"))

    until_now = Window.partitionBy("container_name", "hour").orderBy("event_time")  # rows of the same time included
    earlier = Window.partitionBy("container_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        both.where("container_name is not null")
        .groupBy("container_name", "hour")
        .agg(F.max("cpu").alias("cpu"), F.max("memory").alias("memory"))
        .select("container_name", "hour", *(F.max(c).over(earlier).alias(f"earlier_{c}") for c in ("cpu", "memory")))
    )
    matched = both.select(
        "container_name", "hour", "line", *(F.max(c).over(until_now).alias(f"recent_{c}") for c in ("cpu", "memory"))
    ).where("line is not null")
    cpu, memory = (F.coalesce(f"recent_{c}", f"earlier_{c}") for c in ("cpu", "memory"))
    found = matched.join(hours, ["container_name", "hour"], "left").select(
        "line", cpu.alias("cpu"), memory.alias("memory")
    )
    return found.select(
        "line.*",
        F.col("cpu.value").alias("cpu_pct"),
        F.col("cpu.time").alias("cpu_time"),
        F.col("memory.value").alias("memory_bytes"),
        F.col("memory.time").alias("memory_time"),
    )
