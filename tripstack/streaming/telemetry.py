"""Monitoring events routed as a stream: tagged, written one folder per index, echoed for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripstack.operators.telemetry import route_events
from tripstack.session import run_dir
from tripstack.sources.files import table_path


def stream_events(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """An unbounded feed of nested monitoring events landed as Parquet files."""
    return spark.readStream.schema(schema).parquet(source)


def route_stream(
    events: DataFrame, out: str, checkpoint: str, echo: str | None = None, available_now: bool = True
) -> list[StreamingQuery]:
    """Tag and route events to ``out/index=<index>/``; also echo every event to a debug output.

    ``echo`` is a folder for JSON lines, or ``"console"`` to print (small feeds
    only: the console sink gathers rows on the driver). Each output keeps its
    own checkpoint, so after a restart neither writes an event twice.
    """
    routed = route_events(events)
    queries = []
    store = (
        routed.writeStream.format("parquet")
        .partitionBy("index")
        .option("path", out)
        .option("checkpointLocation", f"{checkpoint}/store")
    )
    sinks = [store]
    if echo == "console":
        sinks.append(routed.writeStream.format("console").option("truncate", "false").option("checkpointLocation", f"{checkpoint}/echo"))
    elif echo:
        sinks.append(routed.writeStream.format("json").option("path", echo).option("checkpointLocation", f"{checkpoint}/echo"))
    for sink in sinks:
        sink = sink.trigger(availableNow=True) if available_now else sink.trigger(processingTime="10 seconds")
        queries.append(sink.start())
    return queries


def read_index_store(spark: SparkSession, out: str) -> DataFrame:
    """The routed events as stored; ``index`` is the partition column, so index filters prune folders."""
    return spark.read.parquet(out)


def telemetry_tag_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every monitoring event of the data folder as a stream and read the index store back."""
    source = table_path(data_dir, "telemetry_events")
    schema = spark.read.parquet(source).schema
    root = run_dir(spark, "telemetry_tag_and_route")
    # A glob lets the file source treat a single table file as its landing folder.
    events = stream_events(spark, source[:-1] + "[" + source[-1] + "]", schema)
    for query in route_stream(events, f"{root}/indices", f"{root}/checkpoint", echo=f"{root}/echo"):
        query.awaitTermination()
    stored = read_index_store(spark, f"{root}/indices")
    return stored.select(*schema.names, "index")


def telemetry_index_store_scan(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "metricbeat-*",
    start: str = "2024-03-01 00:00:00",
    end: str = "2024-04-01 00:00:00",
) -> DataFrame:
    """The dashboard's event source over the stored indices: route the feed, then scan the store.

    Unlike the batch report, this reads the index store as written, so the
    index wildcard prunes partition folders and the time range is pushed into
    the Parquet scan.
    """
    from tripstack.operators.telemetry import scan_index

    source = table_path(data_dir, "telemetry_events")
    schema = spark.read.parquet(source).schema
    root = run_dir(spark, "telemetry_index_store_scan")
    events = stream_events(spark, source[:-1] + "[" + source[-1] + "]", schema)
    for query in route_stream(events, f"{root}/indices", f"{root}/checkpoint"):
        query.awaitTermination()
    return scan_index(read_index_store(spark, f"{root}/indices"), pattern, start, end).select(*schema.names, "index")
