"""Trip files streamed into silver, and gold daily statistics kept up to date as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tripstack.operators.daily import GOLD_COLUMNS, daily_stats
from tripstack.operators.enrich import enrich_trips
from tripstack.sinks.tables import ensure_partitioned, replace_partition

DELIVERY = "delivery"
"""The partition column of a silver table that is filled bit by bit: what brought its rows."""


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def ingest_incremental(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Enrich each newly landed trip file once and add its rows to the silver table.

    Every micro-batch is a partition of its own, named after the stream and the
    batch. One that is repeated after a stop replaces what it wrote before, so
    the table holds each row once whenever the stream stopped. The files lie below
    ``root``, the progress at ``checkpoint``.
    """
    silver = enrich_trips(spark.readStream.schema(schema).parquet(source))
    columns = StructType([*silver.schema, StructField(DELIVERY, StringType())])
    ensure_partitioned(spark, table, columns, [DELIVERY], root)

    def store(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        replace_partition(batch, table, {DELIVERY: f"{stream}-{batch_id}"}, root)

    writer = silver.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait)


def stream_daily_stats(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep running per-day totals over landed trip files and publish a full snapshot after each batch.

    The state holds one row per pickup day (count, sum, maximum), so it grows
    with the number of days, not trips. No day is ever closed: a late trip for
    an old day updates that day. Each batch writes the complete table to
    ``out/epoch=<n>``; a replayed batch rewrites the same folder.
    """
    stats = daily_stats(enrich_trips(spark.readStream.schema(schema).parquet(source))).select(*GOLD_COLUMNS)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    writer = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The most recent complete snapshot written by :func:`stream_daily_stats`."""
    snapshots = spark.read.parquet(out)
    latest = snapshots.agg(F.max("epoch")).first()[0]
    return snapshots.where(F.col("epoch") == latest).select(*GOLD_COLUMNS)
