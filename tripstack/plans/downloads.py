"""Download flow: manifests to URLs, landing of fetched bodies, and what is still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions.text import object_key_for_url
from tripstack.operators.downloads import (
    download_attempts,
    first_successes,
    landing_statuses,
    pending_downloads as pending,
    with_bodies,
)
from tripstack.plans.common import raw_table
from tripstack.session import run_dir
from tripstack.sinks.files import land_objects, present_keys, qualified_uri
from tripstack.sources.fetch import DOWNLOADS, download_files
from tripstack.sources.manifests import is_http_url, manifest_urls as urls_of, split_lines, trim_space


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-blank manifest line with its position."""
    return split_lines(raw_table(spark, data_dir, "url_manifests"))


def manifest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One URL per manifest line, trimmed, ready for one download each."""
    return urls_of(raw_table(spark, data_dir, "url_manifests"))


def run_landing(spark: SparkSession, responses: DataFrame, lake_objects: DataFrame, bucket: str, report: str) -> DataFrame:
    """Land successful bodies under the bucket and store one status row per attempt at ``report``.

    What is planned is stored next to the report, without bodies: those are read
    once to see which attempts have one, and once more to land the few that are
    new. Keys that the bucket holds beforehand are skipped. The status rows are
    written once and read back, so objects land exactly once per call.
    """
    uri = qualified_uri(spark, bucket)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = f"{report.rstrip('/')}{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    attempts = stored(download_attempts(responses), "-attempts")
    first = stored(first_successes(attempts), "-first")
    listed = lake_objects.select("object_key")
    there = stored(present_keys(first.join(listed, "object_key", "left_anti"), uri), "-before")
    planned = stored(landing_statuses(attempts, first, listed.union(there)), "-plan")
    return stored(land_objects(with_bodies(planned, responses), uri), "")


def land_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each new successful download in a fresh raw bucket and report every attempt."""
    root = run_dir(spark, "land_raw_objects")
    return run_landing(
        spark,
        raw_table(spark, data_dir, "http_responses"),
        raw_table(spark, data_dir, "lake_objects"),
        f"{root}/bucket",
        f"{root}/report",
    )


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest URLs with no stored object and no successful download yet."""
    return pending(
        raw_table(spark, data_dir, "url_manifests"),
        raw_table(spark, data_dir, "http_responses"),
        raw_table(spark, data_dir, "lake_objects"),
    )


def run_manifest_to_bronze(
    spark: SparkSession,
    manifests: DataFrame,
    lake_objects: DataFrame,
    bucket: str,
    root: str,
    mirror: DataFrame | None = None,
) -> DataFrame:
    """Expand manifests into URLs, copy each new file to ``bucket``, and report every line.

    Lines count in the order of their manifests' creation. The first line whose file
    can be had lands it; later lines for the same key, and keys that the bucket or its
    listing holds, are skipped; everything else failed, like any line that is no
    HTTP address. Files already there are not requested. With a ``mirror`` (url,
    location), files come from its locations only.

    The report of the downloads is stored below ``root`` before lines are matched
    with it, so a file is requested once however often Spark evaluates the result.
    """
    order = [name for name in ("created_at", "manifest_id") if name in manifests.columns]
    url = trim_space(F.col("line"))
    lines = split_lines(manifests, keep=order).select(
        "manifest_id", "pos", url.alias("url"), F.struct(*order, "pos").alias("turn")
    ).withColumns({"object_key": object_key_for_url("url"), "fetchable": is_http_url(F.col("url")) & ~F.col("url").endswith("/")})

    uri = qualified_uri(spark, bucket)
    wanted = lines.where("fetchable").groupBy("object_key", "url").agg(F.min("turn").alias("turn"))
    present_keys(wanted.select("object_key").distinct(), uri).write.parquet(f"{root}/present")
    there = lake_objects.select("object_key").union(spark.read.schema("object_key string").parquet(f"{root}/present"))
    there.distinct().withColumn("stored", F.lit(True)).write.parquet(f"{root}/stored")
    stored = spark.read.schema("object_key string, stored boolean").parquet(f"{root}/stored")
    wanted = wanted.join(stored, "object_key", "left_anti")
    located = wanted.withColumn("location", F.col("url")) if mirror is None else wanted.join(mirror, "url", "left")
    download_files(located, uri).write.parquet(f"{root}/downloads")
    downloads = spark.read.schema(DOWNLOADS).parquet(f"{root}/downloads")
    landed = downloads.where("status = 'landed'").join(wanted, ["object_key", "url"])
    landed.select("object_key", F.col("turn").alias("landed_at"), "bytes").write.parquet(f"{root}/landed")
    landed = spark.read.parquet(f"{root}/landed")

    status = (
        F.when(~F.col("fetchable"), "failed")
        .when(F.col("stored") | (F.col("turn") > F.col("landed_at")), "skipped")
        .when(F.col("turn") == F.col("landed_at"), "landed")
        .otherwise("failed")
    )
    return (
        lines.join(stored, "object_key", "left")
        .join(landed, "object_key", "left")
        .withColumn("status", status)
        .select("manifest_id", "pos", "url", "object_key", "status", F.when(F.col("status") == "landed", F.col("bytes")).alias("bytes"))
    )
