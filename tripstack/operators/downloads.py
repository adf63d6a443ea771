"""Download bookkeeping: which attempts land an object, and which manifest URLs are still pending.

Everything here is joins and grouped aggregates. "First success per key" is
an aggregate (minimum of request time and id) joined back, not a window. Where
that aggregate has been stored before it is joined, Spark can split the attempts
of a key that was fetched very many times. Statuses are planned without bodies,
which are joined only to the attempts that land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.functions.text import object_key_for_url
from tripstack.sources.manifests import is_http_url, split_lines, trim_space


def _succeeded() -> F.Column:
    return F.coalesce((F.col("status_code") == 200) & F.col("content").isNotNull(), F.lit(False))


def download_attempts(responses: DataFrame, prefix: str = "nyc-taxi/") -> DataFrame:
    """One row per download attempt with its object key and whether it succeeded (a 200 with a body); no bodies."""
    return responses.select(
        "response_id",
        "url",
        object_key_for_url("url", prefix).alias("object_key"),
        "requested_at",
        "status_code",
        "error",
        _succeeded().alias("ok"),
    )


def first_successes(attempts: DataFrame) -> DataFrame:
    """Per object key, the id of its earliest success (by request time, then id)."""
    earliest = F.min(F.struct("requested_at", "response_id")).response_id
    return attempts.where("ok").groupBy("object_key").agg(earliest.alias("first_id"))


def landing_statuses(attempts: DataFrame, first: DataFrame, listed: DataFrame) -> DataFrame:
    """The planned status of every attempt, and what went wrong.

    A failed attempt is 'failed'. A success is 'skipped' when its key is among
    ``listed`` or another attempt is the key's first success, and 'landed' otherwise.
    """
    listed = listed.select("object_key", F.lit(True).alias("listed")).dropDuplicates(["object_key"])
    status = (
        F.when(~F.col("ok"), "failed")
        .when(F.coalesce(F.col("listed"), F.lit(False)), "skipped")
        .when(F.col("response_id") == F.col("first_id"), "landed")
        .otherwise("skipped")
    )
    error = F.coalesce(
        F.col("error"), F.when(~F.col("ok"), F.concat(F.lit("HTTP "), F.col("status_code").cast("string")))
    )
    planned = attempts.join(first, "object_key", "left").join(listed, "object_key", "left")
    return planned.select("response_id", "url", "object_key", status.alias("status"), error.alias("error"))


def with_bodies(planned: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned attempts with ``content``, which only those to land carry."""
    bodies = responses.where(_succeeded()).select("response_id", "content")
    landing = planned.where("status = 'landed'").join(bodies, "response_id")
    others = planned.where("status != 'landed'").withColumn("content", F.lit(None).cast("binary"))
    return landing.unionByName(others)


def pending_downloads(
    manifests: DataFrame, responses: DataFrame, lake_objects: DataFrame, prefix: str = "nyc-taxi/"
) -> DataFrame:
    """Manifest URLs with neither an object in the bucket nor a successful download.

    For each distinct URL: when it was first listed, in how many manifests, and
    how many download attempts it has had.
    """
    lines = split_lines(manifests, keep=("manifest_id", "created_at"))
    candidates = (
        lines.select("manifest_id", "created_at", trim_space(F.col("line")).alias("url"))
        .where(is_http_url(F.col("url")))
        .groupBy("url")
        .agg(F.min("created_at").alias("first_listed"), F.count_distinct("manifest_id").alias("manifests"))
        .withColumn("object_key", object_key_for_url("url", prefix))
    )
    stored = lake_objects.select("object_key")
    attempts = responses.groupBy("url").agg(F.count("*").alias("attempts"), F.max(_succeeded()).alias("fetched"))
    return (
        candidates.join(stored, "object_key", "left_anti")
        .join(attempts, "url", "left")
        .where(~F.coalesce("fetched", F.lit(False)))
        .select(
            "url",
            "object_key",
            "first_listed",
            "manifests",
            F.coalesce(F.col("attempts"), F.lit(0).cast("bigint")).alias("attempts"),
        )
    )
