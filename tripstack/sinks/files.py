"""File sinks: CSV export, one columnar object per source object, and raw-object landing."""

from __future__ import annotations

import bisect
import os
import posixpath
import re
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.functions.times import format_wallclock

# Columns of an exported trip CSV, in file order, with their types.
TRIP_EXPORT_SCHEMA = (
    "tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count bigint, "
    "trip_distance double, PULocationID bigint, DOLocationID bigint, payment_type bigint, "
    "fare_amount double, tip_amount double, tolls_amount double, total_amount double"
)


def export_trips_csv(silver: DataFrame, path: str) -> None:
    """Write trips as header-first CSV files: eleven columns, times to whole seconds, nulls empty."""
    numeric = [f.split()[0] for f in TRIP_EXPORT_SCHEMA.split(", ")[2:]]
    out = silver.select(
        format_wallclock("pickup_time").alias("tpep_pickup_datetime"),
        format_wallclock("dropoff_time").alias("tpep_dropoff_datetime"),
        *numeric,
    )
    out.write.mode("errorifexists").option("header", "true").csv(path)


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported trip CSV files back: times as text, empty fields as null."""
    return spark.read.schema(TRIP_EXPORT_SCHEMA).option("header", "true").csv(path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` on the cluster's file system (``file:``, ``hdfs:``, ``s3a:`` ...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def open_filesystem(uri: str):
    """The pyarrow file system of ``uri`` and the path within it; usable in executors."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        local = uri[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def file_key(spark: SparkSession, root: str) -> Column:
    """For rows read from files below ``root``, the key of their file: its path from there."""
    # Paths come percent-encoded, with plus signs as they are.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    prefix = re.sub("^file:/+", "file:/", qualified_uri(spark, root)).rstrip("/") + "/"
    return F.substring(F.regexp_replace(path, "^file:/+", "file:/"), len(prefix) + 1, 2**31 - 1)


def is_safe_key(key: str | None) -> bool:
    if not key or key.startswith("/"):
        return False
    return all(part not in ("", ".", "..") for part in key.split("/"))


# The landing writer runs in Python workers; shipping this module's code with
# the task means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


GROUP_BYTES = 64 << 20
"""Rows of an object that a task holds before it writes them as one row group."""


def write_objects(df: DataFrame, root_uri: str, key_col: str, report: str) -> DataFrame:
    """Write the rows of each ``key_col`` value as one Parquet file of that name below ``root_uri``.

    The files lack that column; rows come in no fixed order. A file is one task's
    work however large it is, and takes memory for one row group. It gets its name
    once it is complete; a repeated task writes it again. Returns one row per file
    (object_key, rows, bytes), stored at ``report``. Unsafe keys raise.
    """

    def write(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        fs, base = open_filesystem(root_uri)
        done, key, writer, held, rows = [], None, None, [], 0

        def flush():
            if held:
                writer.write_table(pa.Table.from_batches(held))
                held.clear()

        def finish():
            flush()
            writer.close()
            size = fs.get_file_info(temp).size
            fs.move(temp, target)
            done.append((key, rows, size))

        for batch in batches:
            names, at = batch.column(key_col).to_pylist(), 0
            body = batch.drop_columns([key_col])
            while at < len(names):
                stop = bisect.bisect_right(names, names[at], at)
                if writer is None or names[at] != key:
                    if writer is not None:
                        finish()
                    key, rows = names[at], 0
                    if not is_safe_key(key):
                        raise ValueError(f"not an object key: {key!r}")
                    target = posixpath.join(base, key)
                    temp = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}.tmp")
                    fs.create_dir(posixpath.dirname(target), recursive=True)
                    writer = pq.ParquetWriter(temp, body.schema, filesystem=fs)
                held.append(body.slice(at, stop - at))
                rows += stop - at
                if sum(b.nbytes for b in held) >= GROUP_BYTES:
                    flush()
                at = stop
        if writer is not None:
            finish()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["object_key", "rows", "bytes"])

    ordered = df.repartition(key_col).sortWithinPartitions(key_col)
    written = ordered.mapInArrow(write, "object_key string, rows bigint, bytes bigint")
    written.write.mode("errorifexists").parquet(report)
    return df.sparkSession.read.schema(written.schema).parquet(report)


def present_keys(keys: DataFrame, root_uri: str) -> DataFrame:
    """Those values of the column object_key that name an object under ``root_uri``; looked up on the executors."""

    def look_up(batches):
        import numpy as np
        import pyarrow.fs as pafs

        fs, base = open_filesystem(root_uri)
        for pdf in batches:
            found = [
                is_safe_key(key) and fs.get_file_info(posixpath.join(base, key)).type != pafs.FileType.NotFound
                for key in pdf["object_key"]
            ]
            yield pdf[np.array(found, dtype=bool)]

    return keys.select("object_key").mapInPandas(look_up, "object_key string")


LANDING_SCHEMA = "response_id bigint, url string, object_key string, status string, bytes bigint, error string"


def land_objects(plan: DataFrame, root_uri: str) -> DataFrame:
    """Store the body of every row planned as 'landed' under ``root_uri/object_key``.

    Runs on the executors. A body is written to a temporary name and renamed
    into place, so readers never see half an object, and no object is ever
    replaced. Plan only keys that the bucket lacks (:func:`present_keys` finds
    the others): an object that is there nevertheless was stored by an earlier
    attempt of the same task, before its executor was lost, and counts as
    landed. Returns one status row per input row: bytes is the stored length
    of landed bodies. Rows must carry response_id, url, object_key, status,
    content and error.
    """

    def write(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        fs, base = open_filesystem(root_uri)
        for pdf in batches:
            status, size, error = [], [], []
            for key, planned, body, err in zip(pdf["object_key"], pdf["status"], pdf["content"], pdf["error"]):
                if planned != "landed":
                    status.append(planned), size.append(None), error.append(err)
                    continue
                if not is_safe_key(key):
                    status.append("failed"), size.append(None), error.append("unsafe object key")
                    continue
                target = posixpath.join(base, key)
                if fs.get_file_info(target).type == pafs.FileType.NotFound:
                    fs.create_dir(posixpath.dirname(target), recursive=True)
                    temp = posixpath.join(posixpath.dirname(target), f".{posixpath.basename(target)}.{uuid.uuid4().hex}.tmp")
                    with fs.open_output_stream(temp) as out:
                        out.write(bytes(body))
                    fs.move(temp, target)
                status.append("landed"), size.append(len(body)), error.append(err)
            yield pd.DataFrame(
                {
                    "response_id": pdf["response_id"],
                    "url": pdf["url"],
                    "object_key": pdf["object_key"],
                    "status": status,
                    "bytes": pd.array(size, dtype="Int64"),
                    "error": error,
                }
            )

    return plan.select("response_id", "url", "object_key", "status", "content", "error").mapInPandas(
        write, LANDING_SCHEMA
    )


def stored_objects(spark: SparkSession, root_uri: str) -> DataFrame:
    """Keys of the objects under ``root_uri`` (file listing only; bodies are not read)."""
    prefix = root_uri.rstrip("/") + "/"
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root_uri)
    return listing.select(F.expr(f"substring(path, {len(prefix) + 1})").alias("object_key"))
