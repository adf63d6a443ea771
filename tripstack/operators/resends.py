"""Trip files that hold the same trips as other files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def files_by_trips(df: DataFrame, origin_col: str = "source_file") -> DataFrame:
    """Every set of files that some trip lies in, with the number of such trips: ``files`` and ``trips``.

    Rows are one trip if they agree in every other column; nulls agree, and
    numbers agree by value. Most trips lie in one file only, so the result has
    little more than one row per file, and pairs are formed from it, not from trips.
    """
    others = [c for c in df.columns if c != origin_col]
    found = df.groupBy(*others).agg(F.array_sort(F.collect_set(origin_col)).alias("files"))
    return found.groupBy("files").agg(F.count("*").alias("trips"))


def shared_trips(sets: DataFrame) -> DataFrame:
    """Per pair of files with a common trip: how many they share and how many each holds, repeats counted once.

    ``sets`` comes from ``files_by_trips``; it is read three times, so it should be stored.
    """
    held = sets.select(F.explode("files").alias("file"), "trips").groupBy("file").agg(F.sum("trips").alias("trips"))
    pairs = (
        sets.where(F.size("files") > 1)
        .select("files", "trips", F.explode("files").alias("first_file"))
        .select("first_file", F.explode("files").alias("second_file"), "trips")
        .where("first_file < second_file")
        .groupBy("first_file", "second_file")
        .agg(F.sum("trips").alias("shared_trips"))
    )
    first = held.select(F.col("file").alias("first_file"), F.col("trips").alias("first_trips"))
    second = held.select(F.col("file").alias("second_file"), F.col("trips").alias("second_trips"))
    return pairs.join(first, "first_file").join(second, "second_file").select(
        "first_file", "second_file", "shared_trips", "first_trips", "second_trips"
    )
