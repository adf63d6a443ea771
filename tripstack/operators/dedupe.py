"""Removal of repeated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBERED_FILES = 100_000
"""File names, a few MB at most, that are numbered and broadcast."""


def deduplicate_trips(df: DataFrame, origin_col: str = "source_file") -> DataFrame:
    """One row per group of rows equal in every column but ``origin_col``, keeping its smallest value.

    Re-sent copies of a trip arrive in other files, so the file name is not part
    of a trip's identity. Nulls equal nulls, texts compare exactly and numbers
    by value. The grouping aggregates partially before the shuffle, so a group
    of many copies shrinks to one row per map partition before it moves.

    File names are numbered in their order first, since the least number can be
    kept in a hash table while the least text takes a sort of all rows. More than
    ``NUMBERED_FILES`` names are compared as texts.
    """
    others = [c for c in df.columns if c != origin_col]
    names = df.select(origin_col).where(F.col(origin_col).isNotNull()).distinct().limit(NUMBERED_FILES + 1).collect()
    if len(names) > NUMBERED_FILES:
        return df.groupBy(*others).agg(F.min(origin_col).alias(origin_col)).select(*df.columns)
    rows = list(enumerate(sorted(name for (name,) in names)))
    files = F.broadcast(df.sparkSession.createDataFrame(rows, f"_file long, `{origin_col}` string"))
    kept = df.join(files, origin_col, "left").groupBy(*others).agg(F.min("_file").alias("_file"))
    return kept.join(files, "_file", "left").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, all columns counting."""
    return df.dropDuplicates()
