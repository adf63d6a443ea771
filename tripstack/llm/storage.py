"""Tables that a job writes between its steps, so that a lost executor never repeats the whole job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripstack.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table under the run's shared folder and read it back, cutting its lineage.

    An aggregate that is joined back to its rows should be stored first: Spark splits
    a key that holds many rows only where both sides of a join are freshly shuffled.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run, under the folder that all executors share."""
    return run_dir(spark, os.path.join("llm", job))
