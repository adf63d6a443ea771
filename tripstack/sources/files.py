"""File and table scans.

Scans are lazy: Spark prunes columns and pushes filters into the Parquet
reader, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

import csv
import sys
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripstack.sinks.files import open_filesystem, qualified_uri

# Header lines are read in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def table_path(data_dir: str, name: str) -> str:
    """Location of the raw table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    glob: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read all Parquet files at ``path`` as one table.

    ``glob`` keeps only matching file names, so a stray CSV in a landing folder
    does not break the scan. ``recursive`` reads nested folders but turns off
    partition discovery. A missing path or unreadable footer raises.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def _first_lines(paths: DataFrame) -> DataFrame:
    """The first line of each file, read on the executors without the rest of the file."""

    def read(batches):
        for pdf in batches:
            lines = []
            for path in pdf["path"]:
                fs, place = open_filesystem(path)
                with fs.open_input_stream(place) as file:
                    head = b""
                    while b"\n" not in head and (more := file.read(1 << 16)):
                        head += more
                lines.append(head.split(b"\n")[0].removesuffix(b"\r").decode())
            yield pdf.assign(header=lines)[["path", "header"]]

    return paths.select("path").mapInPandas(read, "path string, header string")


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Read CSV files that start with a header line, under a declared schema (no inference).

    Columns are found by their names in the header, in any order; those that the
    schema does not name are left out. Files below ``path`` are grouped by header,
    with one scan for each different one. A declared column that a header lacks raises.
    """
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    declared = {field.name: field for field in schema}
    below = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[cC][sS][vV]"}
    files = spark.read.format("binaryFile").options(**below).load(qualified_uri(spark, path))
    groups: dict[str, list[str]] = {}
    for file, header in _first_lines(files).collect():
        groups.setdefault(header, []).append(file)
    scans = []
    for header, paths in sorted(groups.items()):
        found = next(csv.reader([header], delimiter=options.get("sep", ",")))
        if missing := declared.keys() - set(found):
            raise ValueError(f"no column {', '.join(sorted(missing))} in the header of {paths[0]}")
        in_file = StructType([declared.get(name, StructField(name, StringType())) for name in found])
        reader = spark.read.options(**options).options(header="true", enforceSchema="false").schema(in_file)
        scans.append(reader.csv(paths).select(*declared))
    return reduce(DataFrame.union, scans) if scans else spark.createDataFrame([], schema)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Current contents of a catalog table."""
    return spark.table(name)
