"""Lake tables on the Spark catalog, replaced by writing a new folder and repointing the table.

A catalog table here is an external Parquet table. Every replacement writes a
complete new version folder first and only then points the table at it, so a
failed write leaves the previous version readable and a job may read the table
it replaces. Row updates and deletes are expressed the same way (read, change,
write a new version); on a partitioned table one job writes all partitions that
change, and only then do their locations move. Appends add files to the current
version. Every write counts its rows, and fails unless the stored files hold as many.

This is a single-writer scheme, not a transactional table format: two jobs
replacing the same table at once race on the repointing step, and superseded
version folders stay until an operator removes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""How the catalog lists the partition of null values."""


class StoredCountError(RuntimeError):
    """A table does not hold the rows that were written to it."""


class Written(NamedTuple):
    """A table after a write, and how many rows it holds."""

    table: DataFrame
    rows: int


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _literal(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def version_path(root: str, name: str, kind: str = "v") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{name.replace('.', '/')}/{kind}-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace unless it exists."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(name)}{where}")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _point_table(spark: SparkSession, name: str, path: str, schema: StructType, partition_by) -> None:
    """Let ``name`` stand for the files at ``path``.

    The new table is built under a name of its own and takes the old one's place
    by renaming; if that fails, the old table gets its name back.
    """
    mark = uuid.uuid4().hex[:8]
    fresh, former = f"{name}_new_{mark}", f"{name}_old_{mark}"
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {_quote(fresh)} ({_ddl(schema)}) USING parquet{parts} LOCATION {_literal(path)}")
    if partition_by:
        spark.sql(f"ALTER TABLE {_quote(fresh)} RECOVER PARTITIONS")
    replaces = spark.catalog.tableExists(name)
    if replaces:
        _rename(spark, name, former)
    try:
        _rename(spark, fresh, name)
    except Exception:
        if replaces:
            _rename(spark, former, name)
        raise
    if replaces:
        spark.sql(f"DROP TABLE {_quote(former)}")


def _rename(spark: SparkSession, name: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(to)}")


def _counting(df: DataFrame) -> tuple[DataFrameWriter, Observation]:
    """A writer of ``df`` that counts the rows that pass through it."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")).write, seen


def _check_count(name: str, wanted: int, held: int) -> None:
    if wanted != held:
        raise StoredCountError(f"{name} should hold {wanted} rows, but holds {held}")


def _save(df: DataFrame, path: str, partition_by=()) -> int:
    """Write ``df`` as Parquet files at ``path`` and return the number of rows, checked against the files."""
    # Rebalancing gathers each partition's rows in few tasks, and still splits large partitions.
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer, seen = _counting(rows)
    writer.format("parquet").mode("errorifexists").partitionBy(*partition_by).save(path)
    _check_count(path, seen.get["rows"], df.sparkSession.read.schema(df.schema).parquet(path).count())
    return seen.get["rows"]


def replace_counted(df: DataFrame, name: str, root: str, partition_by=()) -> Written:
    """Create the table or replace its rows and schema.

    The new version is written completely and its rows are counted before the
    catalog changes, so an error until then leaves the old table untouched.
    """
    path = version_path(root, name)
    rows = _save(df, path, partition_by)
    _point_table(df.sparkSession, name, path, df.schema, list(partition_by))
    return Written(df.sparkSession.table(name), rows)


def replace_table(df: DataFrame, name: str, root: str, partition_by=()) -> DataFrame:
    """As :func:`replace_counted`; returns the table as now stored."""
    return replace_counted(df, name, root, partition_by).table


def append_counted(df: DataFrame, name: str) -> Written:
    """Add rows to an existing table and keep the old ones; columns match by name."""
    spark = df.sparkSession
    before = row_count(spark, name)
    writer, seen = _counting(df.select(*spark.table(name).columns))
    writer.insertInto(name)
    spark.catalog.refreshTable(name)
    held = row_count(spark, name)
    _check_count(name, before + seen.get["rows"], held)
    return Written(spark.table(name), held)


def append_rows(df: DataFrame, name: str) -> DataFrame:
    """As :func:`append_counted`; returns the table as now stored."""
    return append_counted(df, name).table


def _rewrite(spark: SparkSession, name: str, hit: Column, change, root: str) -> DataFrame:
    """Apply ``change`` to the table, rewriting only partitions that hold rows where ``hit`` is true.

    The affected partitions are found with one distinct over the partition
    columns (one row per partition; null is a partition like any other) and
    written by one job. An unpartitioned table is rewritten whole as a new version.
    """
    table = spark.table(name)
    parts = partition_columns(spark, name)
    if not parts:
        return replace_table(change(table), name, root)
    # Every partition as one text, so that the scan can tell from its partitions alone which to read.
    partition = F.to_json(F.struct(*parts))
    affected = table.where(hit).select(*parts, partition.alias("_partition")).distinct().collect()
    if not affected:
        return table
    rows = change(table.where(partition.isin([r["_partition"] for r in affected])))
    write_partitions(rows, name, root, [tuple(r[c] for c in parts) for r in affected])
    return spark.table(name)


def write_partitions(df: DataFrame, name: str, root: str, emptied: list[tuple] = ()) -> int:
    """Add the partitions that ``df`` holds to a table, or replace them; returns the rows written.

    One job writes them all before the table changes. Partitions in ``emptied``
    that have no rows in ``df`` leave the table.
    """
    spark, parts, path = df.sparkSession, partition_columns(df.sparkSession, name), version_path(root, name, kind="p")
    rows = _save(df.select(*spark.table(name).columns), path, parts)
    file = F.min("_metadata.file_path").alias("file")
    written = spark.read.schema(spark.table(name).schema).parquet(path).groupBy(*parts).agg(file).collect()
    folders = {tuple(r[c] for c in parts): unquote(r["file"]).rsplit("/", 1)[0] for r in written}
    _move_partitions(spark, name, dict.fromkeys(emptied) | folders, parts)
    return rows


def _partition_spec(parts, key) -> str:
    return "PARTITION (" + ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(parts, key)) + ")"


def _locate(spark: SparkSession, name: str, spec: str, folder: str | None) -> None:
    """Let a partition stand for the files in ``folder``; without a folder it is taken from the table."""
    table = f"ALTER TABLE {_quote(name)}"
    if folder:
        spark.sql(f"{table} ADD IF NOT EXISTS {spec} LOCATION {_literal(folder)}")
        spark.sql(f"{table} {spec} SET LOCATION {_literal(folder)}")
    else:
        spark.sql(f"{table} DROP IF EXISTS {spec}")


def _move_partitions(spark: SparkSession, name: str, folders: dict[tuple, str | None], parts) -> None:
    """Move partitions to new folders; if the catalog fails, those moved so far go back."""
    moved, held = [], {tuple(r) for r in spark.table(name).select(*parts).distinct().collect()}
    try:
        for key, folder in folders.items():
            spec = _partition_spec(parts, key)
            former = None
            if key in held:
                described = spark.sql(f"DESCRIBE EXTENDED {_quote(name)} {spec}").where("col_name = 'Location'")
                former = described.first()["data_type"]
            moved.append((spec, former))
            _locate(spark, name, spec, folder)
    except Exception:
        for spec, former in moved:
            _locate(spark, name, spec, former)
        raise
    finally:
        spark.catalog.refreshTable(name)


def update_rows(spark: SparkSession, name: str, where: Column, assignments: dict[str, Column], root: str) -> DataFrame:
    """Set columns to new values on rows where ``where`` is true; unknown counts as false.

    Row count, multiplicity and every other column are kept. Partition columns
    cannot be assigned; only partitions holding matching rows are rewritten.
    """
    hit = F.coalesce(where, F.lit(False))
    if set(assignments) & set(partition_columns(spark, name)):
        raise ValueError("partition columns cannot be updated in place")

    def change(rows: DataFrame) -> DataFrame:
        return rows.select(
            *[
                (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
                for c in rows.columns
            ]
        )

    return _rewrite(spark, name, hit, change, root)


def delete_rows(spark: SparkSession, name: str, where: Column, root: str) -> DataFrame:
    """Drop rows where ``where`` is true; rows where it is false or unknown stay.

    Only partitions holding matching rows are rewritten.
    """
    hit = F.coalesce(where, F.lit(False))
    return _rewrite(spark, name, hit, lambda rows: rows.where(~hit), root)


def ensure_partitioned(spark: SparkSession, name: str, schema: StructType, partition_by, root: str) -> None:
    """Create an empty table with these columns and partitions unless it exists."""
    if not spark.catalog.tableExists(name):
        parts = ", ".join(f"`{c}`" for c in partition_by)
        where = _literal(version_path(root, name))
        spark.sql(f"CREATE TABLE {_quote(name)} ({_ddl(schema)}) USING parquet PARTITIONED BY ({parts}) LOCATION {where}")


def replace_partition(df: DataFrame, name: str, spec: dict, root: str) -> DataFrame:
    """Replace the rows of one partition, leaving every other partition untouched.

    ``df`` holds the partition's new rows (partition columns may be present and
    are dropped). Only this partition is written; its catalog location then
    moves to the new folder.
    """
    spark = df.sparkSession
    path = version_path(root, name, kind="p")
    _save(df.drop(*spec), path)
    _locate(spark, name, _partition_spec(spec, spec.values()), path)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def row_count(spark: SparkSession, name: str) -> int:
    """Rows in the table as stored."""
    return spark.table(name).count()


def describe_schema(df: DataFrame) -> DataFrame:
    """The frame's schema as rows: position from 1, column, Spark SQL type name, nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, 1)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string, nullable boolean")
