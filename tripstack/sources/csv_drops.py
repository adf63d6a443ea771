"""CSV drops stored as text lines: one row per (source_file, line_no, line).

Line 1 of each file is its header, naming the columns in the file's own
order. Headers are reduced to one row per file (column positions and width)
and joined to the body lines, so per-line work is a split and a lookup by
position. The header side has one row per file. Adaptive execution chooses the
join from its measured size and splits the partitions of very large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.functions.text import as_number, csv_fields, is_blank, strip_cr, unquote
from tripstack.sinks.files import file_key

# Columns of a trip CSV drop and their types, in export order.
TRIP_CSV_COLUMNS = (
    ("tpep_pickup_datetime", "string"),
    ("tpep_dropoff_datetime", "string"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("total_amount", "double"),
)


def _position_col(name: str) -> str:
    return f"_pos_{name.lower()}"


def csv_headers(lines: DataFrame, columns=TRIP_CSV_COLUMNS) -> DataFrame:
    """One row per file: its header text, field count and the 1-based position of each known column."""
    header = strip_cr(F.col("line"))
    names = F.transform(csv_fields(header), lambda f: F.lower(unquote(f)))
    positions = {
        _position_col(name): F.array_position(F.col("_names"), name.lower()).cast("int")
        for name, _ in columns
    }
    return (
        lines.where(F.col("line_no") == 1)
        .select("source_file", header.alias("header"), names.alias("_names"))
        .withColumns({"expected_count": F.size("_names"), **positions})
        .drop("_names")
    )


def classify_csv_lines(lines: DataFrame, columns=TRIP_CSV_COLUMNS) -> DataFrame:
    """Every body line (after line 1) of a file with a header, labelled blank, header, record or reject.

    A line is taken without one trailing carriage return. Blank lines and
    repeated headers are skipped; any other line is a record when its field
    count equals the header's and a reject otherwise. ``fields`` holds the
    line split at commas outside quotes, computed once per line.
    """
    body = lines.where(F.col("line_no") > 1).select(
        "source_file", "line_no", "line", strip_cr(F.col("line")).alias("text")
    )
    joined = body.join(csv_headers(lines, columns), "source_file")
    with_fields = joined.withColumn("fields", csv_fields("text"))
    kind = (
        F.when(is_blank("text"), "blank")
        .when(F.col("text") == F.col("header"), "header")
        .when(F.col("field_count") == F.col("expected_count"), "record")
        .otherwise("reject")
    )
    return with_fields.withColumn("field_count", F.size("fields")).withColumn("kind", kind)


def rejects(classified: DataFrame) -> DataFrame:
    """Quarantine rows from labelled lines: the line as stored, its width and the header's."""
    return classified.where(F.col("kind") == "reject").select(
        "source_file", "line_no", "line", "field_count", "expected_count"
    )


def rejected_csv_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: body lines whose width differs from the header's, with both widths."""
    return rejects(classify_csv_lines(lines))


def typed_records(classified: DataFrame, columns=TRIP_CSV_COLUMNS) -> DataFrame:
    """Typed trips from lines labelled by :func:`classify_csv_lines`: one row per record line.

    Enclosing quotes are removed; empty fields and numbers that do not read as
    numbers become null; columns missing from a header are null and extra ones
    are dropped. Repeated records stay.
    """
    records = classified.where(F.col("kind") == "record")
    # First pick each column's field by position, then clean it: two plain
    # projections keep the generated code small and evaluate each lookup once.
    picked = records.select(
        "source_file",
        "line_no",
        *[
            F.when(F.col(_position_col(name)) > 0, F.try_element_at("fields", F.col(_position_col(name)))).alias(name)
            for name, _ in columns
        ],
    )
    values = []
    for name, type_name in columns:
        text = unquote(F.col(name))
        raw = F.when(text != "", text)
        value = raw if type_name == "string" else as_number(raw, type_name)
        values.append(value.alias(name))
    return picked.select("source_file", "line_no", *values)


def parse_csv_records(lines: DataFrame, columns=TRIP_CSV_COLUMNS) -> DataFrame:
    """Typed records of the CSV drops, columns mapped by each file's header (see :func:`typed_records`)."""
    return typed_records(classify_csv_lines(lines, columns), columns)


def parquet_name_for(source_file: str = "source_file"):
    """Object key of the columnar copy: the final ``.csv`` replaced by ``.parquet``."""
    key = F.col(source_file)
    return F.when(key.endswith(".csv"), F.concat(F.left(key, F.length(key) - 4), F.lit(".parquet"))).otherwise(
        F.concat(key, F.lit(".parquet"))
    )


def csv_header_columns(lines: DataFrame) -> DataFrame:
    """Per file, its body line count and header names as written (split at commas)."""
    header = lines.where(F.col("line_no") == 1).select(
        "source_file", F.split(strip_cr(F.col("line")), ",", -1).alias("columns")
    )
    counts = lines.groupBy("source_file").agg(F.count_if(F.col("line_no") > 1).alias("rows"))
    return counts.join(header, "source_file", "left")


def store_csv_lines(spark: SparkSession, bucket: str, path: str) -> DataFrame:
    """Read every CSV file below ``bucket`` into numbered lines, stored at ``path``.

    Returns source_file (the file's key in the bucket), line_no (from 1) and line.
    Large files are read in blocks by many tasks; a line's number is its place in
    its block plus the lines of the blocks before. Lines end at a line feed only,
    so a carriage return before it stays part of the line.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]")
    reader.option("lineSep", "\n").text(bucket).select(
        file_key(spark, bucket).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.mode("errorifexists").parquet(path)
    lines = spark.read.parquet(path)
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("source_file", "block")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("lines"))
        .withColumn("lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    )
    number = F.col("place") - F.col("first_place") + F.col("lines_before") + 1
    return lines.join(blocks, ["source_file", "block"]).select("source_file", number.alias("line_no"), "line")
