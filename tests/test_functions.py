"""Column functions on small hand-built rows, odd values included."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstack.functions import (
    index_name,
    tag_if_image_matches,
    utc_hour,
    wallclock,
)

TIME_CASES = [
    ("2024-01-05 10:15:00", dt.datetime(2024, 1, 5, 10, 15)),
    ("2024-01-05T10:15:00", dt.datetime(2024, 1, 5, 10, 15)),
    ("  2024-03-10 02:30:00 ", dt.datetime(2024, 3, 10, 2, 30)),
    ("2024-1-5 3:04", dt.datetime(2024, 1, 5, 3, 4)),
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("2024-02-29 08:00:00", dt.datetime(2024, 2, 29, 8)),
    ("2024-01-05 10:15:00.123456", dt.datetime(2024, 1, 5, 10, 15, 0, 123456)),
    ("2024-01-05 10:15:07.5", dt.datetime(2024, 1, 5, 10, 15, 7, 500000)),
    ("2024-02-30 10:15:00", None),
    ("2023-02-29", None),
    ("2024-03-04 junk", None),
    ("2024-03", None),
    ("2024-01-05 24:00:00", None),
    ("2024-01-05 10:60", None),
    ("2024-01-05 10:15:60", None),
    ("2024-01-05 10:15:00Z", None),
    ("10/12/2024 12:39:19", None),
    ("bad", None),
    ("NULL", None),
    ("N/A", None),
    ("", None),
    ("24-01-05", None),
    (None, None),
]


def test_wallclock_accepts_only_real_dates_and_times(spark):
    df = spark.createDataFrame(TIME_CASES, "text string, expected timestamp_ntz")
    rows = df.select("text", "expected", wallclock("text").alias("got")).collect()
    for row in rows:
        assert row.got == row.expected, row.text


def test_wallclock_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "text string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(wallclock("text").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


def test_utc_hour_ignores_session_time_zone(spark):
    instant = dt.datetime(2024, 3, 10, 7, 45, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_seconds(utc_hour("t")).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == int(dt.datetime(2024, 3, 10, 7, tzinfo=dt.timezone.utc).timestamp())


# Made-up CSV lines for the test: quoted fields, unclosed quotes, empty fields, CR endings.
CSV_LINES = [
    "a,b,c",
    '"2024-11-28 04:06:00",2024-11-28 04:48:00,1',
    'x,"y,z",w',
    '"only one',
    'a,"b,c',
    ",,",
    "",
    '"",x',
    'a,b"c,d',
    "N/A,bad,3\r",
]


def split_outside_quotes(line: str) -> list[str]:
    """Brute force: every double quote toggles quoting; commas split only outside quotes."""
    fields, current, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append(current)
            current = ""
        else:
            current += ch
    return fields + [current]


def test_tagging_and_routing(spark):
    schema = "image string, beat string, version string, tags array<string>"
    rows = [
        ("postgres:15", "metricbeat", "8.10.2", None),
        ("prometheuscommunity/postgres-exporter", "metricbeat", "8.10.2", ["a"]),
        ("Postgres", "filebeat", "8.10.2", None),
        (None, None, None, None),
        ("postgres:15", "metricbeat", "8.10.2", ["postgres_logs"]),
        ("nginx", "metricbeat", None, []),
        ("postgres", "filebeat", "8.10.2", ["Postgres_Logs", None]),
    ]
    df = spark.createDataFrame(rows, schema)
    got = df.select(
        tag_if_image_matches("tags", "image").alias("tags"), index_name("beat", "version").alias("index")
    ).collect()
    assert [(r["tags"], r["index"]) for r in got] == [
        (["postgres_logs"], "metricbeat-8.10.2"),
        (["a", "postgres_logs"], "metricbeat-8.10.2"),
        (None, "filebeat-8.10.2"),
        (None, "_unrouted"),
        (["postgres_logs"], "metricbeat-8.10.2"),
        ([], "_unrouted"),
        (["Postgres_Logs", None, "postgres_logs"], "filebeat-8.10.2"),
    ]


@pytest.mark.parametrize("pattern, like", [("metricbeat-*", "metricbeat-%"), ("a_b*", "a\\_b%"), ("50%*", "50\\%%")])
def test_index_pattern_to_like(pattern, like):
    from tripstack.functions import index_pattern_to_like

    assert index_pattern_to_like(pattern) == like
