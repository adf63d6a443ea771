"""CSV drop parsing against a plain-Python re-implementation of the same rules, line by line."""

import os
from urllib.parse import unquote as unquote_url

import pytest

from tests.test_functions import split_outside_quotes
from tripstack.plans.csv_drops import csv_drops_to_parquet
from tripstack.sources.csv_drops import TRIP_CSV_COLUMNS, parse_csv_records, rejected_csv_lines, store_csv_lines


def _strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def _unquote(f):
    return f[1:-1] if len(f) >= 2 and f.startswith('"') and f.endswith('"') else f


def _fields(text):
    return split_outside_quotes(text)


def _number(text, kind):
    if text is None:
        return None
    try:
        return int(text.strip()) if kind == "bigint" else float(text.strip())
    except ValueError:
        return None


def brute_force(lines):
    headers = {f: _strip_cr(l) for f, n, l in lines if n == 1}
    records, rejects = [], []
    for f, n, line in lines:
        if n == 1 or f not in headers:
            continue
        text, header = _strip_cr(line), headers[f]
        if not text.strip() or text == header:
            continue
        names = [_unquote(h).lower() for h in _fields(header)]
        fields = _fields(text)
        if len(fields) != len(names):
            rejects.append((f, n, line, len(fields), len(names)))
            continue
        row = [f, n]
        for name, kind in TRIP_CSV_COLUMNS:
            value = _unquote(fields[names.index(name.lower())]) if name.lower() in names else None
            value = None if value == "" else value
            row.append(value if kind == "string" else _number(value, kind))
        records.append(tuple(row))
    return records, rejects


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_parse_matches_brute_force(spark, request, folder):
    lines_df = spark.read.parquet(f"{request.getfixturevalue(folder)}/trip_csv_lines.parquet")
    lines = [tuple(r) for r in lines_df.collect()]
    records, rejects = brute_force(lines)
    def key(r):
        return (r[0], r[1])

    got = sorted((tuple(r) for r in parse_csv_records(lines_df).collect()), key=key)
    assert got == sorted(records, key=key)
    got_rejects = sorted((tuple(r) for r in rejected_csv_lines(lines_df).collect()), key=key)
    assert got_rejects == sorted(rejects, key=key)


def test_csv_drops_to_silver_matches_brute_force(spark, sf001):
    from tripstack.plans.csv_drops import csv_drops_to_silver

    lines = [tuple(r) for r in spark.read.parquet(f"{sf001}/trip_csv_lines.parquet").collect()]
    records, _ = brute_force(lines)
    got = csv_drops_to_silver(spark, sf001)
    assert got.columns[-5:] == ["pickup_time", "dropoff_time", "trip_date", "pickup_month", "pickup_year"]

    def key(r):
        return (r[0], r[1])

    assert sorted((tuple(r)[:13] for r in got.collect()), key=key) == sorted(records, key=key)


def test_lines_of_csv_files_are_numbered_across_blocks(spark, scratch):
    # Made up for this test: one file that is read in many blocks, one short file with a blank line.
    texts = {"a/long name+1.csv": [f"{i},x\r" for i in range(5000)], "b.CSV": ["h", "", "last"]}
    os.makedirs(f"{scratch}/bucket/a")
    for key, lines in texts.items():
        with open(f"{scratch}/bucket/{key}", "w", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        stored = store_csv_lines(spark, f"{scratch}/bucket", f"{scratch}/lines")
        got = {(r.source_file, r.line_no, r.line) for r in stored.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(key, n, line) for key, lines in texts.items() for n, line in enumerate(lines, 1)}


def test_each_csv_drop_becomes_one_parquet_file(spark, sf001):
    stored = csv_drops_to_parquet(spark, sf001)
    by_file = {}
    for row in stored.collect():
        by_file.setdefault(row.target_file, []).append(tuple(row)[1:])
    files = {unquote_url(f).removeprefix("file://"): f for f in stored.inputFiles()}
    assert {f.split("/objects/")[1] for f in files} == by_file.keys()
    for path in files:
        alone = spark.read.parquet(path)
        rows = by_file[path.split("/objects/")[1]]
        assert sorted(map(str, rows)) == sorted(str(tuple(r)) for r in alone.collect())
        assert {path.split("/objects/")[1].replace(".parquet", ".csv")} == {r[0] for r in rows}
    lines = spark.read.parquet(f"{sf001}/trip_csv_lines.parquet")
    assert stored.drop("target_file").exceptAll(parse_csv_records(lines)).count() == 0
    assert stored.count() == parse_csv_records(lines).count()
