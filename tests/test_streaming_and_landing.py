"""Streams equal their batch counterparts after stops and restarts; landing writes bytes once."""

import datetime as dt
import io
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from tripstack.operators.downloads import with_bodies
from tripstack.operators.enrich import enrich_trips
from tripstack.operators.telemetry import route_events
from tripstack.plans.downloads import run_landing, run_manifest_to_bronze
from tripstack.sinks.files import land_objects
from tripstack.sources.fetch import copy_to
from tripstack.sources.files import scan_csv
from tripstack.streaming.telemetry import read_index_store, route_stream, stream_events
from tripstack.streaming.trips import ingest_incremental


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _deliver(trips, landing, n):
    first = F.xxhash64("source_file") < 0
    part = trips.where(first) if n == 1 else trips.where(~first)
    part.write.parquet(f"{landing}/delivery-{n}")


def test_incremental_ingest_survives_stops_and_replays(spark, odd, scratch):
    trips = spark.read.parquet(f"{odd}/trip_records.parquet")
    source, table = f"{scratch}/landing/*/*.parquet", "t_stream.trips"
    spark.sql("CREATE NAMESPACE IF NOT EXISTS t_stream")

    def ingest():
        ingest_incremental(spark, source, trips.schema, table, scratch, f"{scratch}/ckpt")

    for n in (1, 2, 3):
        if n < 3:
            _deliver(trips, f"{scratch}/landing", n)
        ingest()
    _same_multiset(spark.table(table).drop("delivery"), enrich_trips(trips))
    # As if the last run had stopped after it stored its rows and before it noted that: the batch is repeated.
    os.remove(f"{scratch}/ckpt/commits/1")
    os.remove(f"{scratch}/ckpt/commits/.1.crc")
    ingest()
    _same_multiset(spark.table(table).drop("delivery"), enrich_trips(trips))
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 2
    # A new stream adds to what the earlier one brought.
    ingest_incremental(spark, source, trips.schema, table, scratch, f"{scratch}/other-ckpt")
    assert spark.table(table).count() == 2 * trips.count()


def test_routed_stream_equals_batch_and_echoes(spark, odd, scratch):
    path = f"{odd}/telemetry_events.parquet"
    events = spark.read.parquet(path)
    stream = stream_events(spark, path[:-1] + "[t]", events.schema)
    for q in route_stream(stream, f"{scratch}/idx", f"{scratch}/ckpt", echo=f"{scratch}/echo"):
        q.awaitTermination()
    stored = read_index_store(spark, f"{scratch}/idx").select(*events.columns, "index")
    _same_multiset(stored, route_events(events))
    assert spark.read.json(f"{scratch}/echo").count() == events.count()
    # A restart with nothing new writes nothing twice.
    stream = stream_events(spark, path[:-1] + "[t]", events.schema)
    for q in route_stream(stream, f"{scratch}/idx", f"{scratch}/ckpt", echo=f"{scratch}/echo"):
        q.awaitTermination()
    assert read_index_store(spark, f"{scratch}/idx").count() == events.count()


def test_landing_writes_each_key_once_and_never_replaces(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up download attempts for the test.
    responses = spark.createDataFrame(
        [
            (1, "https://h/d/a.parquet", t0, 200, b"AAA", None),
            (2, "https://h/d/a.parquet", t0 + dt.timedelta(1), 200, b"AAA-later", None),
            (3, "https://h/d/b.parquet", t0, 503, b"busy", None),
            (4, "https://h/d/c.parquet", t0, None, None, "connection refused"),
            (5, "https://h/d/known.parquet", t0, 200, b"K", None),
            (6, "https://h/d/e.csv", t0, 200, None, None),
            (7, "https://h/d/f.csv", t0, 200, b"", None),
        ],
        "response_id bigint, url string, requested_at timestamp, status_code int, content binary, error string",
    )
    lake = spark.createDataFrame([("nyc-taxi/known.parquet",)], "object_key string")
    bucket = f"{scratch}/bucket"
    first = {r.response_id: r for r in run_landing(spark, responses, lake, bucket, f"{scratch}/first").collect()}
    assert {k: (r.status, r.bytes, r.error) for k, r in first.items()} == {
        1: ("landed", 3, None),
        2: ("skipped", None, None),
        3: ("failed", None, "HTTP 503"),
        4: ("failed", None, "connection refused"),
        5: ("skipped", None, None),
        6: ("failed", None, "HTTP 200"),
        7: ("landed", 0, None),
    }
    with open(os.path.join(bucket, "nyc-taxi", "a.parquet"), "rb") as f:
        assert f.read() == b"AAA"
    assert not os.path.exists(os.path.join(bucket, "nyc-taxi", "known.parquet"))
    again = {r.response_id: r.status for r in run_landing(spark, responses, lake, bucket, f"{scratch}/again").collect()}
    assert again[1] == "skipped" and again[7] == "skipped"
    # A task that is repeated after it stored its objects reports them as its own.
    plan = with_bodies(spark.read.parquet(f"{scratch}/first-plan"), responses)
    repeated = {r.response_id: r for r in land_objects(plan, bucket).collect()}
    assert repeated == first
    assert sorted(os.listdir(os.path.join(bucket, "nyc-taxi"))) == ["a.parquet", "f.csv"]


def test_csv_columns_are_found_by_name(spark, scratch):
    with open(os.path.join(scratch, "swapped.csv"), "w") as f:
        f.write("b,other,a\n1,x,one\n2,y,two\n")
    rows = scan_csv(spark, f"{scratch}/swapped.csv", "a string, b int").collect()
    assert [tuple(r) for r in rows] == [("one", 1), ("two", 2)]
    with open(os.path.join(scratch, "ordered.csv"), "w") as f:
        f.write('a,"b"\r\nthree,3\r\n')
    rows = scan_csv(spark, scratch, "a string, b int").collect()
    assert sorted(tuple(r) for r in rows) == [("one", 1), ("three", 3), ("two", 2)]
    with pytest.raises(ValueError, match="no column c"):
        scan_csv(spark, f"{scratch}/swapped.csv", "a string, c int")


def test_manifest_to_bronze(spark, scratch):
    src, bucket = os.path.join(scratch, "remote"), f"{scratch}/bucket"
    os.makedirs(src)
    for name, body in [("one.parquet", b"\x00\x01one"), ("two.csv", b"a,b\n1,2\n"), ("other-one", b"later")]:
        with open(os.path.join(src, name), "wb") as f:
            f.write(body)
    # Made-up manifests for the test: CRLF ends, padding, a blank line, a repeat, a note, a missing file, an
    # address that is no HTTP one, and one more host for a file's name.
    one, two, gone, other = "https://h/one.parquet", "HTTP://h/d/two.csv", "http://h/gone.parquet", "http://i/one.parquet"
    local = f"file://{src}/one.parquet"
    body = f"{one}\r\n  {two}  \n\n{one}\n# note à revoir\n{gone}\n{other}\n{local}\nhttp://i/two.csv\n"
    manifests = spark.createDataFrame([(1, body)], "manifest_id bigint, body string")
    places = {one: "one.parquet", two: "two.csv", other: "other-one"}
    mirror = spark.createDataFrame([(url, f"file://{src}/{name}") for url, name in places.items()], "url string, location string")
    lake = spark.createDataFrame([], "object_key string")
    report = run_manifest_to_bronze(spark, manifests, lake, bucket, f"{scratch}/run", mirror=mirror)
    assert [(r.url, r.status, r.bytes) for r in report.orderBy("pos").collect()] == [
        (one, "landed", 5), (two, "landed", 8), (one, "skipped", None), ("# note à revoir", "failed", None),
        (gone, "failed", None), (other, "skipped", None), (local, "failed", None), ("http://i/two.csv", "skipped", None),
    ]
    assert sorted(os.listdir(f"{bucket}/nyc-taxi")) == ["one.parquet", "two.csv"]
    with open(f"{bucket}/nyc-taxi/one.parquet", "rb") as f:
        assert f.read() == b"\x00\x01one"
    asked = spark.read.parquet(f"{scratch}/run/downloads")
    assert {(r.url, r.status) for r in asked.collect()} == {(one, "landed"), (two, "landed"), (gone, "failed")}
    again = run_manifest_to_bronze(spark, manifests, lake, bucket, f"{scratch}/again", mirror=mirror)
    assert {r.status for r in again.collect()} == {"skipped", "failed"}


def test_file_larger_than_the_copying_process_may_grow(scratch):
    size = 400 << 20
    with open(f"{scratch}/large", "wb") as f:
        f.truncate(size)
    limited = (
        "import resource, sys; from tripstack.sources.fetch import copy_to\n"
        "used = int(open('/proc/self/statm').read().split()[0]) * resource.getpagesize()\n"
        "resource.setrlimit(resource.RLIMIT_AS, (used + (300 << 20),) * 2)\n"
        "with open(sys.argv[2], 'wb') as out: print(copy_to(sys.argv[1], out, 5))"
    )
    done = subprocess.run(
        [sys.executable, "-c", limited, f"file://{scratch}/large", f"{scratch}/copy"], capture_output=True, text=True
    )
    assert done.stdout.strip() == str(size) == str(os.path.getsize(f"{scratch}/copy")), done.stderr


@pytest.mark.parametrize(
    "status, length, found", [(200, "6", 6), (200, None, 6), (200, "9", "got 6 of 9 bytes"), (204, "6", "HTTP 204")]
)
def test_answers_of_web_hosts(monkeypatch, status, length, found):
    """A made-up answer stands in for the host, as the test opens no connection."""

    class Answer(io.BytesIO):
        headers = {"Content-Length": length} if length else {}

    answer = Answer(b"abcdef")
    answer.status = status
    monkeypatch.setattr("urllib.request.urlopen", lambda url, timeout: answer)
    if isinstance(found, int):
        assert copy_to("https://h/f", io.BytesIO(), 5) == found
    else:
        with pytest.raises(OSError, match=found):
            copy_to("https://h/f", io.BytesIO(), 5)
