"""The periodic update from remote files to gold, with a file that comes late and a run that broke off."""

import os

import pytest

from tripstack.plans import refresh

TRIP = "tpep_pickup_datetime string, tpep_dropoff_datetime string, total_amount double"


def test_runs_build_on_each_other(spark, scratch, monkeypatch):
    # Trips made up for the test, one file a month, with a made-up host.
    for month, amounts in (("01", [1.0, 2.0]), ("02", [5.0])):
        rows = [(f"2024-{month}-03 10:00:00", None, a) for a in amounts]
        spark.createDataFrame(rows, TRIP).coalesce(1).write.parquet(f"{scratch}/remote/{month}")
    files = {
        f"https://h/{month}.parquet": next(
            f"{scratch}/remote/{month}/{f}" for f in os.listdir(f"{scratch}/remote/{month}") if f.endswith(".parquet")
        )
        for month in ("01", "02")
    }
    manifests = spark.createDataFrame([(1, "\n".join(files))], "manifest_id long, body string")
    runs = iter(range(9))

    def run(offered):
        mirror = spark.createDataFrame(list(files.items())[:offered], "url string, location string")
        folder = f"{scratch}/run-{next(runs)}"
        gold = refresh.run_refresh(spark, manifests, f"{scratch}/bucket", "t_refresh.trips", folder, mirror=mirror)
        return sorted((str(r.trip_date), r.total_trips, r.total_revenue) for r in gold.collect())

    january, february = ("2024-01-03", 2, 3.0), ("2024-02-03", 1, 5.0)
    assert run(1) == [january]
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "write_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(2)
    assert sorted(os.listdir(f"{scratch}/bucket/nyc-taxi")) == ["01.parquet", "02.parquet"]
    assert run(2) == [january, february] == run(2)
