"""Plans that hold at scale: pruned scans, pushed filters, no Python outside the landing writer."""
from tripstack.plans import csv_drops, downloads, quality, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_reaches_the_scan(spark, sf001):
    plan = _plan(telemetry.scan_index_range(spark, sf001))
    assert "PushedFilters" in plan and "event_time" in plan.split("PushedFilters")[1]


def test_no_python_outside_landing(spark, sf001):
    for df in [
        quality.trip_time_rejects(spark, sf001),
        quality.out_of_period_trips(spark, sf001),
        csv_drops.csv_rejected_lines(spark, sf001),
        downloads.pending_downloads(spark, sf001),
        telemetry.container_cpu_hourly(spark, sf001),
    ]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan
