"""Changes on one silver table that build on each other, and reports over it."""

from pyspark.sql import functions as F

from tripstack.functions.times import format_wallclock
from tripstack.plans import silver


def test_maintained_table_has_all_three_changes(spark, sf001):
    trips = silver.silver_rows(spark, sf001)
    filled = F.coalesce("total_amount", F.col("fare_amount") + F.col("tip_amount") + F.col("tolls_amount"))
    wanted = trips.withColumn("total_amount", filled).where("total_amount is null or total_amount >= 0")
    found = silver.maintain_silver_trips(spark, sf001)
    assert found.count() == wanted.count() < trips.count()
    assert found.exceptAll(wanted).count() == 0


def test_row_counts_by_file(spark, sf001):
    rows = silver.silver_row_counts_by_file(spark, sf001).collect()
    assert sum(r["rows"] for r in rows) == silver.silver_rows(spark, sf001).count()
    assert all(r.parsed_pickups <= r["rows"] for r in rows) and sum(r.time_rejects for r in rows) > 0


def test_zone_pairs(spark, odd):
    pairs = silver.zone_pair_travel(spark, odd)
    trips = silver.merged_silver_rows(spark, odd)
    assert pairs.agg(F.sum("trips")).first()[0] == trips.count()
    pair = pairs.where("median_minutes is not null").orderBy(F.desc("trips")).first()
    same = trips.where(F.col("PULocationID").eqNullSafe(F.lit(pair[0])) & F.col("DOLocationID").eqNullSafe(F.lit(pair[1])))
    minutes = sorted(
        (r[1] - r[0]).total_seconds() / 60
        for r in same.select("pickup_time", "dropoff_time").collect()
        if None not in tuple(r) and r[1] >= r[0]
    )
    middle = len(minutes) // 2
    assert abs(pair.median_minutes - (minutes[middle] + minutes[~middle]) / 2) < 1e-9


def test_exported_times_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        time = spark.sql("select timestamp_ntz'2024-03-10 02:30:00.5' as t").select(format_wallclock("t"))
        assert time.first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
