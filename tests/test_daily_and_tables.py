"""Daily statistics on edge rows, and the table operations' guarantees."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstack.operators import dedupe
from tripstack.operators.dedupe import deduplicate_trips
from tripstack.operators.enrich import enrich_trips
from tripstack.plans import gold
from tripstack.sinks.datamart import  publish_datamart
from tripstack.sinks import tables
from tripstack.sinks.tables import (
    StoredCountError,
    append_counted,
    append_rows,
    delete_rows,
    describe_schema,
    ensure_namespace,
    replace_counted,
    replace_partition,
    replace_table,
    update_rows,
)

EDGE_TRIPS = [
    ("f1", "2024-01-01 00:00:00", 10.0),
    ("f1", "2024-01-01 23:59:59", 20.0),
    ("f2", "2024-01-01 23:59:59", 20.0),
    ("f1", "2024-01-01 12:00:00", None),
    ("f1", "2024-02-29 08:00:00", -5.5),
    ("f1", "2024-03-10 02:30:00", None),
    ("f1", "bad", 7.0),
    ("f1", "2024-03-04 junk", 1.0),
    ("f1", None, 4.0),
]


@pytest.fixture()
def edge(spark):
    df = spark.createDataFrame(EDGE_TRIPS, "source_file string, tpep_pickup_datetime string, total_amount double")
    return enrich_trips(df.withColumn("tpep_dropoff_datetime", F.col("tpep_pickup_datetime")))


def _by_day(df):
    return {r.trip_date: (r.total_trips, r.avg_fare, r.max_fare, r.total_revenue) for r in df.collect()}


def test_dedupe_by_file_number_equals_comparing_names(spark, edge, monkeypatch, capsys):
    trips = edge.union(edge.withColumn("source_file", F.lit(None).cast("string")))
    numbered = deduplicate_trips(trips)
    numbered.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    monkeypatch.setattr(dedupe, "NUMBERED_FILES", 1)
    assert sorted(map(str, deduplicate_trips(trips).collect())) == sorted(map(str, numbered.collect()))


def test_trips_without_a_day_do_not_stop_the_datamart(spark, odd):
    days = {r.trip_date: r for r in gold.silver_to_gold(spark, odd).collect()}
    loaded = gold.publish_datamart(spark, odd)
    assert {r.trip_date: r.total_trips for r in loaded.collect()} == {d: r.total_trips for d, r in days.items() if d}
    assert [r.total_trips for r in spark.table(gold.QUARANTINE_GOLD).collect()] == [days[None].total_trips]


def test_failed_replace_keeps_old_table(spark, edge, scratch):
    ensure_namespace(spark, "t_fail", f"{scratch}/ns")
    replace_table(edge, "t_fail.trips", scratch)
    broken = edge.withColumn("total_amount", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(Exception):
        replace_table(broken, "t_fail.trips", scratch)
    assert spark.table("t_fail.trips").count() == len(EDGE_TRIPS)


def test_update_delete_append_keep_unknown_rows(spark, edge, scratch):
    ensure_namespace(spark, "t_ops", f"{scratch}/ns")
    replace_table(edge, "t_ops.trips", scratch)
    updated = update_rows(spark, "t_ops.trips", F.col("total_amount").isNull(), {"total_amount": F.lit(1.5)}, scratch)
    assert sorted(r.total_amount for r in updated.collect()) == sorted(
        [1.5 if a is None else a for _, _, a in EDGE_TRIPS]
    )
    kept = delete_rows(spark, "t_ops.trips", F.col("total_amount") < 0, scratch)
    assert kept.count() == len(EDGE_TRIPS) - 1
    missing = sum(1 for _, _, a in EDGE_TRIPS if a is None)
    again = append_rows(edge.where(F.col("total_amount").isNull()), "t_ops.trips")
    assert again.count() == len(EDGE_TRIPS) - 1 + missing


def test_replace_partition_touches_one_month(spark, edge, scratch):
    ensure_namespace(spark, "t_part", f"{scratch}/ns")
    table = replace_table(edge, "t_part.trips", scratch, ("pickup_year", "pickup_month"))
    before = {r.tpep_pickup_datetime for r in table.where("pickup_month <> 1 or pickup_month is null").collect()}
    month = spark.table("t_part.trips").where("pickup_year = 2024 and pickup_month = 1")
    after = replace_partition(deduplicate_trips(month.select(*edge.columns)), "t_part.trips", {"pickup_year": 2024, "pickup_month": 1}, scratch)
    assert after.where("pickup_month = 1").count() == 3
    assert {r.tpep_pickup_datetime for r in after.where("pickup_month <> 1 or pickup_month is null").collect()} == before
    assert after.where("pickup_year is null").count() == 3


def test_month_filter_reads_one_partition(spark, edge, scratch, capsys):
    ensure_namespace(spark, "t_prune", f"{scratch}/ns")
    replace_table(edge, "t_prune.trips", scratch, ("pickup_year", "pickup_month"))
    df = spark.table("t_prune.trips").where("pickup_year = 2024 and pickup_month = 2")
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(pickup_year" in plan
    assert "pickup_month=2]" in plan and "pickup_month=1" not in plan
    assert df.count() == 1


def test_describe_schema(edge):
    rows = describe_schema(edge).collect()
    assert [(r.position, r.column, r.type) for r in rows][-5:] == [
        (5, "pickup_time", "timestamp_ntz"),
        (6, "dropoff_time", "timestamp_ntz"),
        (7, "trip_date", "date"),
        (8, "pickup_month", "int"),
        (9, "pickup_year", "int"),
    ]
    assert all(r.nullable for r in rows)


def test_partitioned_delete_and_update_rewrite_only_matching_partitions(spark, edge, scratch):
    ensure_namespace(spark, "t_pdel", f"{scratch}/ns")
    replace_table(edge, "t_pdel.trips", scratch, ("pickup_year", "pickup_month"))

    def files(where):
        return set(spark.table("t_pdel.trips").where(where).inputFiles())

    january = files("pickup_month = 1")
    unparsed = files("pickup_year is null")
    kept = delete_rows(spark, "t_pdel.trips", F.col("total_amount") < 0, scratch)
    assert kept.count() == len(EDGE_TRIPS) - 1
    assert kept.where("total_amount < 0").count() == 0
    assert files("pickup_month = 1") == january and files("pickup_year is null") == unparsed
    updated = update_rows(
        spark, "t_pdel.trips", F.col("tpep_pickup_datetime") == "2024-01-01 12:00:00", {"total_amount": F.lit(2.0)}, scratch
    )
    assert updated.where("total_amount = 2.0").count() == 1
    assert updated.count() == len(EDGE_TRIPS) - 1
    assert files("pickup_year is null") == unparsed
    with pytest.raises(ValueError):
        update_rows(spark, "t_pdel.trips", F.lit(True), {"pickup_month": F.lit(1)}, scratch)


def test_writes_report_and_check_the_stored_count(spark, edge, scratch, monkeypatch):
    ensure_namespace(spark, "t_count", f"{scratch}/ns")
    assert replace_counted(edge.limit(0), "t_count.trips", scratch).rows == 0
    assert replace_counted(edge.repartition(3), "t_count.trips", scratch, ("pickup_year",)).rows == len(EDGE_TRIPS)
    assert append_counted(edge, "t_count.trips").rows == 2 * len(EDGE_TRIPS)
    monkeypatch.setattr(tables, "row_count", lambda *_: 5)
    with pytest.raises(StoredCountError):
        append_counted(edge, "t_count.trips")


def test_error_in_one_partition_leaves_all_as_they_were(spark, edge, scratch, monkeypatch):
    ensure_namespace(spark, "t_whole", f"{scratch}/ns")
    named = edge.withColumn("zone", F.when(F.col("pickup_month") == 1, "a b/c%").otherwise(F.col("pickup_month").cast("string")))
    before = replace_table(named, "t_whole.trips", scratch, ("zone",)).collect()

    def held():
        return sorted(map(str, spark.table("t_whole.trips").collect()))

    fails = F.when(F.col("zone") == "2", F.raise_error(F.lit("boom")).cast("double")).otherwise(0.5)
    with pytest.raises(Exception, match="boom"):
        update_rows(spark, "t_whole.trips", F.lit(True), {"total_amount": fails}, scratch)
    assert held() == sorted(map(str, before))

    moves, locate = [], tables._locate

    def fail_at_third(*args):
        moves.append(args)
        if len(moves) == 3:
            raise RuntimeError("catalog")
        locate(*args)

    monkeypatch.setattr(tables, "_locate", fail_at_third)
    with pytest.raises(RuntimeError, match="catalog"):
        update_rows(spark, "t_whole.trips", F.lit(True), {"total_amount": F.lit(0.5)}, scratch)
    assert held() == sorted(map(str, before))
    monkeypatch.setattr(tables, "_locate", locate)
    changed = update_rows(spark, "t_whole.trips", F.lit(True), {"total_amount": F.lit(0.5)}, scratch)
    assert [r.total_amount for r in changed.collect()] == [0.5] * len(EDGE_TRIPS)
    assert delete_rows(spark, "t_whole.trips", F.col("zone") == "a b/c%", scratch).count() == len(EDGE_TRIPS) - 4
    assert spark.sql("SHOW PARTITIONS t_whole.trips").count() == 3
