"""Estimated fares: accuracy on a month that was not learned from, and odd trips."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tripstack.operators.fares import estimated_fare, learn_fares
from tripstack.plans import quality
from tripstack.plans.silver import silver_rows

SCHEMA = "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, trip_distance double, fare_amount double"


def test_new_month_is_estimated_from_earlier_trips(spark, sf001):
    rows = quality.fare_estimates(spark, sf001).collect()
    silver = silver_rows(spark, sf001)
    assert len(rows) == silver.where("pickup_year = 2024 and pickup_month = 12").count()
    past = silver.where("pickup_time < timestamp_ntz'2024-12-01'").agg(F.median("fare_amount")).first()[0]
    known = [r for r in rows if r.fare_amount is not None]
    off = statistics.median(abs(r.estimated_fare - r.fare_amount) for r in known)
    assert off < statistics.median(abs(past - r.fare_amount) for r in known) / 3


def made_up_trips(count):
    """Trips made up for the test: 3 dollars, 2 a mile and 0.5 a minute; every tenth is a refund."""
    start = dt.datetime(2024, 1, 1)
    for i in range(count):
        miles, minutes = 1 + i % 17, 5 + i % 23
        fare = 3 + 2 * miles + minutes / 2
        yield start, start + dt.timedelta(minutes=minutes), float(miles), -fare if i % 10 == 0 else fare


def test_refunds_do_not_move_the_fit(spark):
    model = learn_fares(spark.createDataFrame(made_up_trips(2000), SCHEMA))
    assert model[:3] == pytest.approx((3, 2, 0.5), abs=0.2)


@pytest.mark.parametrize("past", [[], [(None, None, None, None)], [(None, None, 1.0, 7.0)] * 3, list(made_up_trips(500))])
def test_every_trip_gets_a_finite_fare(spark, past):
    model = learn_fares(spark.createDataFrame(past, SCHEMA))
    far = dt.datetime(9999, 1, 1)
    odd = [(None, None, None, None), (far, dt.datetime(1, 1, 1), float("nan"), 1.0), (far, far, float("inf"), 1.0), (far, far, -1e300, 1.0)]
    found = spark.createDataFrame(odd, SCHEMA).select(estimated_fare(model).alias("fare")).collect()
    assert all(r.fare is not None and abs(r.fare) < 1000 for r in found)
