"""Fares that trips should have cost, learned from trips of the past.

A meter charges by distance and time, so a straight line through both is fitted.
All past trips count: they are first gathered into cells of a tenth of a mile and
a whole minute, which are bounded in number whatever the size of the table, and
the fit reads only the cells. Each cell gives its median fare, and the fit itself
gives little weight to cells far off the line, so refunds and typing errors
hardly move it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_MILES = 100
MAX_MINUTES = 240
"""Longer trips, and those of no length, count as not measured."""

MIN_CELLS = 30
"""With fewer cells every trip is estimated at the median fare."""


class FareModel(NamedTuple):
    """Dollars at the start, per mile and per minute, and what stands in for a missing distance or time."""

    start: float
    per_mile: float
    per_minute: float
    usual_miles: float = 0.0
    usual_minutes: float = 0.0


def trip_miles() -> Column:
    """The trip's distance, null where it is missing or cannot be right."""
    miles = F.col("trip_distance")
    return F.when((miles > 0) & (miles <= MAX_MILES), miles)


def trip_minutes() -> Column:
    """Wall-clock minutes from pickup to drop-off, null where they are missing or cannot be right."""
    seconds = (F.col("dropoff_time") - F.col("pickup_time")).cast("interval second").cast("decimal(18,6)").cast("double")
    return F.when((seconds > 0) & (seconds <= 60 * MAX_MINUTES), seconds / 60)


def learn_fares(past: DataFrame) -> FareModel:
    """Fit the fare of ``past`` trips; rows without a finite fare are left out.

    Without any fare the estimate is zero; with too few measured trips it is the median fare.
    """
    fare = F.col("fare_amount")
    past = past.where(fare.isNotNull() & ~F.isnan(fare) & (F.abs(fare) < float("inf")))
    cells = (
        past.groupBy(F.round(trip_miles(), 1).alias("miles"), F.round(trip_minutes()).alias("minutes"))
        .agg(F.percentile_approx("fare_amount", 0.5).alias("fare"), F.count("*").cast("double").alias("trips"))
        .persist()
    )
    try:
        measured = cells.where("miles is not null and minutes is not null")
        trips = F.col("trips").cast("long")
        usual = measured.agg(
            F.count("*").alias("cells"),
            F.percentile("miles", 0.5, trips).alias("miles"),
            F.percentile("minutes", 0.5, trips).alias("minutes"),
            F.count_distinct("fare").alias("fares"),
        ).first()
        if usual.cells < MIN_CELLS or usual.fares < 2:
            return FareModel(cells.agg(F.percentile("fare", 0.5, trips)).first()[0] or 0.0, 0.0, 0.0)
        vectors = VectorAssembler(inputCols=["miles", "minutes"], outputCol="trip").transform(measured)
        line = LinearRegression(loss="huber", featuresCol="trip", labelCol="fare", weightCol="trips").fit(vectors)
        return FareModel(float(line.intercept), *map(float, line.coefficients), usual.miles, usual.minutes)
    finally:
        cells.unpersist()


def estimated_fare(model: FareModel) -> Column:
    """The model's fare for a trip, from its distance and times alone; never null."""
    miles = F.coalesce(trip_miles(), F.lit(model.usual_miles))
    minutes = F.coalesce(trip_minutes(), F.lit(model.usual_minutes))
    return F.lit(model.start) + miles * model.per_mile + minutes * model.per_minute
