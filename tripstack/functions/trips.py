"""Trip money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_total(fare: str = "fare_amount", tip: str = "tip_amount", tolls: str = "tolls_amount") -> Column:
    """(fare + tip) + tolls in double arithmetic, left to right and unrounded; null if any part is."""
    return (F.col(fare) + F.col(tip)) + F.col(tolls)
