"""Nearby property pairs emitted as property records arrive.

The stream is joined with itself on the grid cells of the radius join. A stream-stream
inner join keeps every record seen so far in its state store (no watermark, since a new
record may pair with any earlier one) and emits each pair once, when its second record
arrives: a new record meets all earlier and simultaneous records in both directions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyrig.operators import estate
from tallyrig.operators.radius import DEFAULT_RADIUS_KM, radius_pairs
from tallyrig.sources.tables import ESTATE_RECORDS
from tallyrig.streaming.common import appended, arrivals, finish


def run_nearby_properties(spark: SparkSession, landing: str, output: str, quarantine: str, checkpoint: str,
                          radius_km: float = DEFAULT_RADIUS_KM, available_now: bool = True) -> None:
    """Appends nearby different-street pairs to ``output``; invalid records go to ``quarantine``."""
    left = estate.estate_typed(arrivals(spark, landing, ESTATE_RECORDS))
    right = estate.estate_typed(arrivals(spark, landing, ESTATE_RECORDS))
    pairs = radius_pairs(left, right, radius_km, columns=estate.PROPERTY_COLUMNS, broadcast_right=False,
                         hot_cell_rows=None)
    rejects = estate.estate_rejects(arrivals(spark, landing, ESTATE_RECORDS))
    q1 = appended(pairs, output, f"{checkpoint}/pairs", available_now)
    q2 = appended(rejects, quarantine, f"{checkpoint}/quarantine", available_now)
    if available_now:
        finish(q1, q2)
