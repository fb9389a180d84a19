"""The point-sum histogram kept current as point files arrive; malformed lines quarantined."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyrig.operators import points
from tallyrig.sources.tables import POINT_LINES
from tallyrig.streaming.common import appended, arrivals, current_table, finish


def run_point_sum_histogram(spark: SparkSession, landing: str, output: str, quarantine: str, checkpoint: str,
                            available_now: bool = True) -> None:
    """Histogram of valid lines in ``output``; invalid lines with their reason in ``quarantine``."""
    lines = arrivals(spark, landing, POINT_LINES)
    hist = points.valid_sum_histogram(lines)
    rejects = points.point_line_rejects(lines)
    q1 = current_table(hist, output, f"{checkpoint}/histogram", available_now)
    q2 = appended(rejects, quarantine, f"{checkpoint}/quarantine", available_now)
    if available_now:
        finish(q1, q2)
