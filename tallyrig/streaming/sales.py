"""Sales reports kept current as sales records arrive; invalid records quarantined."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyrig.operators import sales
from tallyrig.sources.tables import SALES_RECORDS
from tallyrig.streaming.common import appended, arrivals, current_table, finish


def _run(spark, landing, output, quarantine, checkpoint, report, available_now):
    raw = arrivals(spark, landing, SALES_RECORDS)
    q1 = current_table(report(sales.sales_typed(raw)), output, f"{checkpoint}/report", available_now)
    q2 = appended(sales.sales_rejects(raw), quarantine, f"{checkpoint}/quarantine", available_now)
    if available_now:
        finish(q1, q2)


def run_profit_by_region(spark: SparkSession, landing: str, output: str, quarantine: str, checkpoint: str,
                         available_now: bool = True) -> None:
    """Running total profit per region (report B)."""
    _run(spark, landing, output, quarantine, checkpoint, sales.profit_by_region, available_now)


def run_sales_stats_by_country(spark: SparkSession, landing: str, output: str, quarantine: str, checkpoint: str,
                               available_now: bool = True) -> None:
    """Running count of profits and mean profit per country (report C)."""
    _run(spark, landing, output, quarantine, checkpoint, sales.sales_stats_by_country, available_now)
