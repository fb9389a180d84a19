"""Expected demand: how many units each country will order of each product group."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.session import stored

FADING = (1.0, 0.9, 0.75, 0.5)  # what a month counts for, against the month after it
SERIES = ("country", "item_type")


def _number(day: date) -> int:
    return day.year * 12 + day.month - 1


def demand_forecast(sales: DataFrame, since: date, until: date, horizon: int = 3) -> DataFrame:
    """``country``, ``item_type``, ``month``, ``expected_units`` and ``usual_error`` for the next ``horizon`` months.

    ``sales`` have a real ``order_date`` and were delivered from ``since`` to ``until``; only whole months
    between these days are learned from, since orders of other months are known in part. The forecast is
    a mean of all past months, in which older ones count less. How much less is chosen by what would
    have forecast every past month best from the months before it. ``usual_error`` is the mean
    difference that this leaves, null where only one month is known. Null is a country or group of its
    own; without a whole month of sales there are no rows.
    """
    first = _number(since) + (since.day > 1)
    months = _number(until + timedelta(days=1)) - first
    place = F.year("order_date") * 12 + F.month("order_date") - 1 - first
    ordered = sales.select(*SERIES, place.alias("place"), F.col("units_sold").cast("long").alias("units"))
    total = F.sum("units").alias("units")
    ordered = stored(ordered.where(F.col("place").between(0, months - 1)).groupBy(*SERIES, "place").agg(total), "monthly-units")
    # a month without orders counts as zero; the place after the last month takes the forecast
    every = F.explode(F.sequence(F.lit(0), F.lit(max(months, 0)))).alias("place")
    grid = ordered.select(*SERIES).distinct().select(*SERIES, every, F.lit(0).cast("long").alias("units"))
    monthly = ordered.unionByName(grid).groupBy(*SERIES, "place").agg(total)
    before = Window.partitionBy(*SERIES).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row a month

    def expected(fading: float):
        weight = F.pow(F.lit(fading), F.lit(months) - F.col("place"))
        return F.sum(F.col("units") * weight).over(before) / F.sum(weight).over(before)

    guesses = monthly.select("*", *(expected(f).alias(f"guess_{n}") for n, f in enumerate(FADING)))
    known = F.col("place") < months
    errors = [F.avg(F.when(known, F.abs(F.col("units") - F.col(f"guess_{n}")))) for n in range(len(FADING))]
    best = min(range(len(FADING)), key=[e or 0.0 for e in guesses.agg(*errors).first()].__getitem__)
    coming = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead")
    number = F.lit(first + months) + F.col("ahead")
    return (guesses.groupBy(*SERIES).agg(F.max(F.when(~known, F.col(f"guess_{best}"))).alias("expected_units"), errors[best].alias("usual_error"))
            .select("*", coming)
            .select(*SERIES, F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                    "expected_units", "usual_error"))
