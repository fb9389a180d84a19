"""Exact medians per group, without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.operators.broadcast import broadcast_if_small

ACCURACY = 10_000  # an estimated quantile is off by a ten-thousandth of the group's ranks at most


def medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group`` and the exact ``median`` of the numbers in ``value``, the mean of the middle two if they are even.

    Estimated quantiles on both sides of the middle enclose the median. Only the values between them
    are sorted, a few ten-thousandths of a large group; those below are counted. Equal values are
    one row with their number, so a value that most rows share is no burden either. Rows are read
    twice: pass a stored table.
    """
    values = rows.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    around = [0.5 - 2 / ACCURACY, 0.5 + 2 / ACCURACY]
    bounds = values.groupBy("g").agg(F.percentile_approx("v", around, ACCURACY).alias("q"), F.count(F.lit(1)).alias("size"))
    bounds = broadcast_if_small(bounds.select(F.col("g").alias("h"), F.col("q")[0].alias("low"), F.col("q")[1].alias("high"), "size"))
    # null-safe equality lets adaptive execution split a large group
    near = values.join(bounds, F.col("g").eqNullSafe(F.col("h"))).where("v <= high")
    below = F.when(F.col("v") >= F.col("low"), F.col("v"))  # null for all values under the bounds
    counted = near.groupBy("g", "size", below.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    rank = F.sum("n").over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first()))
    ranked = counted.withColumn("rank", rank).where("v is not null and rank >= (size + 1) div 2 and rank - n < size div 2 + 1")
    return ranked.groupBy("g").agg(((F.min("v") + F.max("v")) / 2).alias("median")).withColumnRenamed("g", group)
