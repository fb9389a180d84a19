"""Bounded-memory summaries: frequent items with Spark's mergeable top-k sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items that make up ``support`` of all non-null items: ``item``, ``counter`` and ``total``, the number of all.

    A counter is never below the true count and exceeds it by at most ``error * total``, so every
    item of that support is found and none below ``support - error``.
    """
    # the sketch errs by 3.5 / slots, of which it fills three quarters
    tracked = math.ceil(0.75 * 3.5 / error)
    most = math.ceil(1 / (support - error))  # more items cannot reach the support
    summary = items.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {most}, {max(tracked, most)})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = summary.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").alias("item"), F.col("t.count").alias("counter"), "total")
    return found.where(F.col("counter") >= support * F.col("total"))
