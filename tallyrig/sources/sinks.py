"""Ordered text output: one line per row, files that keep the row order when read by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_line(key: Column | str, count: Column | str) -> Column:
    """``(key,count)`` with no spaces, e.g. ``(king,2)`` or ``(-3,12)``."""
    k = F.col(key) if isinstance(key, str) else key
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("("), k.cast("string"), F.lit(","), c.cast("string"), F.lit(")"))


def write_ordered_text(ordered: DataFrame, value: Column, folder: str) -> None:
    """Writes ``value`` of an ordered DataFrame as text lines.

    A global ``orderBy`` range-partitions the rows, and partition ``i`` is written to
    ``part-i``, so reading the part files in name order gives the rows back in order.
    """
    ordered.select(value.alias("value")).write.mode("errorifexists").text(folder)


def read_ordered_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder written by ``write_ordered_text``, in file-name then line order."""
    lines = spark.read.text(folder).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    return lines.orderBy("_file", "_block", "_pos").select("value")
