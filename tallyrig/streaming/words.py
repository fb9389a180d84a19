"""Word counts kept current as text files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrig.functions.text import tokens
from tallyrig.operators.stopwords import DEFAULT_LIST_ID, stop_lookup
from tallyrig.sources.tables import TEXT_LINES
from tallyrig.streaming.common import arrivals, current_table, finish


def _kept(lines: DataFrame, stop_lists: DataFrame, list_id: int, *keys) -> DataFrame:
    lookup = stop_lookup(stop_lists, list_id)
    rows = lines.select(*keys, F.explode(tokens("line")).alias("word"))
    # stream-static left outer join, then keep the unmatched tokens
    flagged = rows.join(lookup, rows["word"] == lookup["entry"], "left")
    return flagged.where(F.col("entry").isNull()).drop("entry")


def word_count_stream(spark: SparkSession, landing: str, stop_lists: DataFrame, output: str, checkpoint: str,
                      list_id: int = DEFAULT_LIST_ID, available_now: bool = True):
    """Running occurrences per non-stop word: ``word``, ``count``. Returns the started query."""
    lines = arrivals(spark, landing, TEXT_LINES)
    counts = _kept(lines, stop_lists, list_id).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return current_table(counts, output, checkpoint, available_now)


def word_count_by_load_day_stream(spark: SparkSession, landing: str, stop_lists: DataFrame, output: str,
                                  checkpoint: str, list_id: int = DEFAULT_LIST_ID, available_now: bool = True):
    """Running occurrences per UTC arrival day and word: ``day``, ``word``, ``count``.

    No watermark: a file that arrives late still adds to its day, so every day stays open.
    """
    lines = arrivals(spark, landing, TEXT_LINES).withColumn("day", F.to_date("loaded_at"))
    counts = _kept(lines, stop_lists, list_id, "day").groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    return current_table(counts, output, checkpoint, available_now)


def run_word_count(spark, landing, stop_lists, output, checkpoint, list_id: int = DEFAULT_LIST_ID) -> None:
    """Consumes every file now in ``landing`` and stops."""
    finish(word_count_stream(spark, landing, stop_lists, output, checkpoint, list_id))


def run_word_count_by_load_day(spark, landing, stop_lists, output, checkpoint, list_id: int = DEFAULT_LIST_ID) -> None:
    finish(word_count_by_load_day_stream(spark, landing, stop_lists, output, checkpoint, list_id))
