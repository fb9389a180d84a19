"""Stop lists: comma-separated entries, taken exactly as written.

Entries are never trimmed or case-folded. Only entries made of ``a-z0-9`` can equal a token,
so ``AND``, `` of`` or ``wasn't`` are kept in the list but never remove anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.functions.text import entries, matchable
from tallyrig.operators.broadcast import broadcast_if_small

DEFAULT_LIST_ID = 1


def stop_word_set(stop_lists: DataFrame) -> DataFrame:
    """Distinct non-empty entries per list, with how often each is written and whether it can match.

    Columns: ``list_id``, ``entry``, ``matchable``, ``occurrences``.
    """
    exploded = stop_lists.select("list_id", F.explode(entries("body")).alias("entry"))
    return (
        exploded.where(F.col("entry") != "")
        .groupBy("list_id", "entry")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("list_id", "entry", matchable("entry").alias("matchable"), "occurrences")
    )


def stop_entries(stop_lists: DataFrame, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """The distinct matchable entries of one list, as a one-column table ``entry``."""
    exploded = stop_lists.where(F.col("list_id") == list_id).select(
        F.explode(entries("body")).alias("entry")
    )
    return exploded.where(matchable("entry")).distinct()


def stop_lookup(stop_lists: DataFrame, list_id: int = DEFAULT_LIST_ID) -> DataFrame:
    """``stop_entries`` ready to join: broadcast when its measured size allows."""
    return broadcast_if_small(stop_entries(stop_lists, list_id))


def drop_stop_words(words: DataFrame, lookup: DataFrame, column: str = "word") -> DataFrame:
    """Rows of ``words`` whose ``column`` is not a stop entry (left anti join)."""
    return words.join(lookup, words[column] == lookup["entry"], "left_anti")
