"""Broadcasting a join side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# rows a lookup side may hold and still be shipped whole to every task
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    The count runs one small job; above the bound the join falls back to a shuffle join and
    adaptive execution still converts it at run time if the side turns out small.
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side
