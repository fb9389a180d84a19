"""Sales records cleaned for a warehouse table, and which items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.operators.broadcast import broadcast_if_small
from tallyrig.operators.sales import SALES
from tallyrig.session import stored

NAMES = ("region", "country", "order_priority")
DATES = ("order_date", "ship_date")


def _one_spelling(sales: DataFrame, column: str) -> DataFrame:
    """``sales`` with one spelling for all texts in ``column`` that differ in case or outer spaces only.

    The spelling most often written wins, of several the first in byte order; empty texts become null.
    """
    sales = sales.withColumn(column, F.nullif(F.trim(column), F.lit("")))
    written = sales.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    best = written.groupBy(F.lower("spelling").alias("folded")).agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("best"))
    # only the spellings to replace, so a value that most records share doesn't meet in one task
    other = written.join(best, F.lower("spelling") == F.col("folded")).where("spelling != best").select("spelling", "best")
    found = sales.join(broadcast_if_small(other), F.col(column).eqNullSafe(F.col("spelling")), "left")
    return found.withColumn(column, F.coalesce("best", column)).drop("spelling", "best")


def clean_sales(sales: DataFrame) -> DataFrame:
    """One row for each distinct sale, with tidy names and real dates.

    ``record_id`` is the smallest of the ``copies`` records that are equal after cleaning. ``sales``
    are typed records; they are read several times, so pass a stored table.
    """
    values = [c for c in SALES.columns if c not in ("record_id", "file_name", "loaded_at")]
    sales = sales.select("record_id", *values)
    for name in NAMES:
        sales = _one_spelling(sales, name)
    for date in DATES:
        sales = sales.withColumn(date, F.try_to_date(F.trim(date), "M/d/yyyy"))
    return sales.groupBy(*values).agg(F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("copies")).select("record_id", *values, "copies")


def items_bought_together(sales: DataFrame) -> DataFrame:
    """``item_1``, ``item_2``, the ``orders`` that hold both, and ``lift``.

    An order is all records with one ``order_id``. The lift says how many times more orders hold both
    items than if they were ordered independently. Repeated records and items count once.
    """
    baskets = sales.where("order_id is not null and item_type is not null").groupBy("order_id").agg(F.collect_set("item_type").alias("items"))
    pairs = baskets.select("items", F.explode("items").alias("item_1")).select("item_1", F.explode("items").alias("item_2"))
    # an item paired with itself counts the orders that hold it
    counts = stored(pairs.where("item_1 <= item_2").groupBy("item_1", "item_2").agg(F.count(F.lit(1)).alias("orders")), "item-pairs")
    single = counts.where("item_1 = item_2")
    found = counts.where("item_1 < item_2")
    for item in ("item_1", "item_2"):
        found = found.join(broadcast_if_small(single.select(item, F.col("orders").alias(f"with_{item}"))), item)
    lift = F.col("orders").cast("double") * baskets.count() / (F.col("with_item_1").cast("double") * F.col("with_item_2"))
    return found.select("item_1", "item_2", "orders", lift.alias("lift"))


def unshipped_units(sales: DataFrame) -> DataFrame:
    """``day``, ``item_type``, ``open_records`` and ``open_units``: what was ordered but not yet shipped.

    Every day from the first order to the last shipment has a row for each item type. ``sales`` are
    typed records without copies; those without two real dates in order are left out.
    """
    dated = sales.select("item_type", "units_sold", *(F.try_to_date(F.trim(d), "M/d/yyyy").alias(d) for d in DATES))
    dated = dated.where("ship_date >= order_date")
    change = lambda date, sign: F.struct(F.col(date).alias("day"), F.lit(sign).alias("records"), (F.col("units_sold").cast("long") * sign).alias("units"))
    changes = dated.select("item_type", F.inline(F.array(change("order_date", 1), change("ship_date", -1))))
    daily = [F.sum("records").alias("records"), F.sum("units").alias("units")]
    changes = stored(changes.groupBy("day", "item_type").agg(*daily), "open-orders")
    first, last = changes.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    none = F.lit(0).cast("long")
    grid = changes.select("item_type").distinct().select(days.alias("day"), "item_type", none.alias("records"), none.alias("units"))
    so_far = Window.partitionBy("item_type").orderBy("day")  # one row a day
    return changes.unionByName(grid).groupBy("day", "item_type").agg(*daily).select(
        "day", "item_type", F.sum("records").over(so_far).alias("open_records"), F.sum("units").over(so_far).alias("open_units"))
