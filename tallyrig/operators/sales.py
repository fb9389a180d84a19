"""Sales exports: typing and the four reports, as DataFrame calls and as SQL.

Reports compare texts exactly as written: ``Europe``, ``europe`` and ``Europe `` are three
regions and null is a group of its own. Counts are of records, not of distinct orders.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrig.functions.numbers import money
from tallyrig.operators import records
from tallyrig.operators.records import RecordType

SALES = RecordType(
    columns=(
        "record_id", "file_name", "loaded_at", "region", "country", "item_type", "sales_channel",
        "order_priority", "order_date", "ship_date", "order_id", "units_sold", "unit_price",
        "unit_cost", "total_revenue", "total_cost", "total_profit",
    ),
    int_cells=("order_id", "units_sold"),
    decimal_cells=("unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"),
    check_order=(
        "order_id", "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit",
    ),
)

DEFAULT_REGION = "Europe"
DEFAULT_PRIORITY = "H"
SALES_VIEW = "sales"


def _profit_as_money(df: DataFrame) -> DataFrame:
    return df.withColumn("total_profit", money("total_profit"))


def sales_typed(raw: DataFrame) -> DataFrame:
    """Valid records with ``order_id``/``units_sold`` as int, prices as double, profit decimal(15,4)."""
    return _profit_as_money(records.typed(raw, SALES))


def sales_typed_strict(raw: DataFrame) -> DataFrame:
    """Every record typed; the job fails at the first invalid numeric cell."""
    return _profit_as_money(records.strict(raw, SALES))


def sales_rejects(raw: DataFrame) -> DataFrame:
    return records.rejects(raw, SALES)


def sales_validation_summary(raw: DataFrame) -> DataFrame:
    return records.validation_summary(raw, SALES)


# Report A
def sales_in_region(sales: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    return sales.where(F.col("region") == F.lit(region))


# Report B
def profit_by_region(sales: DataFrame) -> DataFrame:
    return sales.groupBy("region").agg(F.sum("total_profit").alias("total_profit"))


# Report C: counts profits, so records with a null converted profit do not count
def sales_stats_by_country(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country").agg(
        F.count("total_profit").alias("sales_count"),
        F.avg("total_profit").alias("average_profit"),
    )


# Report D
def priority_sales_by_country(sales: DataFrame, priority: str = DEFAULT_PRIORITY) -> DataFrame:
    kept = sales.where(F.col("order_priority") == F.lit(priority)).select("country", "total_profit")
    grouped = kept.groupBy("country").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("total_profit").alias("total_profit")
    )
    return grouped.orderBy(F.col("country").asc_nulls_first())


_SQL_DIR = Path(__file__).with_name("sql")


def report_sql(name: str) -> str:
    """The text of one SQL report over the ``sales`` view."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def run_report_sql(spark: SparkSession, sales: DataFrame, name: str, **params) -> DataFrame:
    """Registers ``sales`` as the temp view ``sales`` and runs one SQL report with bound parameters."""
    sales.createOrReplaceTempView(SALES_VIEW)
    return spark.sql(report_sql(name), args=params or None)


def profit_rollup(sales: DataFrame) -> DataFrame:
    """Sales count and total profit by region and country, with region subtotals and a grand total.

    ``rollup`` emits the three grouping levels from one aggregation; ``grouping_id`` tells a
    subtotal row from a group whose own value is null.
    """
    grouped = sales.rollup("region", "country").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total_profit").alias("total_profit"),
    )
    level = F.when(F.col("_g") == 0, "country").when(F.col("_g") == 1, "region").otherwise("all")
    return grouped.select(level.alias("level"), "region", "country", "sales_count", "total_profit")


def stats_by_country_priority(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country", "order_priority").agg(
        F.count("total_profit").alias("sales_count"),
        F.avg("total_profit").alias("average_profit"),
        F.sum("total_profit").alias("total_profit"),
    )


def country_profit_rank(sales: DataFrame) -> DataFrame:
    """Countries ranked inside their region by total profit, ties sharing a rank, nulls last.

    The window runs over one row per (region, country), after the aggregation.
    """
    totals = sales.groupBy("region", "country").agg(F.sum("total_profit").alias("total_profit"))
    w = Window.partitionBy("region").orderBy(F.col("total_profit").desc_nulls_last())
    return totals.select("region", "country", "total_profit", F.rank().over(w).cast("int").alias("rank"))


def top_countries_by_profit(sales: DataFrame, k: int = 10) -> DataFrame:
    totals = (
        sales.where(F.col("country").isNotNull())
        .groupBy("country").agg(F.sum("total_profit").alias("total_profit"))
        .where(F.col("total_profit").isNotNull())
    )
    order = [F.col("total_profit").desc(), F.col("country").asc()]
    best = totals.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "total_profit")


def approx_profit_quantiles_by_region(sales: DataFrame, probabilities=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per region and ``p``: a profit whose rank is within ``n/accuracy`` of ``ceil(p*n)``."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = sales.where(F.col("total_profit").isNotNull()).groupBy("region").agg(
        F.percentile_approx(F.col("total_profit").cast("double"), probs, accuracy).alias("v")
    )
    z = q.select("region", F.explode(F.arrays_zip(probs.alias("p"), F.col("v").alias("value"))).alias("z"))
    return z.select("region", F.col("z.p").alias("p"), F.col("z.value").cast("decimal(15,4)").alias("value"))


def approx_distinct_orders_by_country(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``order_id`` per country (relative std. error ``rsd``)."""
    return sales.groupBy("country").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate")
    )


def monthly_profit_by_region(sales: DataFrame) -> DataFrame:
    """Sales count and total profit per region and order month (``M/D/YYYY`` order dates).

    ``month`` is the first day of the order's month; an unreadable date is its own null month.
    """
    month = F.trunc(F.try_to_date(F.col("order_date"), "M/d/yyyy"), "month")
    return sales.groupBy("region", month.alias("month")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("total_profit").alias("total_profit")
    )


def late_records(sales: DataFrame, days: int = 30) -> DataFrame:
    """Records that arrived more than ``days`` days after their order date (``M/D/YYYY``).

    Columns: ``record_id``, ``region``, ``country``, ``order_date`` and ``loaded_on`` as dates,
    ``days_late``. Records whose order date cannot be read are not reported.
    """
    ordered = F.try_to_date(F.col("order_date"), "M/d/yyyy")
    loaded = F.to_date("loaded_at")
    dated = sales.select("record_id", "region", "country", ordered.alias("order_date"), loaded.alias("loaded_on"))
    late = dated.select("*", F.datediff("loaded_on", "order_date").alias("days_late"))
    return late.where(F.col("days_late") > days)


def amount_mismatches(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Amounts that don't follow from the others: ``record_id``, ``amount_name``, ``recorded``, ``expected``.

    Revenue and cost follow from the units and the amount of one unit, profit from the recorded
    revenue and cost. An amount that is missing or not finite on either side is a mismatch too.
    """
    expected = {
        "total_revenue": F.col("units_sold") * F.col("unit_price"),
        "total_cost": F.col("units_sold") * F.col("unit_cost"),
        "total_profit": F.col("total_revenue") - F.col("total_cost"),
    }
    amounts = F.array(*(
        F.struct(F.lit(name).alias("amount_name"), F.col(name).cast("double").alias("recorded"), value.alias("expected"))
        for name, value in expected.items()
    ))
    agrees = F.coalesce(F.abs(F.col("recorded") - F.col("expected")) <= tolerance, F.lit(False))
    return sales.select("record_id", F.inline(amounts)).where(~agrees)
