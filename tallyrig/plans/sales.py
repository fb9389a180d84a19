"""Sales reports over the ``sales_records`` table, typed on the fly."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrig.operators import demand, records, sales, warehouse
from tallyrig.session import stored
from tallyrig.sources import tables


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.sales_records(spark, folder)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_typed(_raw(spark, folder))


def sales_typed(spark, folder):
    """Valid sales records, typed; invalid ones are left out (see sales_rejects)."""
    return _typed(spark, folder)


def sales_typed_strict(spark, folder):
    """Every sales record typed; the job fails at the first malformed numeric cell, naming it."""
    return sales.sales_typed_strict(_raw(spark, folder))


def sales_rejects(spark, folder):
    """Records that cannot be typed, with the first bad column and its text."""
    return sales.sales_rejects(_raw(spark, folder))


def sales_validation_summary(spark, folder):
    """Empty and malformed cells per numeric column."""
    return sales.sales_validation_summary(_raw(spark, folder))


def sales_preview(spark, folder, n: int = 20):
    """The first n typed records by record_id."""
    return _typed(spark, folder).orderBy("record_id").limit(n)


def sales_in_region(spark, folder, region: str = sales.DEFAULT_REGION):
    """Report A: every valid sale of one region, compared exactly as written."""
    return sales.sales_in_region(_typed(spark, folder), region)


def profit_by_region(spark, folder):
    """Report B: exact total profit per region."""
    return sales.profit_by_region(_typed(spark, folder))


def sales_stats_by_country(spark, folder):
    """Report C: records with a profit and their exact mean per country."""
    return sales.sales_stats_by_country(_typed(spark, folder))


def priority_sales_by_country(spark, folder, priority: str = sales.DEFAULT_PRIORITY):
    """Report D: count and total profit of one priority's sales per country, by country."""
    return sales.priority_sales_by_country(_typed(spark, folder), priority)


def sales_in_region_sql(spark, folder, region: str = sales.DEFAULT_REGION):
    """Report A as SQL over the view ``sales``."""
    return sales.run_report_sql(spark, _typed(spark, folder), "sales_in_region", region=region)


def profit_by_region_sql(spark, folder):
    """Report B as SQL over the view ``sales``."""
    return sales.run_report_sql(spark, _typed(spark, folder), "profit_by_region")


def sales_stats_by_country_sql(spark, folder):
    """Report C as SQL; it counts order ids, so records without a profit count too."""
    return sales.run_report_sql(spark, _typed(spark, folder), "sales_stats_by_country")


def priority_sales_by_country_sql(spark, folder, priority: str = sales.DEFAULT_PRIORITY):
    """Report D as SQL over the view ``sales``."""
    return sales.run_report_sql(spark, _typed(spark, folder), "priority_sales_by_country", priority=priority)


def profit_by_region_country_rollup(spark, folder):
    """Count and total profit by region and country, with region subtotals and a grand total."""
    return sales.profit_rollup(_typed(spark, folder))


def sales_stats_by_country_priority(spark, folder):
    """Count, mean and total profit per country and order priority."""
    return sales.stats_by_country_priority(_typed(spark, folder))


def country_profit_rank(spark, folder):
    """Countries ranked by total profit within their region, ties sharing a rank."""
    return sales.country_profit_rank(_typed(spark, folder))


def top_countries_by_profit(spark, folder, k: int = 10):
    """The k countries with the highest total profit."""
    return sales.top_countries_by_profit(_typed(spark, folder), k)


def approx_profit_quantiles_by_region(spark, folder):
    """Median and 90th percentile of profit per region, in bounded memory."""
    return sales.approx_profit_quantiles_by_region(_typed(spark, folder))


def approx_distinct_orders_by_country(spark, folder):
    """Distinct orders per country, estimated in bounded memory."""
    return sales.approx_distinct_orders_by_country(_typed(spark, folder))


def duplicate_sales_records(spark, folder):
    """Records that repeat an earlier record's fourteen cells under a new record_id."""
    from tallyrig.sources.tables import SALES_CELLS

    return records.duplicate_records(_raw(spark, folder), SALES_CELLS)


def monthly_profit_by_region(spark, folder):
    """Report B by order month: sales count and total profit per region and month."""
    return sales.monthly_profit_by_region(_typed(spark, folder))


def late_sales_records(spark, folder, days: int = 30):
    """Valid records loaded more than 30 days after their order date, with the delay in days."""
    return sales.late_records(_typed(spark, folder), days)


def sales_amount_mismatches(spark, folder):
    """Revenues, costs and profits that don't follow from units, unit amounts and each other."""
    return sales.amount_mismatches(_typed(spark, folder))


def items_bought_together(spark, folder):
    """Product groups that are ordered together, and how much more often than by chance."""
    return warehouse.items_bought_together(_typed(spark, folder))


def unshipped_units_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product group ordered but not yet shipped on each day; copied records count once."""
    raw = tables.sales_records(spark, folder).dropDuplicates(list(tables.SALES_CELLS))
    return warehouse.unshipped_units(sales.sales_typed(raw))


def sales_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each country will order of each product group in the next three months.

    Learned from clean sales: one spelling per country, copied records once.
    """
    raw = tables.sales_records(spark, folder)
    since, until = raw.agg(F.min("loaded_at").cast("date"), F.max("loaded_at").cast("date")).first()
    clean = warehouse.clean_sales(stored(sales.sales_typed(raw), "typed-sales"))
    today = date.today()  # an empty table has no days of delivery, and no sales to learn from
    return demand.demand_forecast(clean, since or today, until or today)
