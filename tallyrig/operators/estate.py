"""Property sale exports: typing, rejects and the per-column validation summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.operators import records
from tallyrig.operators.records import RecordType

ESTATE = RecordType(
    columns=(
        "record_id", "file_name", "loaded_at", "street", "city", "zip", "state", "beds", "baths",
        "sq__ft", "type", "sale_date", "price", "latitude", "longitude",
    ),
    int_cells=("zip", "beds", "baths", "sq__ft", "price"),
    decimal_cells=("latitude", "longitude"),
    check_order=("zip", "beds", "baths", "sq__ft", "price", "latitude", "longitude"),
)

# the values of one property that a pair of properties carries for each side
PROPERTY_COLUMNS = (
    "record_id", "street", "city", "zip", "state", "beds", "baths", "sq__ft", "type", "sale_date",
    "price", "latitude", "longitude",
)


def estate_typed(raw: DataFrame) -> DataFrame:
    """Valid records: five integer cells as int, coordinates as double degrees."""
    return records.typed(raw, ESTATE)


def estate_typed_strict(raw: DataFrame) -> DataFrame:
    """Every record typed; the job fails at the first invalid numeric cell."""
    return records.strict(raw, ESTATE)


def estate_rejects(raw: DataFrame) -> DataFrame:
    return records.rejects(raw, ESTATE)


def estate_validation_summary(raw: DataFrame) -> DataFrame:
    return records.validation_summary(raw, ESTATE)


def _sold_on() -> Column:
    """The calendar date that ``sale_date`` writes as 2008-05-21 or 05/21/2008, else null."""
    written = F.col("sale_date")
    return F.when(written.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(written, "yyyy-MM-dd")).when(
        written.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.try_to_date(written, "MM/dd/yyyy"))


def resales(properties: DataFrame) -> DataFrame:
    """Every sale of a home after its first, with the sale before it and the change in price.

    A home is a street, city and state as written. Records that repeat a home, date and price are
    one sale; those without a street or a readable date are left out.
    """
    home = ("street", "city", "state")
    sales = properties.where("street is not null").select(*home, _sold_on().alias("sold_on"), "price")
    earlier = Window.partitionBy(*home).orderBy("sold_on", "price")
    paired = sales.where("sold_on is not null").distinct().select(
        "*", F.lag("sold_on").over(earlier).alias("previous_sold_on"), F.lag("price").over(earlier).alias("previous_price"))
    return paired.where("previous_sold_on is not null").select(
        "*", F.date_diff("sold_on", "previous_sold_on").alias("days_between"),
        F.try_divide(F.col("price").cast("double"), F.col("previous_price").cast("double")).alias("price_ratio"))


def register(properties: DataFrame) -> DataFrame:
    """One row for each home with its latest sale, however its address is spelled.

    A home is a street, city and state without outer spaces and in capitals; records without a
    street are left out. Copies of a sale are merged first, so one address that holds many records
    never meets in one task. ``sales`` counts the different dates and prices of a home.
    """
    home = ("street", "city", "state")
    latest = ("record_id", "zip", "beds", "baths", "sq__ft", "type", "latitude", "longitude")
    tidy = {c: F.nullif(F.upper(F.trim(c)), F.lit("")) for c in home}
    records = properties.withColumns(tidy).where("street is not null").withColumn("sold_on", _sold_on())
    first = F.min(F.struct("record_id", *latest[1:])).alias("record")
    sales = records.groupBy(*home, "sold_on", "price").agg(first)
    last = F.max(F.struct("sold_on", -F.col("record.record_id"), "price", "record"))
    homes = sales.groupBy(*home).agg(last.alias("last"), F.min("sold_on").alias("first_sold_on"), F.count(F.lit(1)).alias("sales"))
    return homes.select(
        "last.record.record_id", *home, *(f"last.record.{c}" for c in latest[1:]), "last.sold_on", "last.price", "first_sold_on", "sales")
