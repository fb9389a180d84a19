"""Raw landing tables, read with fixed schemas so that every job sees the same columns.

A landing folder holds one Parquet table per source, ``<folder>/<name>.parquet``. Numeric
cells of the sales and property exports are still text, exactly as the CSV held them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = "text_lines"
STOP_LISTS = "stop_lists"
POINT_LINES = "point_lines"
SALES_RECORDS = "sales_records"
ESTATE_RECORDS = "estate_records"
ESTATE_HOT_RECORDS = "estate_hot_records"  # an export in which one spot holds a third of all records

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()

# CSV cells of the sales export, in file order
SALES_CELLS = (
    "region", "country", "item_type", "sales_channel", "order_priority", "order_date",
    "order_id", "ship_date", "units_sold", "unit_price", "unit_cost", "total_revenue",
    "total_cost", "total_profit",
)
# CSV cells of the property export, in file order
ESTATE_CELLS = (
    "street", "city", "zip", "state", "beds", "baths", "sq__ft", "type", "sale_date",
    "price", "latitude", "longitude",
)

SCHEMAS = {
    TEXT_LINES: T.StructType([
        T.StructField("line_id", _L), T.StructField("work_id", _L),
        T.StructField("line_no", T.IntegerType()), T.StructField("file_name", _S),
        T.StructField("loaded_at", _TS), T.StructField("line", _S),
    ]),
    STOP_LISTS: T.StructType([
        T.StructField("list_id", _L), T.StructField("name", _S), T.StructField("body", _S),
    ]),
    POINT_LINES: T.StructType([
        T.StructField("line_id", _L), T.StructField("file_name", _S), T.StructField("line", _S),
    ]),
    SALES_RECORDS: T.StructType(
        [T.StructField("record_id", _L), T.StructField("file_name", _S), T.StructField("loaded_at", _TS)]
        + [T.StructField(c, _S) for c in SALES_CELLS]
    ),
    ESTATE_RECORDS: T.StructType(
        [T.StructField("record_id", _L), T.StructField("file_name", _S), T.StructField("loaded_at", _TS)]
        + [T.StructField(c, _S) for c in ESTATE_CELLS]
    ),
}
SCHEMAS[ESTATE_HOT_RECORDS] = SCHEMAS[ESTATE_RECORDS]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_LINES)


def stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOP_LISTS)


def point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POINT_LINES)


def sales_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES_RECORDS)


def estate_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ESTATE_RECORDS)
