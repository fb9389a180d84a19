"""Standalone jobs: read a landing folder, write result tables to an output folder.

Run one with ``python -m tallyrig.plans.jobs <job> --input <landing folder> --output <folder>``
(streaming jobs also take ``--checkpoint``); the job ``query --query <name>`` runs any named
query and writes its table. Jobs that set invalid rows aside write them to
``<output>/quarantine``. A batch job refuses to write over an existing table. A streaming job
owns its output folder: it publishes its complete result there after every micro-batch.
"""

from __future__ import annotations

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrig.operators import estate, points, properties, sales, stopwords, warehouse, words
from tallyrig.operators.radius import MAX_BROADCAST_PROPERTIES
from tallyrig.plans import exports
from tallyrig.session import build_session, scratch_path, stored
from tallyrig.sources import files, sinks, tables


def _write(df: DataFrame, path: str) -> None:
    """Writes a result table; an existing table at ``path`` is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)


def word_count_job(spark: SparkSession, landing: str, output: str) -> None:
    """Word counts, rarest first, as a table and as ``(word,count)`` text lines."""
    text = tables.text_lines(spark, landing)
    lookup = stopwords.stop_lookup(tables.stop_lists(spark, landing))
    ordered = words.rarest_first(words.word_counts(text, lookup), "word")
    _write(ordered, f"{output}/word_count")
    sinks.write_ordered_text(spark.read.parquet(f"{output}/word_count").orderBy("count", "word"),
                             sinks.pair_line("word", "count"), f"{output}/word_count_text")


def point_sum_histogram_job(spark: SparkSession, landing: str, output: str) -> None:
    """Histogram of every line's sum; fails without writing anything if one line is malformed."""
    lines = tables.point_lines(spark, landing)
    _write(words.rarest_first(points.strict_sum_histogram(lines), "point_sum"), f"{output}/point_sum_histogram")


def point_sum_histogram_valid_job(spark: SparkSession, landing: str, output: str) -> None:
    """Histogram of the valid lines; malformed lines go to the quarantine table."""
    lines = tables.point_lines(spark, landing)
    _write(points.point_line_rejects(lines), f"{output}/quarantine")
    _write(words.rarest_first(points.valid_sum_histogram(lines), "point_sum"), f"{output}/point_sum_histogram")
    sinks.write_ordered_text(
        spark.read.parquet(f"{output}/point_sum_histogram").orderBy("count", "point_sum"),
        sinks.pair_line("point_sum", "count"), f"{output}/point_sum_text",
    )


def sales_typed_job(spark: SparkSession, landing: str, output: str) -> None:
    raw = tables.sales_records(spark, landing)
    _write(sales.sales_rejects(raw), f"{output}/quarantine")
    _write(sales.sales_typed(raw), f"{output}/sales_typed")


def estate_typed_job(spark: SparkSession, landing: str, output: str) -> None:
    raw = tables.estate_records(spark, landing)
    _write(estate.estate_rejects(raw), f"{output}/quarantine")
    _write(estate.estate_typed(raw), f"{output}/estate_typed")


def _small_estate(spark: SparkSession, landing: str) -> bool:
    """The raw property table's row count (from Parquet footers) bounds every table derived from it."""
    return tables.estate_records(spark, landing).count() <= MAX_BROADCAST_PROPERTIES


def nearby_properties_job(spark: SparkSession, landing: str, output: str, radius_km: float = 5.0) -> None:
    typed = estate.estate_typed(tables.estate_records(spark, landing))
    _write(properties.nearby_properties(typed, radius_km, _small_estate(spark, landing)), f"{output}/nearby_properties")


def sales_report_job(spark: SparkSession, landing: str, output: str | None = None) -> DataFrame:
    """Types the sales records once, then writes the four reports both as DataFrame calls and as SQL.

    The typed table is written first and every report reads it, so the raw cells are parsed
    once however many reports run. Returns one row per report and form with its row count.
    """
    output = output or scratch_path(spark, "sales-report")
    sales_typed_job(spark, landing, output)
    typed = spark.read.parquet(f"{output}/sales_typed")
    reports = {
        ("sales_in_region", "api"): sales.sales_in_region(typed),
        ("profit_by_region", "api"): sales.profit_by_region(typed),
        ("sales_stats_by_country", "api"): sales.sales_stats_by_country(typed),
        ("priority_sales_by_country", "api"): sales.priority_sales_by_country(typed),
        ("sales_in_region", "sql"): sales.run_report_sql(spark, typed, "sales_in_region", region=sales.DEFAULT_REGION),
        ("profit_by_region", "sql"): sales.run_report_sql(spark, typed, "profit_by_region"),
        ("sales_stats_by_country", "sql"): sales.run_report_sql(spark, typed, "sales_stats_by_country"),
        ("priority_sales_by_country", "sql"): sales.run_report_sql(
            spark, typed, "priority_sales_by_country", priority=sales.DEFAULT_PRIORITY),
    }
    summary = None
    for (name, form), df in reports.items():
        path = f"{output}/{name}_{form}"
        _write(df, path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(form).alias("form"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary


def sales_warehouse_job(spark: SparkSession, landing: str, output: str | None = None) -> DataFrame:
    """Loads sales into a clean table: one spelling per name, real dates, re-exported records once.

    Invalid records are set aside. Returns the table that it wrote to ``<output>/sales_clean``.
    """
    output = output or scratch_path(spark, "sales-warehouse")
    sales_typed_job(spark, landing, output)
    _write(warehouse.clean_sales(spark.read.parquet(f"{output}/sales_typed")), f"{output}/sales_clean")
    return spark.read.parquet(f"{output}/sales_clean")


def estate_report_job(spark: SparkSession, landing: str, output: str | None = None) -> DataFrame:
    """Types the property records, writes the nearby pairs, and returns the three counts."""
    output = output or scratch_path(spark, "estate-report")
    estate_typed_job(spark, landing, output)
    typed = spark.read.parquet(f"{output}/estate_typed")
    small = _small_estate(spark, landing)
    _write(properties.nearby_properties(typed, broadcast=small), f"{output}/nearby_properties")
    counts = properties.property_pair_counts(typed, broadcast=small)
    _write(counts, f"{output}/counts")
    return spark.read.parquet(f"{output}/counts")


def property_neighbours_job(spark: SparkSession, landing: str, output: str | None = None, table: str = tables.ESTATE_HOT_RECORDS) -> DataFrame:
    """For every valid property record its neighbours, nearest record and neighbourhood, in one table.

    Made for exports in which one spot holds a large share of the records. Invalid records are set
    aside and the three property counts written to ``<output>/counts``. Returns the table of neighbours.
    """
    output = output or scratch_path(spark, "property-neighbours")
    raw = tables.read_table(spark, landing, table)
    _write(estate.estate_rejects(raw), f"{output}/quarantine")
    _write(estate.estate_typed(raw), f"{output}/estate_typed")
    typed = spark.read.parquet(f"{output}/estate_typed")
    small = typed.count() <= MAX_BROADCAST_PROPERTIES
    _write(properties.property_pair_counts(typed, broadcast=small), f"{output}/counts")
    _write(properties.neighbours(typed, small), f"{output}/neighbours")
    return spark.read.parquet(f"{output}/neighbours")


def text_concordance_job(spark: SparkSession, landing: str, output: str | None = None) -> DataFrame:
    """Writes the concordance of all texts, sorted by word, and returns the written table.

    A filter on ``word`` reads only the parts whose range of words holds it.
    """
    output = output or scratch_path(spark, "text-concordance")
    lookup = stopwords.stop_lookup(tables.stop_lists(spark, landing))
    found = words.concordance(tables.text_lines(spark, landing), lookup)
    _write(found.orderBy("word", "file_name"), f"{output}/concordance")
    return spark.read.parquet(f"{output}/concordance")


def property_register_job(spark: SparkSession, landing: str, output: str | None = None) -> DataFrame:
    """Writes one row for each home with its latest sale; invalid records are set aside."""
    output = output or scratch_path(spark, "property-register")
    estate_typed_job(spark, landing, output)
    _write(estate.register(spark.read.parquet(f"{output}/estate_typed")), f"{output}/register")
    return spark.read.parquet(f"{output}/register")


def file_reports_job(spark: SparkSession, delivered: str, output: str | None = None) -> DataFrame:
    """Every report on words, points, sales and properties, straight from delivered files.

    ``delivered`` holds the folders ``text``, ``stop_list`` and ``points`` with text files, and
    ``sales`` and ``estate`` with CSV exports. Each report is written in full, next to what was
    set aside. Returns the reports in one table (``report``, ``key``, ``count``, ``amount``); of the
    two that list records, only the number of rows.
    """
    output = output or scratch_path(spark, "file-reports")
    word_count_files_job(spark, f"{delivered}/text", f"{output}/text", f"{delivered}/stop_list")
    point_sum_histogram_files_job(spark, f"{delivered}/points", f"{output}/points")
    sales_csv_job(spark, f"{delivered}/sales", f"{output}/sales")
    typed = spark.read.parquet(f"{output}/sales/sales_typed")
    for report in (sales.sales_in_region, sales.sales_stats_by_country, sales.priority_sales_by_country):
        _write(report(typed), f"{output}/sales/{report.__name__}")
    raw = stored(files.landing_records(spark, f"{delivered}/estate", tables.ESTATE_CELLS), "estate-export")
    _write(files.misshapen_records(spark, f"{delivered}/estate", tables.ESTATE_CELLS), f"{output}/estate/misshapen")
    _write(estate.estate_rejects(raw), f"{output}/estate/quarantine")
    _write(estate.estate_typed(raw), f"{output}/estate/estate_typed")
    typed = spark.read.parquet(f"{output}/estate/estate_typed")
    small = typed.count() <= MAX_BROADCAST_PROPERTIES
    _write(properties.nearby_properties(typed, broadcast=small), f"{output}/estate/nearby_properties")
    _write(properties.property_pair_counts(typed, broadcast=small), f"{output}/estate/property_pair_counts")

    def rows(name: str, path: str, key: str = "null", count: str = "null", amount: str = "null") -> DataFrame:
        return spark.read.parquet(f"{output}/{path}").selectExpr(
            f"'{name}' as report", f"cast({key} as string) as key", f"cast({count} as bigint) as count", f"cast({amount} as decimal(38,8)) as amount")

    counts = spark.read.parquet(f"{output}/estate/property_pair_counts").columns
    return reduce(DataFrame.unionByName, [
        rows("word_count", "text/word_count", "word", "count"),
        rows("point_sum_histogram_valid", "points/point_sum_histogram", "point_sum", "count"),
        rows("profit_by_region", "sales/profit_by_region", "region", amount="total_profit"),
        rows("sales_stats_by_country", "sales/sales_stats_by_country", "country", "sales_count", "average_profit"),
        rows("priority_sales_by_country", "sales/priority_sales_by_country", "country", "sales_count", "total_profit"),
        rows("sales_in_region", "sales/sales_in_region", count="count(1)"),
        rows("nearby_properties", "estate/nearby_properties", count="count(1)"),
        *(rows("property_pair_counts", "estate/property_pair_counts", f"'{c}'", c) for c in counts),
    ])


def word_count_files_job(spark: SparkSession, text: str, output: str, stop_list: str) -> None:
    """Word counts, rarest first, of text files with a stop-list file."""
    _write(exports.word_count_from_files(spark, text, stop_list), f"{output}/word_count")


def point_sum_histogram_files_job(spark: SparkSession, text: str, output: str) -> None:
    """Histogram of the valid lines of text files; malformed lines go to the quarantine table."""
    _write(points.point_line_rejects(files.text_file_lines(spark, text)), f"{output}/quarantine")
    _write(exports.point_sum_histogram_from_files(spark, text), f"{output}/point_sum_histogram")


def sales_csv_job(spark: SparkSession, csv: str, output: str) -> None:
    """Types sales CSV exports; invalid and misshapen records are set aside, then profit is reported by region."""
    _write(files.misshapen_records(spark, csv, tables.SALES_CELLS), f"{output}/misshapen")
    _write(sales.sales_rejects(files.landing_records(spark, csv, tables.SALES_CELLS)), f"{output}/quarantine")
    _write(exports.sales_from_csv(spark, csv), f"{output}/sales_typed")
    _write(sales.profit_by_region(spark.read.parquet(f"{output}/sales_typed")), f"{output}/profit_by_region")


def estate_csv_job(spark: SparkSession, csv: str, output: str) -> None:
    """The three property counts of CSV exports; invalid and misshapen records are set aside."""
    _write(files.misshapen_records(spark, csv, tables.ESTATE_CELLS), f"{output}/misshapen")
    _write(estate.estate_rejects(files.landing_records(spark, csv, tables.ESTATE_CELLS)), f"{output}/quarantine")
    _write(exports.property_pair_counts_from_csv(spark, csv), f"{output}/counts")


BATCH_JOBS = {
    "word_count": word_count_job,
    "point_sum_histogram": point_sum_histogram_job,
    "point_sum_histogram_valid": point_sum_histogram_valid_job,
    "sales_typed": sales_typed_job,
    "estate_typed": estate_typed_job,
    "nearby_properties": nearby_properties_job,
    "sales_report": sales_report_job,
    "sales_warehouse": sales_warehouse_job,
    "estate_report": estate_report_job,
    "property_neighbours": property_neighbours_job,
    "point_sum_histogram_files": point_sum_histogram_files_job,
    "file_reports": file_reports_job,
    "text_concordance": text_concordance_job,
    "property_register": property_register_job,
    "sales_csv": sales_csv_job,
    "estate_csv": estate_csv_job,
}
STREAM_JOBS = (
    "word_count_streaming", "word_count_by_load_day_streaming", "point_sum_histogram_streaming",
    "profit_by_region_streaming", "sales_stats_by_country_streaming", "nearby_properties_streaming",
)


def named_query_job(spark: SparkSession, landing: str, output: str, name: str) -> None:
    """Runs any named query of ``tallyrig.plans`` and writes its result as ``<output>/<name>``."""
    from tallyrig.plans import estate as estate_plans
    from tallyrig.plans import points as point_plans
    from tallyrig.plans import sales as sales_plans
    from tallyrig.plans import text as text_plans

    for module in (text_plans, point_plans, sales_plans, estate_plans):
        query = getattr(module, name, None)
        if callable(query) and not name.startswith("_"):
            _write(query(spark, landing), f"{output}/{name}")
            return
    raise ValueError(f"no named query {name!r}")


def _run_stream(spark: SparkSession, job: str, args) -> None:
    from tallyrig.streaming import points as ps
    from tallyrig.streaming import properties as es
    from tallyrig.streaming import sales as ss
    from tallyrig.streaming import words as ws

    once = not args.continuous
    if job.startswith("word_count"):
        stop = tables.stop_lists(spark, args.stop_lists)
        run = ws.word_count_stream if job == "word_count_streaming" else ws.word_count_by_load_day_stream
        q = run(spark, args.input, stop, f"{args.output}/result", args.checkpoint, available_now=once)
        q.awaitTermination()
        return
    runners = {
        "point_sum_histogram_streaming": ps.run_point_sum_histogram,
        "profit_by_region_streaming": ss.run_profit_by_region,
        "sales_stats_by_country_streaming": ss.run_sales_stats_by_country,
        "nearby_properties_streaming": es.run_nearby_properties,
    }
    runners[job](spark, args.input, f"{args.output}/result", f"{args.output}/quarantine", args.checkpoint,
                 available_now=once)
    if not once:
        spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyrig.plans.jobs", description=__doc__)
    parser.add_argument("job", choices=sorted(BATCH_JOBS) + list(STREAM_JOBS) + ["query", "word_count_files"])
    parser.add_argument("--query", help="name of the query to run with the job 'query', e.g. top_words")
    parser.add_argument("--input", required=True, help="landing folder (streams: folder files arrive in)")
    parser.add_argument("--output", required=True, help="folder for the result tables")
    parser.add_argument("--checkpoint", help="streaming progress and state folder")
    parser.add_argument("--stop-lists", help="landing folder holding stop_lists (word streams), or a stop-list file (word_count_files)")
    parser.add_argument("--continuous", action="store_true", help="keep a stream running instead of draining it")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"tallyrig-{args.job}", args.master)
    if args.job == "query":
        if not args.query:
            parser.error("the job 'query' needs --query")
        named_query_job(spark, args.input, args.output, args.query)
    elif args.job == "word_count_files":
        if not args.stop_lists:
            parser.error("word_count_files needs --stop-lists")
        word_count_files_job(spark, args.input, args.output, args.stop_lists)
    elif args.job in STREAM_JOBS:
        if not args.checkpoint:
            parser.error("streaming jobs need --checkpoint")
        if args.job.startswith("word_count") and not args.stop_lists:
            parser.error("word streams need --stop-lists")
        _run_stream(spark, args.job, args)
    else:
        BATCH_JOBS[args.job](spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
