"""Audits and rankings against rows worked out by hand."""

import datetime
import math

from tallyrig.operators import estate, sales, words


def test_amount_mismatches(spark):
    # made-up amounts: all right, a wrong revenue, a missing profit, a cost that is not a number
    rows = [(1, 2, 5.0, 3.0, 10.0, 6.0, 4.0), (2, 2, 5.0, 3.0, 11.0, 6.0, 5.0), (3, 1, 1.0, 1.0, 1.0, 1.0, None),
            (4, 1, 1.0, 1.0, 1.0, math.nan, 0.0)]
    df = spark.createDataFrame(rows, "record_id long, units_sold int, unit_price double, unit_cost double, "
                                     "total_revenue double, total_cost double, total_profit double")
    got = sorted((r.record_id, r.amount_name) for r in sales.amount_mismatches(df).collect())
    assert got == [(2, "total_revenue"), (3, "total_profit"), (4, "total_cost"), (4, "total_profit")]


def test_distinctive_words(spark):
    # "sea" is in both works, so it scores nothing; "ark" and "oar" tie
    rows = [(1, "sea", 9), (1, "oar", 2), (1, "ark", 2), (2, "sea", 1)]
    counts = spark.createDataFrame(rows, "work_id long, word string, count long")
    score = round(2 * math.log(2), 6)
    got = sorted(tuple(r) for r in words.distinctive_words(counts, 2).collect())
    assert got == [(1, 1, "ark", 2, 1, score), (1, 2, "oar", 2, 1, score), (2, 1, "sea", 1, 2, 0.0)]


def test_resales(spark):
    # made-up homes: repeated records, both ways to write a date, a day that doesn't exist, a free home, null cities
    rows = [("A", None, "CA", "2008-05-01", 0), ("A", None, "CA", "05/11/2008", 50), ("A", None, "CA", "2008-05-11", 50),
            ("A", None, "CA", "2008-05-12", 100), ("A", None, "CA", "2008-02-31", 9), ("A", "X", "CA", "2008-05-01", 7),
            (None, None, "CA", "2008-05-01", 1), (None, None, "CA", "2008-05-02", 1)]
    df = spark.createDataFrame(rows, "street string, city string, state string, sale_date string, price int")
    got = sorted((str(r.sold_on), r.price, r.previous_sold_on, r.previous_price, r.days_between, r.price_ratio) for r in estate.resales(df).collect())
    day = lambda d: datetime.date(2008, 5, d)
    assert got == [("2008-05-11", 50, day(1), 0, 10, None), ("2008-05-12", 100, day(11), 50, 1, 2.0)]
