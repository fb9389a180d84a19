"""Demand forecasts against the same means worked out in plain Python."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tallyrig.operators import demand
from tallyrig.plans import sales
from tests.conftest import data_dir

SCHEMA = "country string, item_type string, order_date date, units_sold int"


def _expected(units: list[int], fading: float) -> float:
    weights = [fading ** (len(units) - n) for n in range(len(units))]
    return sum(u * w for u, w in zip(units, weights)) / sum(weights)


def test_forecast(spark):
    r = random.Random(9)
    rows = [(r.choice(["Chad", "Peru", None]), r.choice(["Snacks", None]), date(2023, 10, 1) + timedelta(r.randint(0, 260)), 0) for _ in range(400)]
    rows = [(c, i, d, r.randint(1, 5) * (1 + (d > date(2024, 3, 1)) * 9)) for c, i, d, _ in rows] + [("Peru", "Toys", date(2024, 2, 3), 8), ("Peru", "Toys", None, 8)]
    found = demand.demand_forecast(spark.createDataFrame(rows, SCHEMA), date(2023, 10, 20), date(2024, 5, 31), 2).collect()
    months = [(2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 3), (2024, 4), (2024, 5)]
    units = Counter()
    for country, item, day, n in rows:
        if day and (day.year, day.month) in months:
            units[country, item, day.year, day.month] += n
    series = {key: [units[*key, *m] for m in months] for key in {k[:2] for k in units}}
    error = lambda s, f: sum(abs(s[n] - _expected(s[:n], f)) for n in range(1, len(s))) / (len(s) - 1)
    best = min(demand.FADING, key=lambda f: sum(error(s, f) for s in series.values()))
    assert best < 1  # demand rose, so late months say more
    assert len(found) == 2 * len(series) and {x.month for x in found} == {date(2024, 6, 1), date(2024, 7, 1)}
    for x in found:
        own = series[x.country, x.item_type]
        assert x.expected_units == pytest.approx(_expected(own, best)) and x.usual_error == pytest.approx(error(own, best))


def test_little_known(spark):
    rows = spark.createDataFrame([("Peru", "Toys", date(2024, 12, 3), 8)], SCHEMA)
    found = demand.demand_forecast(rows, date(2024, 12, 1), date(2024, 12, 31), 1).collect()
    assert [tuple(x) for x in found] == [("Peru", "Toys", date(2025, 1, 1), 8.0, None)]
    assert demand.demand_forecast(rows, date(2024, 12, 2), date(2024, 12, 30)).count() == 0
    assert demand.demand_forecast(rows.where("false"), date(2024, 1, 1), date(2024, 12, 31)).count() == 0


def test_forecast_of_the_tables(spark):
    found = sales.sales_demand_forecast(spark, data_dir("sf0.001")).collect()
    assert found and {x.month.day for x in found} == {1} and all(x.expected_units >= 0 for x in found)
    assert len({(x.country, x.item_type, x.month) for x in found}) == len(found)
