"""Expected prices and distances to the city against independent calculations on made-up homes."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tallyrig.operators.medians import medians
from tallyrig.operators.valuation import distances_to_city, expected_prices


def priced(spark, rows):
    return spark.createDataFrame(rows, "record_id long, type string, beds int, baths int, sq__ft int, price int")


def fitted(rows):
    """The same model by a general solver with one column for each type."""
    types = sorted({r[1] for r in rows}, key=str)
    x = np.array([[r[2], r[3], math.log(r[4]), *(r[1] == t for t in types)] for r in rows], float)
    y = np.log([r[5] for r in rows])
    return np.exp(x @ np.linalg.lstsq(x, y, rcond=None)[0])


@pytest.mark.parametrize("beds", [None, 3])  # varied, and the same in all homes
def test_expected_prices(spark, beds):
    r = random.Random(1)
    rows = [(n, r.choice(["Condo", "condo", None]), beds or r.randrange(6), r.randrange(4), r.randrange(300, 5000), r.randrange(1, 900_000)) for n in range(300)]
    rows += [(900, "Land", beds or 0, 0, 700, 50_000), (901, "Twin", 2, 1, 900, 100), (902, "Twin", 2, 1, 900, 400)]
    got = {x.record_id: x for x in expected_prices(priced(spark, rows + [(903, "Condo", 1, 1, 0, 5), (904, "Condo", 1, 1, 5, 0)])).collect()}
    assert got.keys() == {row[0] for row in rows}
    for row, price in zip(rows, fitted(rows)):
        assert got[row[0]].expected_price == pytest.approx(price, rel=1e-7)
        assert got[row[0]].price_ratio == pytest.approx(row[5] / price, rel=1e-7)
    sums = defaultdict(float)
    for row in rows:
        sums[row[1]] += math.log(got[row[0]].price_ratio)
    assert all(abs(s) < 1e-8 for s in sums.values())


def test_expected_prices_when_features_depend_on_each_other(spark):
    rows = [(n, "Condo", n % 4, n % 4, 1000, 1000 + 37 * n) for n in range(40)]  # as many baths as beds, one size
    got = {x.record_id: x.expected_price for x in expected_prices(priced(spark, rows)).collect()}
    assert [got[row[0]] for row in rows] == pytest.approx(fitted(rows), rel=1e-7)
    assert expected_prices(priced(spark, [])).count() == 0


def test_medians_of_groups_of_all_kinds(spark):
    r = random.Random(2)
    groups = {
        "large": [r.gauss(0, 1) for _ in range(60_001)], "even": [r.random() for _ in range(30_000)],
        "two halves": [1.0] * 20_000 + [2.0] * 20_000, "mostly equal": [5.0] * 40_000 + [r.random() for _ in range(30_000)],
        "one": [3.0], "two": [1.0, 4.0], "four": [4.0, 1.0, 2.0, 9.0], None: [7.0, 8.0, 8.5], "some null": [1.0, None, 5.0],
    }
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "name string, v double")
    got = {x.name: x["median"] for x in medians(rows, "name", "v").collect()}
    assert got == {g: statistics.median(v for v in values if v is not None) for g, values in groups.items()}


def haversine(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6373.0 * math.atan2(math.sqrt(h), math.sqrt(max(1 - h, 0)))


def test_distances_to_city(spark):
    r = random.Random(3)
    rows = [(n, r.choice(["A", "a", "B", "B", "B"]), r.choice(["CA", None]), 38 + r.random(), -121 + r.random()) for n in range(200)]
    rows += [(300 + n, "Spot", "CA", 38.5, -121.5) for n in range(5)] + [(310, "Spot", "CA", 0.0, 0.0)]  # the median distance is 0
    left_out = [(400, None, "CA", 38.0, -121.0), (401, "A", "CA", math.nan, -121.0), (402, "A", "CA", None, None)]
    towns = defaultdict(list)
    for row in rows:
        towns[row[1:3]].append(row)
    wanted = {}
    for homes in towns.values():
        centre = [statistics.median(h[i] for h in homes) for i in (3, 4)]
        far = {h[0]: haversine(h[3], h[4], *centre) for h in homes}
        usual = statistics.median(far.values())
        wanted |= {i: (d, d / usual if usual else None) for i, d in far.items()}
    table = spark.createDataFrame(rows + left_out, "record_id long, city string, state string, latitude double, longitude double")
    got = {x.record_id: (x.distance_km, x.relative_distance) for x in distances_to_city(table).collect()}
    assert got.keys() == wanted.keys()
    for i, (distance, relative) in wanted.items():
        assert got[i][0] == pytest.approx(distance, abs=1e-6)
        assert got[i][1] == (None if relative is None else pytest.approx(relative, rel=1e-6))
