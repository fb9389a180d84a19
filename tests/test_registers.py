"""Concordance, spelling variants, home register, open orders and price index against brute force on small rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tallyrig.operators import estate, stopwords, valuation, warehouse, words
from tallyrig.plans import jobs, text
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def lines(spark):
    r = random.Random(4)
    vocabulary = "the thw then hen river rivet driver a ab ba b9 sea seal Sale".split()
    rows = [(f"f{n % 3}", n // 3 + 1, " ".join(r.choices(vocabulary, k=r.randint(0, 9)))) for n in range(60)]
    return [*rows, ("f0", 99, None), ("f1", 99, "The the\tTHE"), ("f2", 99, "river river")]


@pytest.fixture(scope="module")
def lookup(spark):
    return stopwords.stop_lookup(spark.createDataFrame([(1, "short", "the,a")], "list_id long, name string, body string"))


def test_concordance(spark, lines, lookup):
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    want = defaultdict(list)
    for file, number, line in lines:
        for word in (line or "").lower().split():
            if word not in ("the", "a"):
                want[word, file].append(number)
    found = {(r.word, r.file_name): (r["count"], r.lines) for r in words.concordance(table, lookup).collect()}
    assert found == {k: (len(v), sorted(set(v))) for k, v in want.items()}


def test_concordance_job_finds_a_word(spark, tmp_path):
    table = jobs.text_concordance_job(spark, data_dir("sf0.001"), str(tmp_path / "out"))
    top = text.top_words(spark, data_dir("sf0.001"), 1).first()
    assert table.where(table.word == top.word).groupBy().sum("count").first()[0] == top["count"]


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1:] == a for n in range(len(b)))


def test_spelling_variants(spark, lines, lookup):
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    counts = Counter(w for _, _, line in lines for w in (line or "").lower().split() if w.isalpha())
    want = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m > n and _one_edit(word, other)]
        if near and word not in ("the", "a"):
            want[word] = (n, min(near)[1], -min(near)[0])
    assert want
    assert {r[0]: tuple(r[1:]) for r in words.spelling_variants(table, lookup).collect()} == want


def test_register_of_homes(spark):
    r = random.Random(5)
    rows = []
    for n in range(300):
        street = r.choice(["1 OAK ST", " 1 Oak St ", "2 ELM ST", "", None, "  "])
        city = r.choice(["Dover", "DOVER", None, " "])
        sold = r.choice(["2024-01-05", "01/05/2024", "2024-03-09", "2024-02-31", None])
        rows.append((n, street, city, "CA", n % 7, n % 4, 1, n, "Condo", 1.0 * n, -1.0, sold, r.choice([100, 200])))
    schema = ("record_id long, street string, city string, state string, zip int, beds int, baths int, sq__ft int, "
              "type string, latitude double, longitude double, sale_date string, price int")
    tidy = lambda t: (t or "").strip().upper() or None
    day = {"2024-01-05": date(2024, 1, 5), "01/05/2024": date(2024, 1, 5), "2024-03-09": date(2024, 3, 9)}
    homes = defaultdict(list)
    for row in rows:
        if tidy(row[1]):
            homes[tidy(row[1]), tidy(row[2]), row[3]].append((day.get(row[11]), row))
    want = set()
    for home, sales in homes.items():
        sold, last = max(sales, key=lambda s: (s[0] or date.min, -s[1][0]))
        dates = [s for s, _ in sales if s]
        want.add((last[0], *home, *last[4:11], sold, last[12], min(dates, default=None), len({(s, x[12]) for s, x in sales})))
    assert {tuple(x) for x in estate.register(spark.createDataFrame(rows, schema)).collect()} == want


def test_open_orders(spark):
    r = random.Random(6)
    start = date(2024, 2, 20)
    written = lambda d: f"{d.month}/{d.day}/{d.year}"
    used = [(r.choice(["Snacks", "Fruits", None]), r.randint(1, 9), start + timedelta(r.randint(0, 20)), r.randint(0, 8)) for _ in range(80)]
    rows = [(i, u, written(d), written(d + timedelta(k))) for i, u, d, k in used]
    odd = [("Toys", 5, "2/30/2024", "3/1/2024"), ("Toys", 5, None, "3/1/2024"), ("Toys", 5, "3/5/2024", "3/1/2024")]
    schema = "item_type string, units_sold int, order_date string, ship_date string"
    found = warehouse.unshipped_units(spark.createDataFrame(rows + odd, schema)).collect()
    last = max(d + timedelta(k) for _, _, d, k in used)
    first = min(d for _, _, d, _ in used)
    want = {}
    for n in range((last - first).days + 1):
        for item in ("Snacks", "Fruits", None):
            day = first + timedelta(n)
            units = [u for i, u, d, k in used if i == item and d <= day < d + timedelta(k)]
            want[day, item] = (len(units), sum(units))
    assert len(found) == len(want) and {(x.day, x.item_type): (x.open_records, x.open_units) for x in found} == want
    assert warehouse.unshipped_units(spark.createDataFrame(odd, schema)).count() == 0


def test_price_index(spark):
    r = random.Random(7)
    month = lambda n: date(2020 + n // 12, n % 12 + 1, 1)
    rows = []
    for low, high in ((0, 6), (8, 11)):  # no sale links the two groups of months
        rows += [(month(a), month(a + 1), r.randint(50, 99), r.randint(50, 99)) for a in range(low, high)]
        rows += [(month(a), month(b), r.randint(50, 99), r.randint(50, 99)) for a, b in
                 (sorted(r.choices(range(low, high + 1), k=2)) for _ in range(30))]
    dated = [(a.replace(day=3), b.replace(day=20), p, q) for a, b, p, q in rows] + [(month(30), month(31), 0, 5)]
    schema = "previous_sold_on date, sold_on date, previous_price int, price int"
    found = {x.month: x for x in valuation.price_index(spark.createDataFrame(dated, schema)).collect()}
    months = sorted({m for a, b, _, _ in rows for m in (a, b)})
    design = np.array([[(m == b) - (m == a) for m in months] for a, b, _, _ in rows], float)
    levels = dict(zip(months, np.linalg.lstsq(design, np.array([math.log(q / p) for _, _, p, q in rows]), rcond=None)[0]))
    assert sorted(found) == months
    for m, x in found.items():
        assert x.base_month == (month(0) if m < month(8) else month(8))
        assert x.price_index == pytest.approx(100 * math.exp(levels[m] - levels[x.base_month]))
        assert x.resales == sum(m in (a, b) for a, b, _, _ in rows)
    assert valuation.price_index(spark.createDataFrame([], schema)).count() == 0
