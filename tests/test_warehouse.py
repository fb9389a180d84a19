"""Clean sales, baskets and neighbouring words against plain Python, on made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyrig.operators import stopwords, warehouse, words
from tallyrig.plans import jobs
from tests.conftest import data_dir

SALES = ("record_id long, region string, country string, item_type string, sales_channel string, order_priority string, "
         "order_date string, order_id int, ship_date string, units_sold int, unit_price double, unit_cost double, "
         "total_revenue double, total_cost double, total_profit decimal(15,4)")


def sale(record_id, region=None, country=None, priority=None, order_date="1/2/2024", profit=None, price=1.0):
    return record_id, region, country, "Snacks", "online ", priority, order_date, 5, "12/31/2024", 1, price, 1.0, 1.0, 1.0, profit


def test_clean_sales(spark):
    rows = [
        sale(9, "Europe", "Åland", "H"), sale(4, " europe ", "åland", "h"), sale(5, "EUROPE", "ÅLAND ", "H "), sale(6, "Europe", "Åland", "H"),
        sale(1, "Asia", "côte", ""), sale(2, "asia", "Côte", None),  # ties go to the capital letter, which comes first
        sale(3, "Asia", "Côte", "  ", "2/30/2024"), sale(7, "Asia", "Côte", None, None),  # no such day, and none
        sale(10, price=math.nan), sale(11, price=math.nan),
    ]
    table = spark.createDataFrame(rows, SALES)
    got = {r.record_id: (r.region, r.country, r.order_priority, r.order_date and str(r.order_date), r.copies) for r in warehouse.clean_sales(table).collect()}
    assert got == {4: ("Europe", "Åland", "H", "2024-01-02", 4), 1: ("Asia", "Côte", None, "2024-01-02", 2),
                   3: ("Asia", "Côte", None, None, 2), 10: (None, None, None, "2024-01-02", 2)}
    assert warehouse.clean_sales(table.where("false")).count() == 0


def test_warehouse_job_keeps_its_laws(spark, tmp_path):
    loaded = jobs.sales_warehouse_job(spark, data_dir("sf0.001"), str(tmp_path / "out")).toPandas()
    assert loaded["copies"].sum() == spark.read.parquet(str(tmp_path / "out/sales_typed")).count()
    assert loaded["record_id"].is_unique and spark.read.parquet(str(tmp_path / "out/quarantine")).count() > 0
    for name in warehouse.NAMES:
        spellings = set(loaded[name].dropna())
        assert len({s.strip().lower() for s in spellings}) == len(spellings)


def test_items_bought_together(spark):
    r = random.Random(1)
    rows = [(r.randrange(60), r.choice(["a", "b", "B", "c", None, "é"])) for _ in range(200)]
    orders = defaultdict(set)
    for order, item in rows:
        if item:
            orders[order].add(item)
    single = Counter(i for items in orders.values() for i in items)
    both = Counter(p for items in orders.values() for p in combinations(sorted(items), 2))
    wanted = {p: (n, pytest.approx(n * len(orders) / single[p[0]] / single[p[1]])) for p, n in both.items()}
    sales = spark.createDataFrame(rows * 2, "order_id int, item_type string")
    assert {(x.item_1, x.item_2): (x.orders, x.lift) for x in warehouse.items_bought_together(sales).collect()} == wanted
    assert warehouse.items_bought_together(sales.where("false")).count() == 0


def test_neighbouring_words(spark):
    r = random.Random(2)
    lines = ["".join(r.choice(["King", "king", "of", "france", "12", "and"]) + r.choice([" ", "  ", ", ", "-"]) for _ in range(r.randrange(12))) for _ in range(100)]
    lines += [None, "", "one", "king king king", lines[0]]
    stop = {"of", "and"}
    both = Counter()
    for line in lines:
        w = re.findall("[a-z0-9]+", (line or "").lower())
        both.update(p for p in zip(w, w[1:]) if not stop & set(p))
    first, second = Counter(), Counter()
    for (a, b), n in both.items():
        first[a] += n
        second[b] += n
    wanted = {p: (n, pytest.approx(n * both.total() / first[p[0]] / second[p[1]])) for p, n in both.items()}
    lookup = stopwords.stop_lookup(spark.createDataFrame([(1, "own", "of,and")], "list_id long, name string, body string"))
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {(x.word_1, x.word_2): (x["count"], x.lift) for x in words.neighbouring_words(table, lookup).collect()} == wanted
    assert words.neighbouring_words(table.where("false"), lookup).count() == 0
