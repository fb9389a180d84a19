"""Hand-built inputs covering the rules the landing tables rarely exercise."""

import datetime

import pytest
from pyspark.sql import Row

from tallyrig.operators import estate, sales, stopwords, words
from tallyrig.sources.tables import SCHEMAS

TS = datetime.datetime(2024, 3, 1, 12, 0, 0)


def text_frame(spark, lines):
    rows = [(i + 1, 7, i + 1, "t.txt", TS, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["text_lines"])


def stop_frame(spark, body, list_id=1):
    return spark.createDataFrame([(list_id, "test", body)], SCHEMAS["stop_lists"])


# made-up stop list and lines for the test; entries with capitals, a leading space and an
# apostrophe can never match a token
STOP_BODY = "the,and,of,i,say,we,s,t,The,won't, go,,"
LINES = ["The king's crown, the KING!", "I'll say: we won't go", "café_42 route-42",
         "\N{KELVIN SIGN}ing", "", "the and of", None]


def test_word_count_rules(spark):
    lookup = stopwords.stop_lookup(stop_frame(spark, STOP_BODY))
    got = words.rarest_first(words.word_counts(text_frame(spark, LINES), lookup), "word").collect()
    expected = [("caf", 1), ("crown", 1), ("go", 1), ("ing", 1), ("ll", 1), ("route", 1), ("won", 1),
                ("42", 2), ("king", 2)]
    assert [tuple(r) for r in got] == expected


def test_line_tokens_positions_and_stop_counts(spark):
    text = text_frame(spark, LINES)
    lookup = stopwords.stop_lookup(stop_frame(spark, STOP_BODY))
    got = words.positioned_tokens(text, lookup).where("line_id = 2").orderBy("position").collect()
    assert [(r.position, r.word) for r in got] == [(2, "ll"), (5, "won"), (7, "go")]
    removed = dict(words.stop_word_counts(text, lookup).collect())
    assert removed == {"the": 3, "and": 1, "of": 1, "i": 1, "say": 1, "we": 1, "s": 1, "t": 1}
    vocab = words.vocabulary_size(text, lookup).first()
    assert tuple(vocab) == (7, 21, 11, 9)


def test_stop_word_set_marks_matchable(spark):
    got = stopwords.stop_word_set(stop_frame(spark, "a,a,The,won't, go,b2,,")).collect()
    assert sorted((r.entry, r.matchable, r.occurrences) for r in got) == [
        (" go", False, 1), ("The", False, 1), ("a", True, 2), ("b2", True, 1), ("won't", False, 1)]


def point_frame(spark, lines):
    return spark.createDataFrame([(i + 1, "p.txt", s) for i, s in enumerate(lines)], SCHEMAS["point_lines"])


# made-up point lines, the second set deliberately malformed
GOOD_POINTS = ["1 2", "  2   1 ", "+3 0 junk", "-4 4", "0 0", "2147483647 1"]
BAD_POINTS = {"": "fields", "7": "fields", "1\t2": "fields", "1 2\t": "number", "1.5 2": "number",
              "1,2": "fields", "2147483648 0": "number", "−1 2": "number"}


def sales_frame(spark, rows):
    full = []
    for i, (region, country, prio, order, profit) in enumerate(rows):
        full.append((i + 1, "s.csv", TS, region, country, "Tea", "Online", prio, "1/1/2024", order,
                     "1/2/2024", "1", "1.0", "1.0", "1.0", "1.0", profit))
    return spark.createDataFrame(full, SCHEMAS["sales_records"])


SALES_ROWS = [("Europe", "Greece", "H", "1", "10.00005"), ("Europe", "Greece", "L", "2", "20"),
              ("Europe", "Greece", "H", "3", "1e11"), ("europe", "Albania", "h", "4", "-5.5"),
              ("Asia", "Japan", "H", "5", "7.25"), ("Asia", "Japan", "H", "5", "0.75")]


def test_sales_cell_rules(spark):
    # made-up malformed cells, one per record, in the column under test
    cells = {"order_id": [" 1", "1.0", "1e3", "−1", "99999999999", None, "+0007"],
             "total_profit": ["n/a", "1,234.50", "12.5.1", "#VALUE!", "−1.5", None, " 1.5E3 "]}
    rows = []
    rid = 0
    for col, vals in cells.items():
        for v in vals:
            rid += 1
            rec = {"record_id": rid, "file_name": "s.csv", "loaded_at": TS, "region": "R", "country": "C",
                   "item_type": "x", "sales_channel": "Online", "order_priority": "H", "order_date": "d",
                   "order_id": "1", "ship_date": "d", "units_sold": "2", "unit_price": "1", "unit_cost": "1",
                   "total_revenue": "1", "total_cost": "1", "total_profit": "1"}
            rec[col] = v
            rows.append(Row(**rec))
    raw = spark.createDataFrame(rows, SCHEMAS["sales_records"])
    rejects = {r.record_id: (r.bad_column, r.bad_value) for r in sales.sales_rejects(raw).collect()}
    typed = {r.record_id: r for r in sales.sales_typed(raw).collect()}
    assert set(rejects) | set(typed) == set(range(1, rid + 1)) and not set(rejects) & set(typed)
    assert typed[7].order_id == 7 and float(typed[14].total_profit) == 1500.0
    assert rejects[1] == ("order_id", " 1") and rejects[6] == ("order_id", None)
    summary = {r.column_name: (r.empty_cells, r.invalid_cells) for r in sales.sales_validation_summary(raw).collect()}
    assert summary["order_id"] == (1, 5) and summary["total_profit"] == (1, 5) and summary["unit_cost"] == (0, 0)
    with pytest.raises(Exception, match="invalid (order_id|total_profit) in record"):
        sales.sales_typed_strict(raw).collect()


# made-up homes: copies, a null street, the date line and the pole
ESTATE_ROWS = [("A", 0, 0), ("A", 0, 0), ("B", 0, 0), ("C", 0, 0.04), ("D", 0, 0.05), (None, 0, 0),
               ("E", 0, 179.99), ("F", 0, -179.99), ("G", 89.99, 0), ("H", 89.99, 180)]


def estate_frame(spark, rows):
    full = [(i + 1, "e.csv", TS, s, "X", "01234", "CA", "3", "2", "1000", "Residential", "2024-01-01",
             "100000", str(lat), str(lon)) for i, (s, lat, lon) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["estate_records"])


def test_distance_keeps_null_and_nan(spark):
    from pyspark.sql import functions as F

    from tallyrig.functions.geo import haversine_km
    df = spark.createDataFrame([(None, 0.0), (float("nan"), 0.0)], "lat double, lon double")
    got = [r.d for r in df.select(haversine_km("lat", "lon", F.lit(1.0), F.lit(1.0)).alias("d")).collect()]
    assert got[0] is None and got[1] != got[1]


# made-up homes: a spot shared by four streets and copies, a lone street far away, ties
NEAREST_EXTRA = [("K", 10, 10), ("L", 10, 10), ("M", 10, 10), ("K", 10, 10), ("N", 10, 10.5),
                 ("P", -60, 100), ("P", -60, 100.001), ("W", 30, -40), ("X", 30, -40.1), ("Y", 30, -39.9)]


def test_pairs_are_symmetric_and_pair_count_is_closed_form(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from tallyrig.plans import estate as estate_plans
    from tests.conftest import data_dir
    base = data_dir("sf0.01")
    pairs = [(r.record_id, r.record_id_2, r.distance_km) for r in estate_plans.nearby_properties(spark, base).collect()]
    forward = {(a, b): d for a, b, d in pairs}
    assert all(forward.get((b, a)) == d for a, b, d in pairs)
    typed = estate_plans.estate_typed(spark, base)
    named = typed.where(F.col("street").isNotNull()).select("street").collect()
    streets = [r.street for r in named]
    k = Counter(streets)
    closed = sum(k.values()) ** 2 - sum(v * v for v in k.values())
    explicit = sum(v * (len(streets) - v) for v in k.values())
    assert closed == explicit == estate_plans.property_pair_counts(spark, base).first().pair_count


def test_strict_property_typing(spark):
    clean = estate_frame(spark, ESTATE_ROWS)
    assert estate.estate_typed_strict(clean).count() == len(ESTATE_ROWS)
    # made-up record with a deliberately malformed price
    bad = clean.unionByName(spark.createDataFrame(
        [(99, "e.csv", TS, "Z", "X", "01234", "CA", "3", "2", "1000", "Land", "2024-01-01", "$250,000", "1", "1")],
        SCHEMAS["estate_records"]))
    with pytest.raises(Exception, match="invalid price in record 99"):
        estate.estate_typed_strict(bad).collect()
    assert [r.bad_column for r in estate.estate_rejects(bad).collect()] == ["price"]
    for use in (lambda d: d.count(), lambda d: d.select("street").collect(), lambda d: d.limit(2).collect()):
        with pytest.raises(Exception, match="invalid price in record 99"):
            use(estate.estate_typed_strict(bad))
