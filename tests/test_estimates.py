"""Bounded-memory estimates against exact answers computed from the same tables."""

import math

from pyspark.sql import functions as F

from tallyrig.plans import estate, sales, text
from tests.conftest import data_dir

BASE = data_dir("sf0.01")


def test_approx_vocabulary_size(spark):
    exact = text.vocabulary_size(spark, BASE).first().distinct_words
    est = text.approx_vocabulary_size(spark, BASE).first().distinct_words_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_guarantees(spark):
    s, e = 0.001, 0.0001
    exact = {r.word: r["count"] for r in text.word_count(spark, BASE).collect()}
    n = sum(exact.values())
    got = {r.word: r.count_estimate for r in text.approx_top_words(spark, BASE, s, e).collect()}
    for w, c in exact.items():
        if c >= s * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= (s - e) * n
        assert abs(est - exact[w]) <= e * n


def test_approx_top_words_small_summary(spark):
    """A summary far smaller than the vocabulary still keeps every heavy word."""
    s, e = 0.01, 0.005
    exact = {r.word: r["count"] for r in text.word_count(spark, BASE).collect()}
    n = sum(exact.values())
    got = {r.word: r.count_estimate for r in text.approx_top_words(spark, BASE, s, e).collect()}
    assert {w for w, c in exact.items() if c >= s * n} <= set(got)
    assert all(abs(v - exact[w]) <= e * n and exact[w] >= (s - e) * n for w, v in got.items())


def _rank_ok(values, p, v):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = next(i for i, x in enumerate(values) if x == v) + 1
    hi = n - next(i for i, x in enumerate(reversed(values)) if x == v)
    return v in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_approx_profit_quantiles_by_region(spark):
    typed = sales.sales_typed(spark, BASE).where(F.col("total_profit").isNotNull())
    by_region = {}
    for r in typed.select("region", "total_profit").collect():
        by_region.setdefault(r.region, []).append(r.total_profit)
    got = sales.approx_profit_quantiles_by_region(spark, BASE).collect()
    assert {r.region for r in got} == set(by_region)
    for r in got:
        assert _rank_ok(by_region[r.region], r.p, r.value)


def test_approx_distinct_orders_by_country(spark):
    exact = {r.country: r.n for r in sales.sales_typed(spark, BASE).groupBy("country")
             .agg(F.countDistinct("order_id").alias("n")).collect()}
    got = {r.country: r.orders_estimate for r in sales.approx_distinct_orders_by_country(spark, BASE).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def test_approx_nearby_pair_count(spark):
    exact = estate.property_pair_counts(spark, BASE).first().nearby_pair_count
    assert estate.approx_nearby_pair_count(spark, BASE).first().nearby_pairs_estimate == float(exact)


def test_frequent_items_under_skew(spark):
    from collections import Counter

    from tallyrig.operators.sketches import frequent_items
    # made-up tokens: one word is a third of all, the rest a long tail
    words_list = ["hot"] * 3000 + [f"w{i % 400}" for i in range(3000)] + [f"t{i}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in words_list], "word string").repartition(12)
    s, e = 0.01, 0.002
    found = frequent_items(df, "word", s, e).collect()
    n = found[0].total
    exact = Counter(words_list)
    assert n == len(words_list)
    got = {r.item: r.counter for r in found}
    assert {w for w, c in exact.items() if c >= s * n} <= set(got)
    for w, c in got.items():
        assert exact[w] >= (s - e) * n and exact[w] <= c <= exact[w] + e * n
