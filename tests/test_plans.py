"""Physical plans: no Python evaluation in the hot path, filters and columns reach the scan."""

from tallyrig.plans import estate, sales, text
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_and_counting_stay_in_the_jvm(spark):
    for df in (text.word_count(spark, BASE), sales.sales_typed(spark, BASE), estate.nearby_properties(spark, BASE)):
        plan = physical(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_region_filter_reaches_the_scan(spark):
    df = sales.sales_in_region(spark, BASE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(region,Europe)" in plan


def test_nearby_pairs_use_an_equi_join(spark):
    plan = physical(estate.nearby_properties(spark, BASE))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_counting_scans_prune_columns(spark):
    plan = physical(sales.profit_by_region(spark, BASE))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "item_type" not in scan and "ship_date" not in scan


def test_no_query_pairs_everything(spark):
    from tallyrig.plans import estate as e
    for fn in (e.nearby_properties, e.property_pair_counts, e.nearby_property_summary, e.nearby_pair_counts_by_city,
               e.nearby_pair_counts_by_radius, e.approx_nearby_pair_count, e.nearest_property,
               e.property_neighborhood_components, e.nearby_properties_preview):
        plan = physical(fn(spark, BASE))
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, fn.__name__
