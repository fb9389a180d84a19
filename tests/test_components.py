"""Neighbourhood components against a union-find over the same pairs."""

import pytest

from tallyrig.operators.components import components
from tallyrig.plans import estate
from tests.conftest import data_dir


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_long_chain_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, j) for j in range(101, 130)]
    edges = chain + star + [(200, 201), (201, 200)]
    nodes = sorted({n for e in edges for n in e} | {300})
    got = components(spark.createDataFrame([(n,) for n in nodes], "record_id long"),
                     spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.record_id: (r.component_id, r.component_size) for r in got} == union_find(nodes, edges)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_property_components(spark, folder):
    base = data_dir(folder)
    got = {r.record_id: (r.component_id, r.component_size)
           for r in estate.property_neighborhood_components(spark, base).collect()}
    pairs = estate.nearby_properties(spark, base).select("record_id", "record_id_2").collect()
    nodes = [r.record_id for r in estate.estate_typed(spark, base).select("record_id").collect()]
    assert got == union_find(nodes, [tuple(p) for p in pairs])
