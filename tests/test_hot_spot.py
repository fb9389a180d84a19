"""Neighbours of all kinds against brute force, on a made-up export in which one spot holds a third of the records."""

import math
import random

import pytest
from tallyrig.plans import jobs
from tallyrig.sources import tables


def km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6373.0 * math.atan2(math.sqrt(h), math.sqrt(max(1 - h, 0)))


def test_neighbours_with_a_hot_spot(spark, tmp_path):
    r = random.Random(4)
    homes = [(n, r.choice(["ELM", "OAK", *map(str, range(9)), None]), 38.5, -121.5, 100 + n) for n in range(80)]  # the spot
    homes += [(100 + n, f"{r.randrange(30)} ST", 38.5 + r.gauss(0, 0.02), -121.5 + r.gauss(0, 0.02), 7) for n in range(80)]  # a dense town
    homes += [(200 + n, r.choice(["ONE WAY", "ONE WAY", "SIDE"]), 40 + n * 0.03 + n * n * 1e-5, -121.5, 9) for n in range(50)]  # a chain along a road, ever wider
    homes += [(300 + n, "LONELY ROAD", 10.0, 10.0 + n / 1000, 5) for n in range(3)]  # one street, far from all others
    r.shuffle(homes)
    cells = {"street": 1, "price": 4, "latitude": 2, "longitude": 3}
    rows = [(h[0], "f", None, *(str(h[cells[c]]) if c in cells and h[cells[c]] is not None else None if c in cells else "1" for c in tables.ESTATE_CELLS)) for h in homes]
    rows.append((999, "f", None, *("bad" for _ in tables.ESTATE_CELLS)))
    schema = tables.SCHEMAS[tables.ESTATE_HOT_RECORDS]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "estate_hot_records.parquet"))
    got = {x.record_id: tuple(x)[1:] for x in jobs.property_neighbours_job(spark, str(tmp_path), str(tmp_path / "out")).collect()}

    near = {h[0]: [(km(h, o), o) for o in homes if h[1] and o[1] and h[1] != o[1] and km(h, o) < 5] for h in homes}
    group = {i: i for i in near}
    for _ in homes:  # the smallest id spreads along the pairs
        group = {i: min([group[i], *(group[o[0]] for _, o in found)]) for i, found in near.items()}
    sizes = list(group.values())
    assert got.keys() == near.keys()
    for h in homes:
        count, price, least, other, distance, component, size = got[h[0]]
        found = near[h[0]]
        assert count == len(found) and (component, size) == (group[h[0]], sizes.count(group[h[0]]))
        assert price == (pytest.approx(sum(o[4] for _, o in found) / len(found)) if found else None)
        assert least == (pytest.approx(min(d for d, _ in found), abs=1e-9) if found else None)
        closest = min(((round(km(h, o), 9), o[0]) for o in homes if h[1] and o[1] and h[1] != o[1]), default=(None, None))
        assert other == closest[1] and distance == (None if other is None else pytest.approx(closest[0], abs=1e-6))
    counts = spark.read.parquet(str(tmp_path / "out/counts")).first()
    assert counts.row_count == len(homes) and counts.nearby_pair_count == sum(map(len, near.values()))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1
